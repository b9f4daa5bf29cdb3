"""Test secret scanning. All keys and passwords here are fake and grant no access."""

import base64
import hashlib
import math
import re
import uuid
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridload.llm import jobs
from gridload.llm.markov import ALPHABET, find_token_spans, train_randomness_model
from gridload.llm.secret_samples import generate_labelled_samples
from gridload.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from gridload.llm.spans import TextBytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

RANDOM_KEY = "q7Zk2LxV9bTn4WfR8cHy3JmD"
ACCESS_KEY = "AKIA" + "EXAMPLE" * 3
HEX_KEY = hashlib.sha1(b"made up").hexdigest()


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return SecretScanner(
        train_randomness_model(
            generate_labelled_samples(jobs.load_table(spark, sample_dir))
        )
    )


def compute_flagged_fraction(scanner, texts):
    return np.mean([bool(findings) for findings in scanner.scan(pa.array(texts))])


def test_detects_keys_unseen_in_training(scanner):
    digests = [hashlib.sha256(str(number).encode()).digest() for number in range(500)]
    for encode in (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ):
        assert (
            compute_flagged_fraction(
                scanner, [encode(digest).decode()[:24] for digest in digests]
            )
            >= 0.98
        )


def test_false_positive_rate_is_low_on_unseen_identifiers(scanner):
    modules = (
        np,
        np.ma,
        pd,
        pd.errors,
        pd.offsets,
        pd.api.types,
        pd.DataFrame,
        pa,
        pa.compute,
        pytest,
    )
    identifiers = sorted(
        {name for module in modules for name in dir(module) if len(name) >= 16}
    )
    assert (
        len(identifiers) > 300
        and compute_flagged_fraction(scanner, identifiers) <= 0.01
    )


def test_flags_uuid_only_when_assigned_to_sensitive_name(scanner):
    uuids = [str(uuid.uuid5(uuid.NAMESPACE_URL, str(number))) for number in range(200)]
    non_secret_texts = [
        text
        for value in uuids
        for text in (value, value.upper(), f"/api/items/{value}/photo")
    ]
    assert compute_flagged_fraction(scanner, non_secret_texts) == 0
    findings = scanner.scan(
        pa.array([f"token={uuids[0]}", f"é {uuids[0]} {RANDOM_KEY}"])
    )
    assert findings == [[("assign", 6, 42)], [("random", 39, 63)]]


def test_scores_match_brute_force_trigram_model(spark):
    def extract_trigrams(text):
        return [f"  {text}"[pos : pos + 3] for pos in range(len(text))]

    def estimate_probability(observed_trigrams, ngram):
        lower_order_prob = (
            estimate_probability(observed_trigrams, ngram[1:])
            if len(ngram) > 1
            else 1 / (len(ALPHABET) + 1)
        )
        next_char_counts = Counter(
            trigram[-1]
            for trigram in observed_trigrams
            if trigram[:-1].endswith(ngram[:-1])
        )
        return (
            0.9
            * (next_char_counts[ngram[-1]] + 50 * lower_order_prob)
            / (next_char_counts.total() + 50)
            + 0.1 * lower_order_prob
        )

    rows = [
        (RANDOM_KEY, True),
        (HEX_KEY, True),
        ("user_name", False),
        *[("userId", False)] * 40,
    ]
    model = train_randomness_model(
        create_df(spark, rows, "text string, is_random boolean")
    )
    trigrams_by_label = [
        [
            g
            for text, is_random in rows
            if is_random == label
            for g in extract_trigrams(text)
        ]
        for label in (0, 1)
    ]
    texts = [RANDOM_KEY[3:], "username", "a", "+/_-"]
    expected = [
        sum(
            math.log(
                estimate_probability(trigrams_by_label[1], g)
                / estimate_probability(trigrams_by_label[0], g)
            )
            for g in extract_trigrams(text)
        )
        for text in texts
    ]
    batch = TextBytes(pa.array(texts))
    assert model.scores(batch, find_token_spans(batch)) == pytest.approx(
        expected, rel=1e-5
    )


def test_find_secrets_returns_expected_spans(spark, scanner):
    long_text = generate_text(1, 100_000)
    cases = {
        "😀 PassWD' := hunter22 API_KEY\" = 'ab.cd=' secret: short": [
            ("assign", 34, 40)
        ],
        "token: token: abcdefgh": [],
        "pa\u017f\u017fword=abcdefgh to\u212aen=abcdefgh": [],
        f'token="{HEX_KEY}"': [("assign", 7, 47), ("hex", 7, 47)],
        f"{ACCESS_KEY} {ACCESS_KEY[:19]}": [("access", 0, 25)],
        f"{'a' * 23} {'a' * 24}": [("hex", 24, 48)],
        f"é {RANDOM_KEY}, getDefaultConnectionTimeout 4111111111111111": [
            ("random", 2, 26)
        ],
        f"{long_text} {RANDOM_KEY}": [
            ("random", len(long_text) + 1, len(long_text) + 25)
        ],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = collect_sorted_rows(
        find_secrets(documents(spark, list(cases), "secrets"), scanner)
    )
    assert actual == list(enumerate(cases.values()))


def test_redaction_replaces_only_secrets(spark, scanner):
    texts = [None, "", f"é token={HEX_KEY} and {RANDOM_KEY}", "clean"]
    docs_df = documents(spark, texts, "secrets")
    redacted_texts = [None, "", "é token=[REDACTED] and [REDACTED]", "clean"]
    expected = [
        (i, text, "mine") for i, text in enumerate(redacted_texts) for _ in range(2)
    ]
    assert (
        collect_sorted_rows(redact_secrets(docs_df.union(docs_df), scanner)) == expected
    )


def test_job_reports_known_patterns_without_false_positives(spark, sample_dir):
    patterns = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            6,
        ),
        "access": ("()(AKIA[A-Z0-9]+)", 20),
        "hex": ("()([0-9a-f]+)", 24),
    }
    report = collect_by_id(jobs.secret_report(spark, sample_dir))
    for row in read_sample_rows(sample_dir):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, row["text"], re.ASCII)
            if len(match[2]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        assert report[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            **{f"n_{kind}": serialized_spans.count(kind) for kind in patterns},
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
        }


def test_job_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = {
        "😀 PassWD = 'hunter22' secret: short": "assign:2:20",
        f'my_token="{HEX_KEY}"': "assign:3:50,hex:10:50",
        f"{'0' * 23}apikey:{ACCESS_KEY}": "hex:0:24,assign:23:55,access:30:55",
        f"secret: {RANDOM_KEY}": "assign:0:32",
        None: "",
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.secret_report(spark, str(tmp_path))
    assert collect_sorted_rows(report_df, "doc_id", "spans", "base_sha256") == [
        (i, spans, hashlib.sha256(spans.encode()).hexdigest())
        for i, spans in enumerate(cases.values())
    ]


def test_model_trains_on_empty_corpus(spark):
    docs_df = documents(spark, [])
    scanner = SecretScanner(
        train_randomness_model(generate_labelled_samples(docs_df, n_samples=4000))
    )
    assert (
        compute_flagged_fraction(scanner, [RANDOM_KEY, "read_settings_from_file"])
        == 0.5
    )
    assert (
        find_secrets(docs_df, scanner).collect()
        == redact_secrets(docs_df, scanner).collect()
        == []
    )


def test_training_requires_both_labels(spark):
    samples_df = create_df(
        spark,
        [("abc", True), (None, False), ("x", None)],
        "text string, is_random boolean",
    )
    with pytest.raises(ValueError, match="both"):
        train_randomness_model(samples_df)
