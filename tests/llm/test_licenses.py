"""Test licence scanning against a brute-force comparison of every passage with every template."""

import itertools
import re
import time

import pytest
from pytest import approx

from gridload.llm import jobs
from gridload.llm.license_templates import (
    CATEGORIES,
    DEFAULT_TEMPLATES,
    UNKNOWN_LICENSE,
    LicenseTemplate,
)
from gridload.llm.licenses import (
    STOP_WORDS,
    LOOKAHEAD_WORDS,
    find_license_matches,
    scan_licenses,
)
from tests.llm.labelled_notices import LABELLED_NOTICES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def words(text):
    normalized = text.lower().replace("licenc", "licens").replace("gplv", "gpl ")
    tokens = re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", normalized)
    return [word.removesuffix(".0") for word in tokens if word not in STOP_WORDS]


def bigrams(*texts):
    return {pair for text in texts for pair in itertools.pairwise(words(text))}


def brute_force_license_scores(text, templates):
    """Return each licence's best Dice coefficient over all word spans, after resolving overlaps."""
    all_words, candidates = words(text), []
    pairs = list(itertools.pairwise(all_words))
    for template, template_bigrams, required in templates:
        hits = [pos for pos, pair in enumerate(pairs) if pair in template_bigrams]
        for first, last in itertools.combinations_with_replacement(hits, 2):
            span_bigrams = set(pairs[first : last + 1])
            lookahead_terms = set(words(template.followed_by))
            dice = (
                2
                * len(span_bigrams & template_bigrams)
                / (len(span_bigrams) + len(template_bigrams))
            )
            lookahead_ok = not lookahead_terms or lookahead_terms & set(
                all_words[last + 2 :][:LOOKAHEAD_WORDS]
            )
            if dice >= 0.8 and required <= span_bigrams and lookahead_ok:
                agreement = len(span_bigrams & template_bigrams) - len(
                    span_bigrams ^ template_bigrams
                )
                rank = (
                    agreement,
                    dice,
                    CATEGORIES.index(template.category),
                    template.license,
                )
                candidates.append((rank, first, last))
    best_rank_by_pos = {
        pos: rank
        for rank, first, last in sorted(candidates)
        for pos in range(first, last + 1)
    }
    selected_ranks = (
        rank
        for rank, first, last in candidates
        if best_rank_by_pos[(first + last) // 2] == rank
    )
    return {name: dice for dice, name in sorted(rank[1::2] for rank in selected_ranks)}


def test_pruned_search_matches_brute_force(spark):
    # Notices with random edits, appended to synthetic text.
    sampled_templates = [*DEFAULT_TEMPLATES[::4], *DEFAULT_TEMPLATES[-13:] * 3]
    texts = [
        f"{generate_text(seed, 20)}\n\n{apply_random_edits(template.text, seed % (2 + len(template.text) // 30), seed)}"
        for seed, template in enumerate(sampled_templates)
    ]
    templates = [
        (template, bigrams(template.text), bigrams(*template.required))
        for template in DEFAULT_TEMPLATES
    ]
    expected = [
        (i, *hit)
        for i, text in enumerate(texts)
        for hit in brute_force_license_scores(text, templates).items()
    ]
    assert 0.5 * len(texts) < len({i for i, *_ in expected}) < len(texts)
    matches_df = find_license_matches(documents(spark, texts))
    assert collect_sorted_rows(matches_df, "doc_id", "license", "dice") == sorted(
        expected
    )


def test_matches_only_named_license_regardless_of_line_wrapping(spark):
    # The sentences and the company are fictional.
    cc_license = (
        "a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License"
    )
    cases = {
        "Distributed under the terms of the Acme Proprietary Agreement.": [
            UNKNOWN_LICENSE
        ],
        "This project is licensed under the Elastic License 2.0.": ["Elastic-2.0"],
        "The aid was distributed under the terms of the peace treaty of 1920.": [],
        "This project is licensed under the Apache License, Version 1.1.": [
            "Apache-1.1"
        ],
        f"This work is licensed under {cc_license}.": ["CC-BY-NC-ND-3.0"],
        "This work is licensed under CC BY-NC 2.0.": ["CC-BY-NC-2.0"],
        "Released under the GNU GPL, version 2.5.": ["LicenseRef-GPL-Unknown-Version"],
        "It is not released under the MIT License.": [],
    }
    expected_by_text = {
        f"{text[: gap.start()]}\n{text[gap.end() :]}": licenses
        for text, licenses in cases.items()
        for gap in re.finditer(" |$", text)
    }
    expected_by_text["SPDX-License-Identifier: MIT OR GPL-3.0"] = ["GPL-3.0", "MIT"]
    expected_by_text["SPDX-License-Identifier: (Zlib OR Acme-1.0) AND ISC"] = [
        "ISC",
        UNKNOWN_LICENSE,
        "Zlib",
    ]
    result_df = scan_licenses(documents(spark, list(expected_by_text)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(expected_by_text.values())
    )


def test_precision_and_recall_on_labelled_notices(spark, record_property):
    predictions = set(
        collect_sorted_rows(
            find_license_matches(documents(spark, list(LABELLED_NOTICES))),
            "doc_id",
            "license",
        )
    )
    labels = {
        (doc_id, name)
        for doc_id, names in enumerate(LABELLED_NOTICES.values())
        for name in names.split()
    }
    record_property(
        "right, found, labelled",
        (len(predictions & labels), len(predictions), len(labels)),
    )
    assert len(predictions & labels) >= 0.9 * len(predictions) and len(
        predictions & labels
    ) >= 0.75 * len(labels)


def test_scans_document_with_ten_thousand_notices_within_a_minute(spark):
    start_time = time.monotonic()
    matches_df = find_license_matches(
        documents(spark, ["This work is licensed under CC BY 4.0. " * 10_000])
    )
    assert collect_sorted_rows(matches_df) == [(0, "CC-BY-4.0", "permissive", 1.0)]
    assert time.monotonic() - start_time < 60


def test_scan_returns_expected_licenses_category_and_dice(spark):
    bsd_text = next(
        t.text for t in reversed(DEFAULT_TEMPLATES) if t.license == "BSD-3-Clause"
    )
    header = "".join(f" * {line}\n" for line in bsd_text.split("\n"))
    cases = {
        "Intro. RELEASED  under the mit licence! More.": (["MIT"], "permissive", 1.0),
        "Now released under the MIT License": (["MIT"], "permissive", 1.0),
        "Work is licensed under the MIT": (["MIT"], "permissive", 1.0),
        "Shared under the MIT License": (["MIT"], "permissive", approx(4 / 5)),
        f"/* A made-up file.\n *\n{header} */\n\n{generate_text(1, 99)}": (
            ["BSD-3-Clause"],
            "permissive",
            1.0,
        ),
        "Licensed under CC BY 4.0.\nLicense: CC BY-ND 4.0": (
            ["CC-BY-4.0", "CC-BY-ND-4.0"],
            "restricted",
            1.0,
        ),
        f"{generate_text(2, 100_000)}\nSPDX-License-Identifier: GPL-2.0": (
            ["GPL-2.0"],
            "copyleft",
            1.0,
        ),
        "A driving license is released under strict terms.": ([], None, None),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], None, None)),
    }
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, list(cases), "license", "size", "words"))
    )
    for doc_id, expected in enumerate(cases.values()):
        assert (
            tuple(rows_by_id[doc_id][name] for name in ("licenses", "category", "dice"))
            == expected
        )


def test_detects_notice_embedded_in_sentence(spark):
    # The sentences and the copyright holder are fictional.
    reserved = "LicenseRef-All-Rights-Reserved"
    cases = {
        "This software is licensed under the MIT License.": ["MIT"],
        "Copyright 2024 Acme, all rights reserved.": [reserved],
        "All our code is released under\nthe ISC License, as it always was.": ["ISC"],
        "It is licensed under the Apache License, Version 2.0, all rights reserved by Acme.": [
            "Apache-2.0",
            reserved,
        ],
        "This software is licensed under the terms that Acme sets.": [],
    }
    result_df = scan_licenses(documents(spark, list(cases)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(cases.values())
    )


def test_each_embedded_template_matches_only_its_own_license(spark):
    # Notices stripped of punctuation and embedded in synthetic text.
    stripped_notices = [
        " ".join(re.findall(r"\w+(?:\.\d)?", template.text))
        for template in DEFAULT_TEMPLATES
    ]
    texts = [
        f"{generate_text(i, i % 400)} {notice} {template.followed_by} {generate_text(999, 40)}"
        for i, (notice, template) in enumerate(zip(stripped_notices, DEFAULT_TEMPLATES))
    ]
    actual = collect_sorted_rows(
        find_license_matches(documents(spark, texts)), "doc_id", "license", "dice"
    )
    assert actual == [
        (i, template.license, 1.0) for i, template in enumerate(DEFAULT_TEMPLATES)
    ]


def test_job_detects_sample_notices_without_python_udfs(spark, sample_dir):
    result_df = jobs.license_scan(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", get_physical_plan(result_df)
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sorted(
        (
            row["doc_id"],
            sorted(name for notice, name in NOTICES.items() if notice in row["text"]),
        )
        for row in read_sample_rows(sample_dir)
    )


def test_detects_multi_paragraph_license_in_longer_document(spark):
    # A synthetic licence with twenty clauses.
    clauses = "\n\n".join(f"{generate_text(seed, 15)}." for seed in range(20))
    docs_df = documents(
        spark, [f"{generate_text(98, 500)}\n\n{clauses}\n\n{generate_text(99, 500)}"]
    )
    matches_df = find_license_matches(
        docs_df, [LicenseTemplate("long", "copyleft", clauses)]
    )
    assert collect_sorted_rows(matches_df) == [(0, "long", "copyleft", 1.0)]


def test_tie_resolves_to_stricter_license_for_each_duplicate_row(spark):
    templates = [
        LicenseTemplate("loose", "permissive", "one two three four five six"),
        LicenseTemplate("tight", "copyleft", "one two three four five seven"),
        LicenseTemplate("no bigram", "reserved", "one"),
    ]
    docs_df = documents(spark, ["one two three four five eight"])
    result_df = scan_licenses(docs_df.union(docs_df), templates)
    assert (
        collect_sorted_rows(result_df)
        == [(0, ["tight"], "tight", "copyleft", 8 / 9)] * 2
    )


@pytest.mark.parametrize(
    ("texts", "templates"), [([], DEFAULT_TEMPLATES), (list(NOTICES), [])]
)
def test_returns_no_matches_without_documents_or_templates(spark, texts, templates):
    assert find_license_matches(documents(spark, texts), templates).collect() == []
