"""Test token counts and cached encoding against full-text encoding by the tokenizer libraries."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gridload.llm import jobs
from gridload.llm.frequent import find_frequent_strings
from gridload.llm.token_counts import (
    TokenCountCache,
    count_tokens,
    build_token_count_table,
)
from gridload.llm.tokenizer import CachedEncoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
SPACES = " \t\r\n\x1c\x85\xa0\u2003\u3000▁"
FRAGMENTS = [*SPACES, *"aéΣ中😀'1.,\u0301", "  ", " the", "'s", "x.\n", "<|endoftext|>"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cached_pre_token_encoding_matches_full_text_encoding(name):
    encoder = CachedEncoder(Vocabulary.read(name), cache_ids=2000)
    assert encoder.tokenizer.pre_tokens(pa.array(["an b.\nc"]))[1].counts == [4]

    @settings(max_examples=600, deadline=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            *map(library(name), texts)
        ]

    assert_matches_reference()


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    model = tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    encoder = CachedEncoder(
        Vocabulary(".json", tokenizers.Tokenizer(model).to_str().encode())
    )
    assert encoder.encode(pa.array(["a a"]))[0].tolist() == [2, 0]


@pytest.mark.parametrize(
    ("name", "slots"),
    [(TOKENIZER_FILES[0], 2**16), (TOKENIZER_FILES[0], 4), (TOKENIZER_FILES[2], 64)],
)
def test_counts_are_exact_regardless_of_cache_size(spark, name, slots):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "😀" * 300, generate_text(1, 100_000)]
    docs_df = documents(spark, texts, "n_tokens")
    vocabulary = Vocabulary.read(name)
    counts_df = count_tokens(
        docs_df, vocabulary, build_token_count_table(docs_df, vocabulary, slots), slots
    )
    assert collect_sorted_rows(counts_df) == [
        (i, len((text or "").encode()), len(library(name)(text or "")))
        for i, text in enumerate(texts)
    ]


def test_finds_frequent_strings_across_partitions(spark):
    texts = [
        *(f"{generate_text(seed, 90)}{' everywhere' * 10}" for seed in range(100)),
        "last " * 2000,
    ]
    words = [word for text in texts for word in text.split()]
    heavy_hitters = [
        word for word, n in Counter(words).most_common() if n > len(words) / 21
    ]

    def split_words(batch):
        return pc.ascii_split_whitespace(batch).flatten()

    actual = find_frequent_strings(
        documents(spark, texts).repartition(9), split_words, 20, fan_in=2
    )
    assert len(actual) <= 20 and actual[:2].to_pylist() == heavy_hitters == [
        "last",
        "everywhere",
    ]


def test_job_counts_tokens_for_every_document_without_shuffle(spark, sample_dir):
    result_df = jobs.token_counts(spark, sample_dir)
    counts = {
        row["doc_id"]: len(library(TOKENIZER_FILES[0])(row["text"]))
        for row in read_sample_rows(sample_dir)
    }
    expected = sorted((doc_id, n, n > 4096) for doc_id, n in counts.items())
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_tokens", "over_limit") == expected
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_encodes_only_pre_tokens_missing_from_both_cache_tiers(spark):
    vocabulary = Vocabulary.read(TOKENIZER_FILES[0])
    table = build_token_count_table(
        documents(spark, ["the cat and the dog"]), vocabulary, 2**12
    )
    cache = TokenCountCache(vocabulary, table, 2**12)
    with mock.patch.object(
        cache.tokenizer, "encode", wraps=cache.tokenizer.encode
    ) as mock_encode:
        for text in ("the zebra and the zebra", "the zebra and the gnu"):
            batch, spans = cache.tokenizer.pre_tokens(pa.array([text]))
            cache.lengths(batch, spans, batch.hashes(spans))
    assert mock_encode.call_args_list == [mock.call([" zebra"]), mock.call([" gnu"])]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_text_has_zero_tokens(spark, texts):
    counts_df = count_tokens(
        documents(spark, texts), Vocabulary.read(TOKENIZER_FILES[0])
    )
    assert collect_sorted_rows(counts_df) == [(i, 0, 0) for i in range(len(texts))]
