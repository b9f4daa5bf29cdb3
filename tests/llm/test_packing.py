"""Test that sequence packing preserves every token and needs little padding."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridload.llm import jobs
from gridload.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    pack_chunks,
    plan_patterns,
    tokenize_into_chunks,
)
from gridload.llm.tokenizer import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    library,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

TOKENIZER = "word_bpe_49k.json"


def pack_sequentially(lengths, capacity):
    """Return the sorted pack sizes produced by worst-fit decreasing bin packing."""
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= capacity:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    return sorted(pack_sizes)


def check_and_count_sequence_tokens(packed_df, capacity):
    """Assert that chunks are contiguous and within capacity, then return tokens per sequence."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_patterns_match_sequential_packing(histogram):
    packs = [
        [length for length, copies in entries for _ in range(copies)]
        for entries, count in plan_patterns(histogram, 24)
        for _ in range(count)
    ]
    assert Counter(itertools.chain(*packs)) == histogram
    assert sorted(map(sum, packs)) == pack_sequentially(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_compact_for_trillions_of_chunks():
    histogram = {length: 10**12 // length + length % 7 for length in range(1, 4097)}
    patterns = plan_patterns(histogram, 4096)
    n_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) <= 3 * 4096
    assert n_tokens >= 0.999 * 4096 * sum(pattern.count for pattern in patterns)


def test_document_tokens_round_trip_through_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(60)),
        generate_text(0, 150_000),
    ]
    docs_df = documents(spark, texts, "length", "ids")
    packed_df = pack_chunks(
        tokenize_into_chunks(docs_df, Vocabulary.read(TOKENIZER), 2, 100), 100
    )
    sequences = {}
    for row in assemble_sequences(packed_df, 100, pad_id=70_000).collect():
        ids = sequences[row.sequence_id] = np.frombuffer(
            row.ids, TOKEN_ID_DTYPE
        ).tolist()
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert ids[row.n_tokens :] == [70_000] * n_padding
    tokens_by_doc = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert tokens_by_doc == {
        i: [*library(TOKENIZER)(text or ""), 2] for i, text in enumerate(texts)
    }


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    chunks_df = tokenize_into_chunks(
        documents(spark, [None] * 4), Vocabulary.read(TOKENIZER), 2, 16
    )
    (sequence,) = assemble_sequences(pack_chunks(chunks_df, 16), 16, pad_id=0).collect()
    assert (sequence.offsets, np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()) == (
        [0, 1, 2, 3],
        [2] * 4,
    )


def test_job_packs_every_token_with_little_padding(spark, sample_dir):
    packed_df = jobs.packing_plan(spark, sample_dir)
    expected = []
    for row in read_sample_rows(sample_dir):
        ids = np.array([*library(TOKENIZER)(row["text"]), 2], TOKEN_ID_DTYPE)
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected.append(
                (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        expected
    )
    assert np.mean(check_and_count_sequence_tokens(packed_df, 4096)) >= 0.99 * 4096


def test_handles_skewed_lengths_duplicate_rows_and_column_name_collisions(spark):
    rows = [(i // 2, 0, 3 if i < 900 else 1, "mine", "stale") for i in range(1200)]
    chunks_df = create_df(
        spark, rows, "doc_id long, start long, length int, rank string, offset string"
    )
    packed_df = pack_chunks(chunks_df, 10)
    assert check_and_count_sequence_tokens(packed_df, 10) == [10] * 300
    assert set(collect_sorted_rows(packed_df, "rank")) == {("mine",)}
    assert collect_sorted_rows(
        pack_chunks(chunks_df.repartition(5), 10)
    ) == collect_sorted_rows(packed_df)


def test_empty_input_returns_no_chunks(spark):
    chunks_df = tokenize_into_chunks(
        documents(spark, []), Vocabulary.read(TOKENIZER), 2, 16
    )
    assert pack_chunks(chunks_df, 16).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        plan_patterns({length: 1}, 10)
