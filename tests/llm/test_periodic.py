"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridload.llm import jobs
from gridload.llm.periodic import collapse_runs, find_runs, summarise_runs
from gridload.llm.suffixes import EnhancedSuffixArray, branching_squares, maximal_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    get_physical_plan,
    generate_text,
    words_of,
)
from tests.support import assert_matches_job_sql, collect_sorted_rows

sequences = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=6), st.integers(1, 5)), max_size=6
).map(
    lambda parts: [-1, *(s for part, n_repeats in parts for s in part * n_repeats), -2]
)


def brute_force_runs(words, min_words=12):
    """Return each run's start, length and smallest period by trying every period at every word."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        repeat_mask = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(repeat_mask)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_words, 2 * period):
                periods.setdefault((start, stop - start + period), period)
    return sorted(((*span, q) for span, q in periods.items()), key=lambda run: run[::2])


def remove_repeats(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def compute_expected_summary(words):
    """Return the expected ``summarise_runs`` row, excluding ``doc_id``."""
    runs = brute_force_runs(words)
    collapsed_words = remove_repeats(words, runs)
    serialized_runs = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
    start, length, period = max(runs, key=lambda run: run[1], default=[None] * 3)
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(collapsed_words))
    )
    longest_run = start, length, period, length and 1000 * length // period
    return (
        len(runs),
        *longest_run,
        *digests,
        len(words),
        len(words) - len(collapsed_words),
    )


def generate_fibonacci_word(n_words):
    previous, current = ["a"], ["a", "b"]
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(sequences)
def test_suffix_and_lcp_arrays_match_naive_suffix_sort(symbols):
    def common_prefix_length(left, right):
        return next(
            n for n, (a, b) in enumerate(zip(symbols[left:], symbols[right:])) if a != b
        )

    index = EnhancedSuffixArray.of(np.array(symbols))
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert index.suffixes.tolist() == order == np.argsort(index.ranks).tolist()
    assert index.lcp.tolist() == [
        0,
        *itertools.starmap(common_prefix_length, itertools.pairwise(order)),
        0,
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(sequences)
def test_finds_each_branching_square_and_run_exactly_once(symbols):
    expected_squares = [
        (start, period)
        for start in range(len(symbols))
        for period in range(1, (len(symbols) - start + 1) // 2)
        if symbols[start : start + period]
        == symbols[start + period : start + 2 * period]
        and symbols[start + period] != symbols[start + 2 * period]
    ]
    batches = branching_squares(EnhancedSuffixArray.of(np.array(symbols)))
    assert (
        sorted(square for batch in batches for square in zip(*batch.tolist()))
        == expected_squares
    )
    assert list(zip(*maximal_runs(np.array(symbols)))) == brute_force_runs(symbols, 2)


@pytest.mark.parametrize("min_words", [2, 12])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_words):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(
            f"{generate_text(seed + n_repeats, rng.randint(1, 9), 4)}\n" * n_repeats
            for n_repeats in (1, 3, 2, 5)
        )
        for seed in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[:3],
        generate_fibonacci_word(1500),
        generate_text(1, 900, 2),
        "é " * 12,
    ]
    rows_by_id = collect_by_id(
        find_runs(documents(spark, texts, "runs", "collapsed"), min_words)
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        row, expected_runs = rows_by_id[doc_id], brute_force_runs(words, min_words)
        collapsed_words = remove_repeats(words, expected_runs)
        assert [tuple(run.values()) for run in row["runs"]] == expected_runs
        assert words_of(row["collapsed"]) == collapsed_words
        assert (row["n_words"], row["n_dropped"]) == (
            len(words),
            len(words) - len(collapsed_words),
        )


def test_summary_reports_first_longest_run_and_digests(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 11,
        f"{'a b ' * 7} stop {'c ' * 14}",
        generate_fibonacci_word(200),
    ]
    summary_df = summarise_runs(find_runs(documents(spark, texts, "start", "longest")))
    assert "Exchange" not in get_physical_plan(summary_df)
    assert collect_sorted_rows(summary_df) == [
        (i, *compute_expected_summary(words_of(text))) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(summary_df)[-2][1:6] == (2, 0, 14, 2, 7000)


def test_runs_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, ["go " * 7] * 4).coalesce(1)
    assert (
        collect_sorted_rows(find_runs(docs_df), "runs", "collapsed")
        == [([], "go " * 7)] * 4
    )


def test_handles_long_texts_with_minimum_and_maximum_period(spark):
    half = " ".join(map(str, range(200_000)))
    rows_by_id = collect_by_id(
        find_runs(documents(spark, ["no " * 500_000, f"{half} {half} 0 1"]))
    )
    assert rows_by_id[0]["runs"] == [{"start": 0, "length": 500_000, "period": 1}]
    assert rows_by_id[1]["runs"] == [{"start": 0, "length": 400_002, "period": 200_000}]
    assert (rows_by_id[0]["collapsed"], rows_by_id[1]["collapsed"]) == ("no ", half)


def test_collapse_preserves_rows_columns_and_whitespace(spark):
    repetitive_text = "Title\n\n" + "buy it\tnow\n" * 5 + "  End "
    rows = [
        (None, None, "mine"),
        (1, " a  b\n", "mine"),
        *[(2, repetitive_text, None)] * 2,
    ]
    collapsed_df = collapse_runs(
        create_df(spark, rows, "doc_id long, text string, runs string")
    )
    assert collect_sorted_rows(collapsed_df) == [
        *rows[:2],
        *[(2, "Title\n\nbuy it\tnow\n  End ", None)] * 2,
    ]


def test_empty_input_returns_no_runs(spark):
    assert summarise_runs(find_runs(documents(spark, []))).collect() == []
    assert collapse_runs(documents(spark, [])).collect() == []


def test_job_modifies_only_texts_with_runs(spark, sample_dir):
    joined_df = jobs.periodic_runs(spark, sample_dir).join(
        jobs.load_table(spark, sample_dir), "doc_id"
    )
    outcomes_df = joined_df.selectExpr("size(runs) > 0", "collapsed != text").distinct()
    assert collect_sorted_rows(outcomes_df) == [(False, False), (True, True)]


def test_digests_match_reference_sql(spark, sample_dir, tmp_path):
    repetitive_texts = [generate_text(seed, 150, vocabulary=2) for seed in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        " ".join(generate_fibonacci_word(300)),
        "no " * 11,
        "no " * 12,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    job = jobs.periodic_run_digests
    for data_dir in (str(tmp_path), sample_dir):
        assert_matches_job_sql(job(spark, data_dir), job, data_dir)
