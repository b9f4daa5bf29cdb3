"""Test the repetition rules against brute-force word n-gram counts."""

import dataclasses
from collections import Counter
from importlib.resources import files

import pytest

from gridload.llm import jobs
from gridload.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def brute_force_repetition_metrics(text):
    words = words_of(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_coverage": sum(map(len, words_of(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in range(3, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_positions = Counter(ngrams), {
            ngram: i for i, ngram in reversed(list(enumerate(ngrams)))
        }
        if n == 3:
            covered_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(n)
            }
            metrics["n_repeat_words"] = len(covered_positions)
        elif n >= 5:
            covered_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if first_positions[ngram] < i
                for k in range(n)
            }
            metrics[f"dup_{n}gram_coverage"] = sum(
                len(words[i]) for i in covered_positions
            ) / max(word_chars, 1)
    return metrics


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a b c"] * 2,
        *(
            generate_text(seed, 30 + seed, vocabulary=1 + seed % 4)
            for seed in range(40)
        ),
        "\n".join(generate_text(seed % 7, 1 + seed % 7) for seed in range(30)),
        f"{generate_text(1, 70_000)} {generate_text(1, 12)}",
    ]
    rows_by_id = collect_by_id(
        measure_repetition(documents(spark, texts, "kept", "n_words").coalesce(2))
    )
    for doc_id, text in enumerate(texts):
        expected = brute_force_repetition_metrics(text)
        assert {name: rows_by_id[doc_id][name] for name in expected} == expected


def test_job_counts_match_reference_sql(spark, sample_dir):
    expected = run_sql(
        (files("gridload.llm") / "sql/repetition_counts.sql").read_text(), sample_dir
    )
    result_df = jobs.repetition_quality(spark, sample_dir)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_sets_base_failed_and_kept_flags(spark):
    heading = generate_text(1, 9)
    paragraph = generate_text(2, 40)
    cases = {
        generate_text(3, 49): (True, False),
        generate_text(3, 50): (False, True),
        f"{heading}\n{generate_text(3, 50)}\n{heading}": (False, True),
        f"{paragraph} {generate_text(3, 80)} {paragraph}": (False, False),
        f"{paragraph} {generate_text(3, 79)} {paragraph}": (True, False),
        f"{paragraph} {generate_text(3, 500)} {paragraph}": (False, True),
    }
    actual = collect_sorted_rows(
        measure_repetition(documents(spark, list(cases))),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_coverage_rules_do_not_reject_documents_labelled_high_quality(
    spark, sample_dir
):
    rejected_df = jobs.repetition_quality(spark, sample_dir).filter(
        "NOT base_failed AND NOT kept"
    )
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    assert high_quality_ids.isdisjoint(collect_by_id(rejected_df))


def test_filter_leaves_passing_rows_unchanged(spark):
    docs_df = documents(spark, [generate_text(1, 60), None, "", "ha " * 60], "kept")
    assert (
        collect_sorted_rows(drop_repetitive(docs_df.union(docs_df)))
        == [(0, generate_text(1, 60), "mine")] * 2
    )


@pytest.mark.parametrize("operator", [measure_repetition, drop_repetitive])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_ngram_sizes_and_thresholds_are_configurable(spark):
    rules = RepetitionRules(min_words=0, free_chars=0, max_ngram_coverage={2: 0.4})
    docs_df = documents(spark, ["a b c a b", "a b a b"])
    assert collect_sorted_rows(
        measure_repetition(docs_df, rules), "dup_2gram_coverage", "kept"
    ) == [
        (0.4, True),
        (0.5, False),
    ]
    with pytest.raises(ValueError):
        dataclasses.replace(rules, max_ngram_coverage={1: 0.5})
