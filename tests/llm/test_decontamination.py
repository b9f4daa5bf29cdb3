"""Decontamination tests using injected benchmark leaks and a brute-force reference search."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from gridload.llm import jobs
from gridload.llm.bloom import BloomFilter
from gridload.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def benchmark(spark, texts):
    return create_df(spark, list(enumerate(texts)), "item_id long, text string")


def collect_leak_pairs(leaks):
    return collect_sorted_rows(leaks, "doc_id", "item_id")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    inserted_df = create_df(
        spark, [(value,) for value in hashes[:5000].tolist()], "hash long"
    )
    matches = BloomFilter.of(inserted_df, max_bytes=2**20).find(hashes)
    assert matches[:5000].tolist() == list(range(5000)) and len(matches) < 5020
    assert BloomFilter.of(inserted_df, max_bytes=1000).words.nbytes == 512


@pytest.mark.parametrize("filter_bytes", [2**20, 16])
def test_detects_items_of_any_length_at_any_offset(spark, filter_bytes):
    items = [
        generate_text(n, n, 10**6) for n in (1, 2, 4, 5, 6, *range(7, 70, 3), 300, 1000)
    ]
    texts = [
        f"{generate_text(-1, [0, 30, 16_380][n % 3])} «{item.upper().replace(' ', ', ')}»{' x' * (n % 2)}"
        for n, item in enumerate(items)
    ]
    rules = LeakRules(filter_bytes=filter_bytes)
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS], "item_id", "start")
    leaks = find_leaks(docs, benchmark(spark, [*items, None, "", "?!"]), rules)
    assert collect_sorted_rows(leaks) == [
        (n, n, 1.0, t.index("«") + 1, t.index("»")) for n, t in enumerate(texts)
    ]
    assert "text#" not in get_physical_plan(leaks)


def test_scans_documents_once_for_two_million_word_benchmark(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    text_expr = "array_join(transform(sequence(1, 100), n -> hex(xxhash64(id, n))), ' ') AS text"
    items = spark.range(20_000).selectExpr("id AS item_id", text_expr)
    rows_read = spark.sparkContext.accumulator(0)
    docs = spark.range(0, 40_000, 200).selectExpr("id AS doc_id", text_expr)
    leaks = find_leaks(docs.mapInArrow(count_rows, docs.schema), items)
    assert collect_leak_pairs(leaks) == [(n, n) for n in range(0, 20_000, 200)]
    assert rows_read.value == 200


def test_similarity_threshold_is_inclusive_for_excerpts(spark):
    words = generate_text(1, 54).split()
    excerpts = [words[:44], words[10:], words[:43], words[:27], words[27:], words[::-1]]
    docs = documents(spark, [" ".join(excerpt) for excerpt in excerpts]).coalesce(1)
    leaks = find_leaks(docs, benchmark(spark, [" ".join(words)]))
    assert collect_sorted_rows(leaks, "doc_id", "similarity") == [(0, 0.8), (1, 0.8)]


def test_detects_edited_copies_with_high_recall(spark):
    items = [generate_text(seed, 30 + seed % 40) for seed in range(400)]
    texts = [
        f"{generate_text(500 + n, 50)} {apply_random_edits(item, 1, n)} end"
        for n, item in enumerate(items)
    ]
    pairs = collect_leak_pairs(
        find_leaks(documents(spark, texts), benchmark(spark, items))
    )
    assert all(doc_id == item_id for doc_id, item_id in pairs) and len(
        pairs
    ) >= 0.98 * len(items)


def test_detects_all_copies_with_phrase_inserted_in_middle(spark):
    # Synthetic items: (word count, words inserted at the midpoint, words removed there).
    cases = [(30, 5, 0), (40, 8, 0), (50, 10, 0), (59, 6, 6), (84, 42, 0)] * 20
    cases += [(30, 17, 0), (30, 40, 0), (30, 400, 0), (30, 50_000, 0)]
    items = [generate_text(seed, n_words) for seed, (n_words, _, _) in enumerate(cases)]
    texts = []
    for item, (n_words, n_added, n_removed) in zip(items, cases):
        words = item.split()
        words[n_words // 2 : n_words // 2 + n_removed] = generate_text(
            500, n_added
        ).split()
        texts.append(f"{generate_text(501, 50)} {' '.join(words)} end")
    leaks = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert collect_leak_pairs(leaks) == [(n, n) for n in range(len(cases))]


@pytest.mark.parametrize(
    ("similarity", "reach"), [(0.3, 1.5), (0.8, 1.5), (0.95, 1.5), (0.8, None)]
)
def test_search_matches_brute_force_window_scoring(spark, similarity, reach):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    # Use a tiny vocabulary so that shingles repeat within and across the synthetic items.
    rng = random.Random(0)
    items = [
        f"{generate_text(0, n % 3 * 8)} {generate_text(n, 5 + 2 * n, 3)}".strip()
        for n in range(1, 25)
    ]
    copies = [apply_random_edits(rng.choice(items), n % 3, n) for n in range(120)]
    texts = [" ".join(copies[n : n + 2]) for n in range(0, 120, 2)]
    item_frequency = Counter(s for item in items for s in get_shingles(item.split()))
    expected = {}
    for item_id, item in enumerate(map(str.split, items)):
        weights, window_size = {
            s: 1 / item_frequency[s] for s in get_shingles(item)
        }, int(len(item) * (reach or 99))
        for doc_id, words in enumerate(map(str.split, texts)):
            windows = (
                get_shingles(words[i : i + window_size]) for i in range(len(words))
            )
            max_weight = max(
                sum(weights.get(s, 0) for s in window) for window in windows
            )
            if (score := round(max_weight / sum(weights.values()), 12)) >= similarity:
                expected[doc_id, item_id] = score
    docs = documents(spark, texts).coalesce(1)
    rules = LeakRules(5, similarity, reach)
    leaks = find_leaks(docs, benchmark(spark, items), rules).collect()
    assert expected and {(r.doc_id, r.item_id): r.similarity for r in leaks} == approx(
        expected
    )


def test_shared_instruction_is_downweighted(spark):
    instruction = generate_text(0, 94)
    items = benchmark(
        spark, [f"{instruction} {generate_text(seed, 10)}" for seed in range(1, 10)]
    )
    docs = documents(spark, [instruction, f"{instruction} {generate_text(3, 10)}"])
    assert collect_leak_pairs(find_leaks(docs, items)) == [(1, 2)]
    low_threshold_leaks = find_leaks(docs.limit(1), items, LeakRules(similarity=0.4))
    assert (
        collect_sorted_rows(low_threshold_leaks, "similarity") == [approx((0.5,))] * 9
    )


def test_detects_question_without_shared_instruction(spark):
    # Synthetic questions, all prefixed with the same synthetic instruction.
    instruction = generate_text(0, 20)
    questions = [generate_text(seed, 30) for seed in range(1, 201)]
    items = benchmark(spark, [f"{instruction} {question}" for question in questions])
    texts = [
        f"{generate_text(500, n % 2 * 40)} «{question}»"
        for n, question in enumerate(questions)
    ]
    leaks = find_leaks(documents(spark, [*texts, instruction]), items)
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "start", "end") == [
        (n, n, text.index("«") + 1, text.index("»")) for n, text in enumerate(texts)
    ]


def test_drops_all_rows_of_contaminated_document(spark):
    item = generate_text(1, 20)
    docs = documents(spark, [f"{item} " * 500, None, generate_text(2, 20)], "row")
    items = benchmark(spark, [item])
    assert collect_leak_pairs(find_leaks(docs, items.union(items))) == [(0, 0)]
    clean_docs = drop_contaminated(docs.union(docs), items)
    assert (
        collect_sorted_rows(clean_docs, "doc_id", "row")
        == [(1, "mine")] * 2 + [(2, "mine")] * 2
    )


@pytest.mark.parametrize(("texts", "items"), [([], ["some item"]), (["some text"], [])])
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    assert find_leaks(documents(spark, texts), benchmark(spark, items)).collect() == []


def test_job_matches_naive_substring_search(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(''.join(c if c.isalnum() else ' ' for c in text.lower()).split())} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_sample_rows(sample_dir)
    }
    expected = [
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    ]
    assert expected and collect_leak_pairs(
        jobs.benchmark_leaks(spark, sample_dir)
    ) == sorted(expected)
