"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from gridload.llm import jobs
from gridload.llm.components import connected_components
from gridload.llm.jaccard.bundles import Bundle, pairwise_overlaps
from gridload.llm.jaccard.families import SETS_PER_CHUNK, bundle_sets
from gridload.llm.jaccard.index import (
    find_candidate_group_pairs,
    index_bundles,
    find_candidate_entry_pairs,
)
from gridload.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from gridload.llm.jaccard.sets import Similarity, find_singletons, build_full_sets
from gridload.llm.jaccard.templates import covering_masks, regroup_by_template
from gridload.statements import get_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    create_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, configured, collect_sorted_rows, run_sql


def get_shingles(text, n):
    words = words_of((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_clusters(texts, similarity):
    """Return the shingle sets, the Jaccard index of each similar pair, and the cluster IDs."""
    sets = [get_shingles(text, similarity.words) for text in texts]
    pairs = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }
    cluster_ids = list(range(len(texts)))
    for i, j in pairs:
        low, high = sorted((cluster_ids[i], cluster_ids[j]))
        cluster_ids = [low if label == high else label for label in cluster_ids]
    return sets, pairs, cluster_ids


def generate_near_duplicate_corpus():
    """Generate exact and near duplicates, an edit chain, shared passages and repetitive texts."""
    base_text = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain = [generate_text(3, 200)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text, base_text.upper(), base_text.replace(" ", "\n")] * 3,
        *(apply_random_edits(base_text, seed % 7, seed) for seed in range(120)),
        *chain,
        *(f"{passage} {generate_text(seed, seed % 12)}" for seed in range(100, 150)),
        *(generate_text(seed, 40, vocabulary=2) for seed in range(200, 250)),
        *(generate_text(seed, 80) for seed in range(300, 330)),
        *(
            apply_random_edits(generate_text(4, 20_000), 30 * seed, seed)
            for seed in range(3)
        ),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "portion_sets"),
    [(Similarity(3, 90), "256"), (Similarity(5, 80), "6")],
)
def test_clusters_match_brute_force(spark, similarity, portion_sets):
    texts = generate_near_duplicate_corpus()
    sets, _, cluster_ids = brute_force_clusters(texts, similarity)
    with configured(spark, {SETS_PER_CHUNK.key: portion_sets}):
        actual = collect_sorted_rows(
            cluster_near_duplicates(
                documents(spark, texts, "size", "set_id"), similarity
            )
        )
    assert actual == [(i, len(sets[i]), cluster_ids[i]) for i in range(len(texts))]


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, at_scale):
    texts = generate_near_duplicate_corpus()
    similarity = Similarity(3, 85)
    sets, pairs, _ = brute_force_clusters(texts, similarity)
    set_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    with configured(spark, {SETS_PER_CHUNK.key: "6"}):
        actual = find_similar_pairs(documents(spark, texts), similarity)
        assert collect_sorted_rows(actual.members, "doc_id", "set_id") == list(
            enumerate(set_ids)
        )
        expected = [
            (i, j, jaccard)
            for (i, j), jaccard in pairs.items()
            if (set_ids[i], set_ids[j]) == (i, j)
        ]
        assert collect_sorted_rows(actual.links) == expected


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    letters = "a b c d e f g h i j"
    rows = [
        *[(5, letters, "delivered twice")] * 2,
        (7, letters[:-2], "exactly 9 of 10"),
        (8, letters[4:], "only 8 of 10"),
        (None, letters, "no id"),
        *[(1, None, "null"), (2, "", "empty")],
    ]
    docs = create_df(spark, rows, "doc_id long, text string, component_id string")
    deduplicated = drop_near_duplicates(docs, Similarity(1, 90))
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [None, 1, 2, 5, 8]


def test_duplicate_doc_id_uses_last_text_in_sort_order(spark):
    rows = [(1, "a b"), (1, "x y z"), (1, None), (2, "a b"), (3, "x y z"), (3, "x y z")]
    clusters = cluster_near_duplicates(
        create_df(spark, rows, "doc_id long, text string"), Similarity(1, 90)
    )
    assert collect_sorted_rows(clusters) == [(1, 3, 1), (2, 2, 2), (3, 3, 1)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    job = jobs.near_duplicate_classes
    assert_same_rows(
        job(spark, sample_dir).toArrow(), run_sql(get_job_sql(job), sample_dir)
    )


def test_documents_sharing_only_a_short_passage_are_singletons(spark):
    texts = [
        f"{generate_text(0, 30)} {generate_text(seed, 400)}" for seed in range(1, 50)
    ]
    assert len(
        collect_by_id(find_singletons(documents(spark, texts), Similarity()))
    ) == len(texts)


def test_near_duplicates_connected_only_through_original_form_few_groups(spark):
    original = generate_text(1, 400)
    texts = [*(apply_random_edits(original, 5, seed) for seed in range(300)), original]
    similarity = Similarity(3, 90)
    with configured(spark, {SETS_PER_CHUNK.key: "10"}):
        bundles = bundle_sets(
            build_full_sets(documents(spark, texts), similarity), similarity, False
        )
    groups = [group for (group,) in collect_sorted_rows(bundles, "group")]
    assert groups.count(300) >= 25 and len(set(groups)) <= 8


def generate_templated_pages(n_pages, seed=0):
    """Yield synthetic 400-word pages with 31 template slots, each set to one of three values."""
    rng = random.Random(seed)
    words = generate_text(1, 400, 10**6).split()
    for _ in range(n_pages):
        words[10:382:12] = [f"slot{slot}-{rng.randrange(3)}" for slot in range(31)]
        yield " ".join(words)


def test_templated_page_clusters_match_brute_force(spark):
    texts, similarity = list(generate_templated_pages(400)), Similarity(3, 90)
    for i, other_page in enumerate(generate_templated_pages(150, seed=1)):
        words = texts[i - 75].split()
        n_replaced = 12 * (4 + i % 10)
        words[:n_replaced] = other_page.split()[:n_replaced]
        texts.append(apply_random_edits(" ".join(words), i % 25 == 0, i))
    texts += [texts[n].replace(f"slot{n}-", "rare") for n in range(5)]
    _, pairs, cluster_ids = brute_force_clusters(texts, similarity)
    docs = documents(spark, texts)
    bundles = bundle_sets(build_full_sets(docs, similarity), similarity, False)
    assert len(pairs) > 70 and regroup_by_template(bundles, similarity)[1].count() > 0
    actual = cluster_near_duplicates(docs, similarity)
    assert collect_sorted_rows(actual, "doc_id", "component_id") == list(
        enumerate(cluster_ids)
    )


@pytest.mark.parametrize(
    ("similarity", "radius"), [(Similarity(3, 90), 6), (Similarity(5, 80), 8)]
)
def test_template_regrouping_prunes_dissimilar_candidate_pairs(
    spark, similarity, radius
):
    texts = list(generate_templated_pages(2000))
    slots = np.array([text.split()[10:382:12] for text in texts]).T
    n_similar_pairs = np.triu(
        sum(slot[:, None] != slot for slot in slots) <= radius, 1
    ).sum()
    sets = build_full_sets(documents(spark, texts), similarity)
    regrouped, candidate_pairs = regroup_by_template(
        bundle_sets(sets, similarity, False), similarity
    )
    assert regrouped.count() > 10 and candidate_pairs.count() <= n_similar_pairs
    assert (
        find_candidate_group_pairs(
            index_bundles(regrouped, similarity), similarity
        ).count()
        <= 2
    )


@pytest.mark.parametrize(("n_slots", "radius"), [(12, 0), (12, 4), (14, 10)])
def test_every_slot_subset_within_radius_is_excluded_by_some_mask(n_slots, radius):
    masks = covering_masks(n_slots, radius, seed=0)
    for slots in itertools.combinations(range(n_slots), radius):
        assert not masks[:, list(slots)].any(axis=1).all()


def test_pairwise_overlaps_match_exact_intersection_sizes():
    rng = np.random.default_rng(0)
    left, right = (
        [np.unique(rng.integers(0, 9000, 7000)) for _ in range(n)] for n in (5, 7)
    )
    bundles = (
        Bundle.of(np.arange(len(sets)), sets).to_bytes() for sets in (left, right)
    )
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert pairwise_overlaps(*map(Bundle.from_bytes, bundles)).tolist() == expected


def test_candidate_entry_pairs_match_brute_force_positional_filter():
    rng = random.Random(0)
    similarity = Similarity(3, 80)
    sizes = [rng.randint(20, 40) for _ in range(300)]
    entries = sorted((rng.randrange(3), n, rng.randint(0, n // 5)) for n in sizes)
    expected = {
        (j, i)
        for (i, a), (j, b) in itertools.combinations(enumerate(entries), 2)
        if a[0] == b[0] and 180 * min(a[1] - a[2], b[1] - b[2]) >= 80 * (a[1] + b[1])
    }
    actual = list(zip(*find_candidate_entry_pairs(*np.array(entries).T, similarity)))
    assert len(actual) == len(expected) and set(actual) == expected


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 200)),
        (7, None),
    ]
    roots = collect_sorted_rows(
        connected_components(create_df(spark, [*edges, (900, 900)], "a long, b long"))
    )
    star = [(node, 100) for node in (*range(101, 200), 500)]
    assert roots == [*((node, -20) for node in range(-19, 20)), *star]
