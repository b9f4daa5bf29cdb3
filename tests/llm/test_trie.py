"""Compare the prefix trie with a dictionary-based reference, using synthetic conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from gridload.llm import jobs
from gridload.llm.trie import build_trie, with_end_digests
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text
from tests.support import assert_matches_job_sql, collect_sorted_rows


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(conversations):
    """Compute the expected trie rows from a mapping of conversation IDs to (role, text) lists."""
    ids_by_path = defaultdict(list)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for conv_id, turns in conversations.items():
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            ids_by_path[path[:depth]].append(conv_id)
    child_counts = Counter(path[:-1] for path in ids_by_path if path)
    for path, ids in ids_by_path.items():
        for depth in range(len(path) + 1):
            leaf_counts[path[:depth]] += not child_counts[path]
            saved_bytes[path[:depth]] += (
                (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
            )
    return sorted(
        (
            *(min(ids), len(path), min(ids_by_path[path[:-1]]) if path else None),
            *(len(ids), child_counts[path], leaf_counts[path], saved_bytes[path]),
            hash_ids(
                conv_id for conv_id in ids if len(conversations[conv_id]) == len(path)
            ),
        )
        for path, ids in ids_by_path.items()
    )


def create_turns_df(spark, rows):
    turns = create_df(spark, rows, "conv_id long, turn long, role string, text string")
    return turns.withColumns(
        {name: lit("mine") for name in ("depth", "place", "size", "count")}
    )


def collect_trie_rows(spark, conversations, **options):
    rows = [
        (c, 3 * n - 5, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids = create_df(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    return collect_sorted_rows(
        with_end_digests(build_trie(create_turns_df(spark, rows), ids, **options))
    )


def generate_branching_conversations(n_conversations, max_new_turns):
    """Generate conversations that each add zero or more turns to a prefix of an earlier one."""
    rng, conversations = random.Random(1), [[]]
    for _ in range(n_conversations):
        parent = rng.choice(conversations[-5:])
        new_turns = [
            (rng.choice(["user", "assistant", "", None]), rng.choice(EDGE_CASE_TEXTS))
            for _ in range(rng.randint(0, max_new_turns))
        ]
        conversations.append(
            parent[: len(parent) - rng.choice([0, 0, 1, 3, 9])] + new_turns
        )
    return dict(
        zip(rng.sample(range(-50_000, 50_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize("band_height", [3, 32, 1000])
def test_trie_is_independent_of_band_height(spark, band_height):
    conversations = generate_branching_conversations(90, 8)
    assert max(map(len, conversations.values())) > 32
    assert collect_trie_rows(
        spark, conversations, band_height=band_height
    ) == brute_force_trie(conversations)


def test_trie_handles_long_conversations_and_skewed_prefix_at_scale(spark, at_scale):
    long_conv = [("user", generate_text(n, 2)) for n in range(300)]
    conversations = {
        **{
            n: [("system", "Be brief."), ("user", generate_text(n % 7, 3))]
            for n in range(400)
        },
        **{
            500: long_conv,
            501: long_conv[:120],
            502: [*long_conv[:79], ("user", generate_text(0, 60_000))],
        },
        503: [long_conv[1], long_conv[0], *long_conv[2:]],
    }
    assert collect_trie_rows(spark, conversations) == brute_force_trie(conversations)


def test_trie_handles_null_tied_and_duplicate_turns(spark):
    rows = [
        *[(7, None, "user", "né"), (7, 0, "a", "bc"), (7, 0, "a", "bc")],
        *[(8, 5, "user", "né"), (8, 6, "a", "bc")],
        *[(9, 1, "user", "né"), (9, 2, "ab", "c")],
        (None, 0, "user", "no conversation"),
    ]
    trie = build_trie(create_turns_df(spark, rows))
    assert collect_sorted_rows(trie.nodes) == [
        (7, 0, None, 3, 1, 2, 8),
        (7, 1, 7, 3, 2, 2, 8),
        (7, 2, 7, 2, 1, 1, 2),
        (7, 3, 7, 1, 0, 1, 0),
        (9, 2, 7, 1, 0, 1, 0),
    ]
    assert collect_sorted_rows(trie.ends) == [(7, 7, 3), (8, 7, 2), (9, 9, 2)]
    unit_size_root = build_trie(create_turns_df(spark, rows), size=lit(1)).nodes.filter(
        "depth = 0"
    )
    assert collect_sorted_rows(unit_size_root, "saved_tokens") == [(3,)]


@pytest.mark.parametrize("conversations", [{}, {4: [], 2: []}])
def test_trie_without_turns_is_empty_or_root_only(spark, conversations):
    assert collect_trie_rows(spark, conversations) == brute_force_trie(conversations)


def test_conversation_trie_matches_job_sql(spark, sample_dir):
    job = jobs.conversation_trie
    assert_matches_job_sql(job(spark, sample_dir), job, sample_dir)
