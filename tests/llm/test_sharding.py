"""Test that rendezvous hashing distributes keys by weight and minimizes movement on resharding."""

import math
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col
from pytest import approx

from gridload.llm import jobs
from gridload.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.support import documents, create_df, read_sample_rows
from tests.support import collect_sorted_rows

N_KEYS = 60_000


@pytest.fixture
def keys(spark):
    return spark.range(N_KEYS).toDF("doc_id")


def assert_contiguous_slots(assigned_df):
    shard_slots = collect_sorted_rows(assigned_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = dict(
        keys.groupBy(shard_for_key(col("doc_id"), [1, 0, 2, 0.5, 6.5]))
        .count()
        .collect()
    )
    assert counts == approx({0: 6000, 2: 12_000, 3: 3000, 4: 39_000}, rel=0.06)


@pytest.mark.parametrize(
    ("new", "end", "shard", "share"),
    [
        ([1] * 11, "to_shard", 10, 1 / 11),
        ([1] * 9, "from_shard", 9, 1 / 10),
        ([1, 1, 0, *[1] * 7], "from_shard", 2, 1 / 10),
        ([3, *[1] * 9], "to_shard", 0, 3 / 12 - 1 / 10),
    ],
)
def test_resharding_moves_keys_only_to_or_from_changed_shard(
    keys, new, end, shard, share
):
    moved_counts_df = find_moved_records(keys, [1] * 10, new).groupBy(end).count()
    assert dict(moved_counts_df.collect()) == approx({shard: share * N_KEYS}, rel=0.05)


def test_slots_are_contiguous_and_independent_of_partitioning(keys):
    assigned_df = assign_shards(keys, [1, 20, 1])
    assert_contiguous_slots(assigned_df)
    assert collect_sorted_rows(
        assign_shards(keys.repartition(7), [1, 20, 1])
    ) == collect_sorted_rows(assigned_df)


def test_handles_hot_key_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (i // 2 or None, "hot" if i % 3 else None, "stale", "mine") for i in range(900)
    ]
    records_df = create_df(
        spark, rows, "doc_id long, source string, Shard string, `bucket.id` string"
    )
    assigned_df = assign_shards(records_df, [1] * 40, key="source")
    assert assigned_df.columns == ["doc_id", "source", "bucket.id", "shard", "slot"]
    assert (
        len(set(collect_sorted_rows(assigned_df, "source", "shard"))) == 2
        and assigned_df.count() == 900
    )
    assert_contiguous_slots(assigned_df)


def test_written_shards_contain_all_records(spark, tmp_path):
    assigned_df = assign_shards(
        documents(spark, [None, "", "long " * 100_000] * 20), [1] * 3
    )
    write_shards(assigned_df, f"{tmp_path}/shards", rows_per_file=8)
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(stored_df, *assigned_df.columns) == collect_sorted_rows(
        assigned_df
    )


def test_manifest_describes_every_document(spark, sample_dir):
    manifest_df = jobs.shard_manifest(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows(sample_dir)
    }
    expected = sorted(
        (i, len(text) + 16, zlib.crc32(text), "key") for i, text in texts.items()
    )
    assert (
        collect_sorted_rows(manifest_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert set(collect_sorted_rows(manifest_df, "shard")) == {
        (shard,) for shard in range(40)
    }
    assert set(
        collect_sorted_rows(manifest_df.filter("grown_shard <> shard"), "grown_shard")
    ) == {(40,)}
    assert_contiguous_slots(manifest_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), [1, 1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("doc_id"), weights)


def test_assigns_each_key_to_shard_with_lowest_rendezvous_score(spark):
    def compute_score(key, shard):
        seed = xxhash.xxh64_intdigest(str(key).encode(), 42)
        hash_bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        return -math.log((hash_bits + 0.5) / 2**52) / weights[shard]

    weights = [1.0, 0.0, 2.5, 0.5, 1.0]
    result_df = spark.range(-500, 500).select("id", shard_for_key(col("id"), weights))
    expected = [
        (key, min((compute_score(key, shard), shard) for shard in (0, 2, 3, 4))[1])
        for key in range(-500, 500)
    ]
    assert collect_sorted_rows(result_df) == expected
