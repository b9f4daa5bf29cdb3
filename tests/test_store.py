"""Tests for table storage and the shared scratch directory for intermediate results."""

import re
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from gridload.days import DayRange
from gridload.operators.revisions import keep_latest_revisions, drop_superseded
from gridload.plans.maintenance import compact_table
from gridload.scratch import checkpoint, resolve_output_dir, get_shared_dir
from gridload.sources.store import CHANGES, FULL, BatchStore, Table
from tests.support import get_physical_plan, collect_sorted_rows, stopping

SCHEMA = "zone string, value int"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_reading_missing_table_raises_unless_schema_is_provided(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.read()
    empty_df = Table(spark, str(tmp_path), schema=SCHEMA).read()
    assert (empty_df.columns, empty_df.count()) == (["zone", "value"], 0)


def test_interrupted_write_leaves_table_unchanged(table, frame):
    table.replace(frame(("A", 1)))
    with stopping(at_write=0):
        table.replace(frame(("A", 2)))
    assert collect_sorted_rows(table.read()) == [("A", 1)]
    table.replace(frame(("A", 3)))
    assert collect_sorted_rows(table.read()) == [("A", 3)]
    assert [Path(batch_dir).exists() for batch_dir in table.obsolete_folders()] == [
        True,
        True,
    ]


def test_changes_supersede_earlier_rows_by_key_including_null_keys(table, frame):
    def get_current_rows(keys_df=None):
        changes_df = table.history(kind=CHANGES)
        return collect_sorted_rows(
            drop_superseded(table.history(keys_df), changes_df, ["zone"])
        )

    table.replace(frame(("A", 1), ("A", 2), ("B", 3), ("B", 3), (None, 4)))
    table.revise(frame(("A", 5), (None, 6), ("C", 7)))
    table.revise(frame(("C", None)))
    assert get_current_rows() == [(None, 6), ("A", 5), ("B", 3), ("B", 3), ("C", None)]
    assert get_current_rows(frame((None, 0), ("A", 0)).select("zone")) == [
        (None, 6),
        ("A", 5),
    ]


def test_keeps_latest_revision_even_when_value_is_null(table, frame):
    table.replace(frame(("A", 1), ("B", 2), (None, 3)))
    table.revise(frame((None, 4), ("B", None)))
    assert collect_sorted_rows(keep_latest_revisions(table.history(), ["zone"])) == [
        (None, 4),
        ("A", 1),
        ("B", None),
    ]
    table.revise(frame(("B", 5)))
    assert collect_sorted_rows(keep_latest_revisions(table.history(), ["zone"])) == [
        (None, 4),
        ("A", 1),
        ("B", 5),
    ]


@pytest.mark.parametrize("write", [Table.append, Table.revise])
def test_writes_are_idempotent_per_batch_id(table, frame, write):
    for batch_id, row in [(0, ("A", 1)), (0, ("A", 9)), (1, ("B", 2)), (1, ("B", 9))]:
        write(table, frame(row), batch_id)
    assert collect_sorted_rows(table.read()) == [("A", 1), ("B", 2)]


def test_append_new_skips_existing_keys(table, frame):
    table.append_new(frame(("A", 1), (None, 2)), ["zone"])
    table.append_new(frame(("A", 9), (None, 9), ("B", 3), ("B", 3)), ["zone"])
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("A", 1),
        ("B", 3),
        ("B", 3),
    ]


@pytest.mark.parametrize(
    ("write", "kept"), [(Table.revise, [2]), (Table.append, [0, 1, 2])]
)
def test_compaction_preserves_rows_and_batch_progress(
    spark, frame, tmp_path, write, kept
):
    table = Table(spark, f"{tmp_path}/counts", writer="stream")
    for batch_id in range(3):
        write(table, frame(("A", batch_id), (f"Z{batch_id}", 0)), batch_id)
    compact_table(spark, str(tmp_path), str(tmp_path), table="counts", key=["zone"])
    expected = [
        *(("A", batch_id) for batch_id in kept),
        ("Z0", 0),
        ("Z1", 0),
        ("Z2", 0),
    ]
    (compacted_dir,) = tmp_path.glob("counts/batch=*3-full-*")
    assert collect_sorted_rows(spark.read.parquet(str(compacted_dir))) == expected
    assert len(table.obsolete_folders()) == 3
    table.append(frame(("A", 9)), 2)
    table.append(frame(("B", 3)), 3)
    assert collect_sorted_rows(table.read()) == sorted([*expected, ("B", 3)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_concurrent_writers_cannot_both_commit(spark, tmp_path):
    first_store, second_store = (BatchStore(spark, str(tmp_path)) for _ in range(2))
    first_batch = first_store.begin(FULL)
    second_batch = second_store.begin(FULL)
    first_store.complete(first_batch)
    with pytest.raises(FileExistsError):
        second_store.complete(second_batch)
    assert second_store.batches() == [first_batch]


JAN, FEB, MAR, APR = (date(2021, month, 9) for month in range(1, 5))


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "zone string, day date, value int"
    )


def test_single_day_lookup_prunes_to_one_month_partition(
    spark, either_scale, dated, tmp_path
):
    table = Table(spark, str(tmp_path), dated_by="day")
    table.replace(dated(("A", JAN, 1), ("A", FEB, 2), ("B", FEB, 3), ("A", None, 4)))
    table.revise(dated(("A", FEB, 5), ("A", MAR, 6)))
    latest_df = keep_latest_revisions(
        table.history(dated(("A", FEB, 0)).drop("value")), ["zone", "day"]
    )
    assert re.search(
        r"PartitionFilters: .*in_month#\d+ = 2021-02", get_physical_plan(latest_df)
    )
    assert collect_sorted_rows(latest_df) == [("A", FEB, 5)]
    assert collect_sorted_rows(
        table.read(matching=dated(("A", None, 0)).select("day"))
    ) == [("A", None, 4)]
    assert collect_sorted_rows(table.read(days=DayRange(MAR, APR))) == [("A", MAR, 6)]


def test_compaction_requires_key_for_revisions_and_preserves_partitioning(
    spark, dated, tmp_path
):
    table = Table(spark, f"{tmp_path}/counts", dated_by="day")
    table.replace(dated(("A", JAN, 1), ("B", FEB, 2)))
    table.revise(dated(("B", MAR, 4)))
    with pytest.raises(ValueError, match="name the key"):
        compact_table(spark, str(tmp_path), str(tmp_path), table="counts")
    compact_table(spark, str(tmp_path), str(tmp_path), table="counts", key=["zone"])
    assert collect_sorted_rows(table.read(), "value") == [(1,), (4,)]
    partition_dirs = tmp_path.glob("counts/batch=*2-full-*/in_month=*")
    assert sorted(path.name[-2:] for path in partition_dirs) == ["01", "03"]


def test_empty_partitioned_table_preserves_columns(spark, dated, tmp_path):
    Table(spark, str(tmp_path), dated_by="day").replace(dated())
    assert Table(spark, str(tmp_path)).read().columns == ["zone", "day", "value"]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint(spark.range(3))
    assert list(Path(shared_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3
    assert resolve_output_dir(spark, None).startswith(shared_dir)
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
