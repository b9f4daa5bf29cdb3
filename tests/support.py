"""Helpers for building small inputs and comparing results."""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gridload import schema
from gridload.catalog import JobFunction
from gridload.sources.folders import Folder
from gridload.statements import get_job_sql, with_views

SCHEMAS = {
    "readings": schema.READINGS_SCHEMA,
    "reading_files": schema.RECEIVED_EXPORTS_SCHEMA,
    "reading_feed": schema.FEED_SCHEMA,
    "range_requests": schema.REQUESTS_SCHEMA,
}

# Every example runs Spark jobs, so property tests use a small, deterministic set of examples.
few_examples = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def reading(location: str | None, timestamp: str | datetime, **values: object) -> dict:
    """Build a reading with day and hour derived from its timestamp, unless set in ``values``."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    time_fields = {
        "datetime_hourly": timestamp,
        "day": timestamp.date(),
        "hour": timestamp.hour,
    }
    return {"location": location, **time_fields, **values}


def message(message_id: int, published_at: str, row: dict) -> dict:
    """Build a feed message containing a reading."""
    return {
        "message_id": message_id,
        "published_at": datetime.fromisoformat(published_at),
        **row,
    }


def write_tables(
    folder: Path, rows_per_file: int = 700, **tables: Sequence[dict]
) -> str:
    """Append rows to the input tables in ``folder`` as new Parquet files and return its path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
        for start in range(0, len(rows) or 1, rows_per_file):
            index = len(list(table_dir.iterdir()))
            pq.write_table(
                table.slice(start, rows_per_file),
                table_dir / f"part-{index:04d}.parquet",
            )
    return str(folder)


def create_readings_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a readings DataFrame, filling omitted columns with null."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema.READINGS_SCHEMA))
    return spark.createDataFrame(table, schema.READINGS_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with untruncated scan filters."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow for NumPy assertions."""
    return df.toArrow().to_pandas()


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class InjectedFailure(Exception):
    """Simulated write failure injected by ``stopping``."""


@contextmanager
def stopping(at_write: int, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before write ``at_write``, or after it if ``published``."""
    original_create = Folder.create
    write_counter = itertools.count()

    def create_or_fail(folder: Folder, *args: object) -> None:
        should_fail = next(write_counter) == at_write
        if published or not should_fail:
            original_create(folder, *args)
        if should_fail:
            raise InjectedFailure("stopped by the test")

    with mock.patch.object(Folder, "create", create_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, registering each referenced input table in ``data_dir`` as a view."""
    # Spark's threads keep this module's globals alive at exit, which DuckDB reports as a leak.
    import duckdb

    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
    return connection.sql(sql).to_arrow_table()


def run_sql_with_views(data_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL on ``data_dir`` in DuckDB, with the library's views available."""
    return run_sql(with_views(sql), data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches ``sql`` run on ``data_dir`` with the library's views."""
    assert_same_rows(result.toArrow(), run_sql(with_views(sql), data_dir))


def assert_matches_job_sql(result: DataFrame, job: JobFunction, data_dir: str) -> None:
    """Assert that ``result`` matches the job's SQL statement run on ``data_dir``."""
    assert_same_rows(result.toArrow(), run_sql(get_job_sql(job), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows in any order, within floating-point tolerance."""
    names = actual.column_names
    assert sorted(names) == sorted(expected.column_names), f"unexpected columns {names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    nullable_schema = pa.schema([(field.name, field.type) for field in actual.schema])
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected.select(names).cast(nullable_schema))
    for name in names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"the values of {name} differ"


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by floats cast to float32, then at full precision."""
    scalar_cols = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    exact_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    float_cols = [column for column in scalar_cols if pa.types.is_floating(column.type)]
    sort_keys = [
        *exact_cols,
        *(column.cast(pa.float32()) for column in float_cols),
        *float_cols,
    ]
    names = [str(i) for i in range(len(sort_keys))]
    indices = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return table.take(indices)


def groups(pdf, *keys):
    """Split a pandas DataFrame into a dict of groups, using a placeholder for null locations."""
    return dict(list(pdf.fillna({"location": "(null)"}).groupby(list(keys))))


def assert_within_rank_error(sorted_values, estimates, quantiles, rank_error):
    """Assert that each estimate is an input value within the allowed rank error of its quantile."""
    n = len(sorted_values)
    min_rank = np.searchsorted(sorted_values, estimates, "left")
    max_rank = np.searchsorted(sorted_values, estimates, "right") - 1
    target_rank = np.asarray(quantiles) * (n - 1)
    assert (min_rank <= max_rank).all()
    assert (
        np.maximum(min_rank - target_rank, target_rank - max_rank) <= rank_error * n + 1
    ).all()


def assert_curves_within_tolerance(result, loads, keys, step, rank_error):
    curves = groups(to_pandas(result).sort_values("percent"), *keys)
    expected = groups(loads, *keys)
    assert curves.keys() == expected.keys()
    for key, curve in curves.items():
        sorted_loads = np.sort(expected[key].energy)
        energy = curve.energy.to_numpy()
        assert list(curve.percent) == list(range(0, 101, step))
        assert set(curve.n_loads) == {len(sorted_loads)}
        assert (energy[0], energy[-1]) == (sorted_loads[-1], sorted_loads[0])
        assert (np.diff(energy) <= 0).all()
        assert_within_rank_error(
            sorted_loads, energy, 1 - curve.percent / 100, rank_error
        )
