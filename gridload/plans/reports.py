"""Jobs that write all report datasets for a date range."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.operators.cost import cost_share
from gridload.operators.joins import attach
from gridload.operators.regression import fit_ols
from gridload.operators.report import CHART_DATASETS, ALL_ZONE_DATASETS, Report
from gridload.plans.ingest import ingest_readings_csv
from gridload.schema import DEFAULT_ZONE_PAIR, MAIN_ZONE, READING_KEY, ZONE_KEY
from gridload.scratch import checkpoint, resolve_output_dir
from gridload.sources.exports import CSV_FILE_PATTERN
from gridload.sources.store import FULL, BatchStore, Table, publish_table
from gridload.sources.tables import current_readings, load_readings


def range_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lo: int = 0,
    hi: int = len(CALENDAR) - 1,
    pair: tuple[str, str] = DEFAULT_ZONE_PAIR,
    heatmap_zone: str = MAIN_ZONE,
    calendar: DayRange = CALENDAR,
    also: Sequence[str] = (),
) -> DataFrame:
    """Write the report for day offsets ``lo`` to ``hi`` and return its chart points.

    Each dataset gets its own directory in a new ``report`` batch, which is committed only after all
    writes succeed. Use ``also`` to add the ``models``, ``curves`` and ``cost_shares`` datasets. The
    charts require three scans of the readings: two of all zones and one of the selected zones.
    """
    report = Report(
        load_readings(spark, data_dir, calendar.choose(lo, hi)), pair, heatmap_zone
    )
    names = list(dict.fromkeys([*CHART_DATASETS, *also]))
    store = BatchStore(spark, f"{resolve_output_dir(spark, out_dir)}/report")
    batch = store.begin(FULL)

    @inheritable_thread_target(spark)
    def write_dataset(source: Report, name: str) -> DataFrame:
        dataset = source.dataset(name)
        path = f"{store.path}/{batch.name}/{name}"
        dataset.write.parquet(path)
        return spark.read.schema(dataset.schema).parquet(path)

    # Write the datasets concurrently, since most are too small to saturate a cluster on their own.
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(write_dataset, report, name)
            for name in names
            if name in ALL_ZONE_DATASETS
        }
        report = replace(report, kept_focus=checkpoint(report.focus()))
        for name in set(names) - {*futures, "fit"}:
            futures[name] = pool.submit(write_dataset, report, name)
        report = replace(report, kept_demand=futures["demand"].result())
        futures["fit"] = pool.submit(write_dataset, report, "fit")
        datasets = {name: future.result() for name, future in futures.items()}
    store.complete(batch)
    return report.points(datasets)


def csv_range_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lo: int = 0,
    hi: int = len(CALENDAR) - 1,
    pair: tuple[str, str] = DEFAULT_ZONE_PAIR,
    heatmap_zone: str = MAIN_ZONE,
    calendar: DayRange = CALENDAR,
    also: Sequence[str] = (),
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
    reload: bool = False,
) -> DataFrame:
    """Ingest CSV exports and write the report in a single run.

    The typed readings are written once. A restart, or a later run for another range, reparses the
    exports only if one was added, changed or removed, or if ``reload=True``.
    """
    calendar.choose(lo, hi)
    out_dir = resolve_output_dir(spark, out_dir)
    csv_options = {
        "day_format": day_format,
        "ts_format": ts_format,
        "file_pattern": file_pattern,
    }
    ingest_readings_csv(spark, data_dir, out_dir, reload=reload, **csv_options)
    report_options = {"pair": pair, "heatmap_zone": heatmap_zone, "also": also}
    return range_report(
        spark, out_dir, out_dir, lo=lo, hi=hi, calendar=calendar, **report_options
    )


def build_models_and_shares_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lo: int = 0,
    hi: int = len(CALENDAR) - 1,
    calendar: DayRange = CALENDAR,
    day_format: str | None = None,
    ts_format: str | None = None,
    file_pattern: str = CSV_FILE_PATTERN,
) -> DataFrame:
    """Ingest CSV exports and write per-zone ``demand_models`` and per-reading ``cost_shares``.

    Exports are loaded as in ``csv_range_report``. Returns each share joined to its zone's model.
    """
    days = calendar.choose(lo, hi)
    out_dir = resolve_output_dir(spark, out_dir)
    csv_options = {
        "day_format": day_format,
        "ts_format": ts_format,
        "file_pattern": file_pattern,
    }
    ingest_readings_csv(spark, data_dir, out_dir, reload=False, **csv_options)
    readings = current_readings(Table(spark, f"{out_dir}/readings"), days)
    models = publish_table(fit_ols(readings), out_dir, "demand_models")
    costs = readings.select("file_name", *READING_KEY, "total_lmp")
    shares = publish_table(cost_share(costs), out_dir, "cost_shares")
    return attach(shares, models, ZONE_KEY, "left").fillna({"n_pairs": 0})


def read_report(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read the datasets of the latest committed report in ``out_dir``, keyed by name."""
    store = BatchStore(spark, f"{out_dir}/report")
    if not (batches := store.batches()):
        raise FileNotFoundError(f"no report has been published in {out_dir}")
    names = [name for name in store.names(batches[-1].name) if name[0].isalpha()]
    return {
        name: spark.read.parquet(f"{store.path}/{batches[-1].name}/{name}")
        for name in names
    }
