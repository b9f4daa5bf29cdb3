"""Streaming job that processes date-range requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from gridload.days import CALENDAR, DayRange
from gridload.operators.requests import load_blocks, request_headlines
from gridload.sources.tables import load_readings, stream_requests
from gridload.streaming.runner import StreamJob

_ANSWER_SCHEMA = "request_id long, status string, left_peak double, right_peak double, n_curve_points long"


def stream_range_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    calendar: DayRange = CALENDAR,
) -> DataFrame:
    """Append a status and summary metrics for each incoming request to ``request_answers``.

    Readings are pre-aggregated into ``load_blocks`` on every start, so micro-batches never rescan
    them. Invalid requests are written to the same output table with the status ``invalid``.
    """
    job = StreamJob(spark, "range_requests", out_dir, every)
    blocks = job.table("load_blocks").replace(
        load_blocks(load_readings(spark, data_dir), calendar)
    )
    answers = job.table("request_answers", schema=_ANSWER_SCHEMA)

    def process_requests(requests: DataFrame, batch_id: int) -> None:
        answers.append(request_headlines(requests, blocks, calendar), batch_id)

    job.follow(stream_requests(spark, data_dir), process_requests)
    return answers.read()
