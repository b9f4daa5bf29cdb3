"""Jobs that train and apply machine learning models on the readings of all zones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridload.models import forecast, shapes, spike_risk, unusual_days
from gridload.scratch import resolve_output_dir
from gridload.sources.store import Table, publish_table
from gridload.sources.tables import load_readings


def day_ahead_load_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = date(2021, 11, 1),
    retrain: bool = True,
) -> DataFrame:
    """Forecast each zone's hourly load one day ahead, starting on ``since``.

    The model is trained on the hours before that date and saved as ``forecast_model``. With
    ``retrain=False``, the saved model is reused.
    """
    readings = load_readings(spark, data_dir)
    model_table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/forecast_model")
    model = (
        model_table.replace(forecast.train_forecast(readings, since))
        if retrain
        else model_table.read()
    )
    return forecast.predict_loads(readings, model, since)


def price_spike_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_days: int = 21,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability of a price spike per zone and hour outside the training period.

    The model is trained on the first ``training_days`` of each month and saved as ``spike_model``.
    With ``retrain=False``, the saved model is reused, and ``training_days`` may be 0 to score every
    hour.
    """
    examples = spike_risk.spike_examples(load_readings(spark, data_dir))
    is_training = spike_risk.day_of_month() <= training_days
    train_df = examples.filter(is_training)
    model_table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/spike_model")
    model = (
        model_table.replace(spike_risk.train_spike_risk(train_df))
        if retrain
        else model_table.read()
    )
    return spike_risk.score_spike_risk(examples.filter(~is_training), model)


def daily_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the daily load shapes of all zones and write the centroids to ``shape_centres``."""
    daily_shapes = shapes.daily_shapes(load_readings(spark, data_dir))
    assignments, centroids = shapes.cluster_shapes(daily_shapes, k, seed)
    publish_table(centroids, out_dir, "shape_centres")
    return assignments


def unusual_load_days(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Rank each zone's days by deviation from the expected load for the weather and weekday."""
    return unusual_days.unusual_load_days(load_readings(spark, data_dir), threshold)
