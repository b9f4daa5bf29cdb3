"""Datasets for the report on a single date range."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from gridload.operators import cost, duration, heatmaps, regression, selection

# Datasets plotted in a report, and the tables that support them.
CHART_DATASETS = ("load", "demand", "fit", "duration", "temperature", "price")
SUPPORTING_DATASETS = ("models", "curves", "cost_shares")
ALL_ZONE_DATASETS = ("load", "demand", "cost_shares")


@dataclass(frozen=True)
class Report:
    """Report on the ``selected`` readings. Each method returns the dataset of the same name.

    If a zone has no data, the datasets that depend on it are empty and the others are unaffected.
    Pass materialised ``focus`` and ``demand`` datasets as ``kept_focus`` and ``kept_demand`` to
    avoid rescanning the readings.
    """

    selected: DataFrame
    pair: tuple[str, str]
    heatmap_zone: str
    kept_focus: DataFrame | None = None
    kept_demand: DataFrame | None = None

    def dataset(self, name: str) -> DataFrame:
        """Return the dataset called ``name``."""
        if name not in CHART_DATASETS + SUPPORTING_DATASETS:
            raise ValueError(f"a report has no dataset {name!r}")
        return getattr(self, name)()

    def focus(self) -> DataFrame:
        """Return readings for the zone pair and heatmap zone. Most datasets need only these."""
        columns = [
            "location",
            "day",
            "hour",
            "energy",
            "energy_normalized",
            "t_f",
            "lmp",
        ]
        zones = [*self.pair, self.heatmap_zone]
        return self.kept_focus or selection.select_locations(
            self.selected, zones, columns
        )

    def load(self) -> DataFrame:
        """Return the load time series for all zones."""
        return selection.load_series(self.selected)

    def demand(self) -> DataFrame:
        """Return normalised load against temperature for all zones."""
        return self.kept_demand or selection.demand_temperature_points(self.selected)

    def models(self) -> DataFrame:
        """Return the demand regression coefficients for the zone pair."""
        return regression.fit_ols(selection.select_locations(self.focus(), self.pair))

    def fit(self) -> DataFrame:
        """Evaluate the zone pair's regression lines over the temperature range of all zones."""
        return regression.fit_lines(
            self.models(), regression.value_extent(self.demand())
        )

    def curves(self) -> DataFrame:
        """Return the full load duration curves for the zone pair."""
        return duration.load_duration_curve(
            selection.select_locations(self.focus(), self.pair)
        )

    def duration(self) -> DataFrame:
        """Return the aligned load duration curves for the zone pair."""
        return duration.align_curves(self.curves(), *self.pair)

    def temperature(self) -> DataFrame:
        """Return the temperature matrix for the heatmap zone."""
        return heatmaps.temperature_heatmap(self.focus(), self.heatmap_zone)

    def price(self) -> DataFrame:
        """Return the price matrix for the heatmap zone."""
        return heatmaps.price_heatmap(self.focus(), self.heatmap_zone)

    def cost_shares(self) -> DataFrame:
        """Return each reading's share of its zone's total cost."""
        return cost.cost_share(self.selected)

    def points(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        """Union the chart datasets into a single table with one row per plotted point."""
        sides = zip(self.pair, ("left_fraction", "right_fraction"), strict=True)
        curves = [
            struct(lit(zone).alias("location"), col(y).alias("y")) for zone, y in sides
        ]
        charts = {
            "load": datasets["load"].toDF("location", "moment", "y"),
            "demand": datasets["demand"].toDF("location", "x", "y"),
            "fit": datasets["fit"].select("location", "x", col("y_fit").alias("y")),
            "duration": datasets["duration"].select(
                col("ldc_index").alias("x"), inline(array(*curves))
            ),
            "temperature": self._matrix_points(datasets["temperature"]),
            "price": self._matrix_points(datasets["price"]),
        }
        labelled = [
            chart.withColumn("dataset", lit(name)) for name, chart in charts.items()
        ]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled
        )
        return combined.select("dataset", "location", "moment", "x", "y")

    def _matrix_points(self, matrix: DataFrame) -> DataFrame:
        return selection.drop_missing(
            heatmaps.unpivot_heatmap(matrix, "y"), ["y"]
        ).select(
            lit(self.heatmap_zone).alias("location"),
            col("day").cast("timestamp_ntz").alias("moment"),
            col("hour").cast("double").alias("x"),
            "y",
        )


def range_report(
    readings: DataFrame,
    start: date,
    end: date,
    pair: tuple[str, str],
    heatmap_location: str,
) -> dict[str, DataFrame]:
    """Return all report datasets by name. Peaks, totals and fits cover only the date range."""
    report = Report(
        selection.filter_day_range(readings, start, end), pair, heatmap_location
    )
    return {name: report.dataset(name) for name in CHART_DATASETS + SUPPORTING_DATASETS}
