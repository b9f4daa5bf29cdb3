"""Imputation and reshaping of readings before analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import NumericType

from gridload.functions.moments import Moments, aggregate_moments
from gridload.functions.numbers import stable_mean
from gridload.functions.sums import total
from gridload.operators.joins import attach
from gridload.operators.regression import X, Y
from gridload.schema import ZONE_KEY


def _with_group_means(
    df: DataFrame, population: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    mean_exprs = [stable_mean(name).alias(f"_mean_{name}") for name in columns]
    return attach(df, population.groupBy(*by).agg(*mean_exprs), by)


def impute_group_mean(
    df: DataFrame, columns: Sequence[str] | None = None, by: str = "location"
) -> DataFrame:
    """Replace nulls in ``columns`` (default: all numeric columns) with the group mean."""
    if columns is None:
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        columns = [name for name in numeric_cols if name != by]
    if not columns:
        return df
    imputed_cols = {name: coalesce(name, f"_mean_{name}") for name in columns}
    return (
        _with_group_means(df, df, columns, [by])
        .withColumns(imputed_cols)
        .select(df.columns)
    )


def imputation_effect(selected: DataFrame, population: DataFrame) -> DataFrame:
    """Return each selected zone's pair count, slope and total cost before and after imputation.

    Nulls are imputed with the zone's means in ``population``.
    """
    columns = [X, Y, "total_lmp"]
    df = _with_group_means(
        selected.select("location", *columns), population, columns, ZONE_KEY
    )
    for name in columns:
        df = df.withColumn(f"{name}_filled", coalesce(name, f"_mean_{name}"))
    agg_exprs = []
    for suffix in ("", "_filled"):
        moments = Moments(aggregate_moments(X + suffix, Y + suffix))
        agg_exprs += [
            moments.n.alias(f"n_pairs{suffix}"),
            when(moments.n > 0, moments.slope).alias(f"slope{suffix}"),
            total(f"total_lmp{suffix}").alias(f"total_cost{suffix}"),
        ]
    return df.groupBy("location").agg(*agg_exprs)


def melt(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into ``variable`` and ``value``, keeping nulls."""
    value_cols = [df[f"`{name}`"] for name in df.columns if name not in id_cols]
    return df.unpivot(list(id_cols), value_cols, "variable", "value")
