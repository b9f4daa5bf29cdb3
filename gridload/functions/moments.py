"""Simple linear regression from mergeable moments.

The moments of a set of (x, y) pairs are stored in one struct column. Daily or monthly moments can
be merged into those of any longer period, so refitting never has to rescan the raw readings.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)


def aggregate_moments(x: str, y: str) -> Column:
    """Aggregate the rows where both columns are non-null into a moments struct."""
    paired_x = when(col(y).isNotNull(), col(x))
    paired_y = when(col(x).isNotNull(), col(y))
    n = count(paired_x)
    return struct(
        n.alias("n"),
        avg(paired_x).alias("x_mean"),
        avg(paired_y).alias("y_mean"),
        F.min(paired_x).alias("x_min"),
        F.max(paired_x).alias("x_max"),
        (n * var_pop(paired_x)).alias("sxx"),
        (n * covar_pop(x, y)).alias("sxy"),
        (n * var_pop(paired_y)).alias("syy"),
    )


class Moments:
    """Accessor for the fields of a moments struct and the statistics derived from them.

    ``sxx``, ``sxy`` and ``syy`` are the centred sums of squares and cross products.
    """

    def __init__(self, column: Column | str = "moments"):
        fields = col(column) if isinstance(column, str) else column
        self.n = fields["n"]
        self.x_mean = fields["x_mean"]
        self.y_mean = fields["y_mean"]
        self.x_min = fields["x_min"]
        self.x_max = fields["x_max"]
        self.sxx = fields["sxx"]
        self.sxy = fields["sxy"]
        self.syy = fields["syy"]

    def pooled(self, over: WindowSpec | None = None) -> Column:
        """Merge the moments of disjoint groups, as an aggregate or over a window."""

        def windowed(aggregate: Column) -> Column:
            return aggregate if over is None else aggregate.over(over)

        n = windowed(F.sum(self.n))
        n_groups = windowed(count(self.x_mean))
        x_mean = try_divide(windowed(F.sum(self.n * self.x_mean)), n)
        y_mean = try_divide(windowed(F.sum(self.n * self.y_mean)), n)

        def merge_comoment(
            within: Column, a: Column, a_mean: Column, b: Column
        ) -> Column:
            # Derive the weighted between-group term from two unweighted covariances. Spark centres
            # them incrementally, which avoids the precision loss of raw sums of squares.
            between = windowed(covar_pop(self.n * a, b)) - a_mean * windowed(
                covar_pop(self.n, b)
            )
            return windowed(F.sum(within)) + n_groups * between

        return struct(
            n.alias("n"),
            x_mean.alias("x_mean"),
            y_mean.alias("y_mean"),
            windowed(F.min(self.x_min)).alias("x_min"),
            windowed(F.max(self.x_max)).alias("x_max"),
            merge_comoment(self.sxx, self.x_mean, x_mean, self.x_mean).alias("sxx"),
            merge_comoment(self.sxy, self.x_mean, x_mean, self.y_mean).alias("sxy"),
            merge_comoment(self.syy, self.y_mean, y_mean, self.y_mean).alias("syy"),
        )

    @property
    def x_varies(self) -> Column:
        """Whether x is non-constant. Avoids ``sxx``, which may not be exactly 0 for constant x."""
        return self.x_min < self.x_max

    @property
    def slope(self) -> Column:
        """The slope of the least-squares line, or 0 if x is constant."""
        return coalesce(when(self.x_varies, try_divide(self.sxy, self.sxx)), lit(0.0))

    @property
    def intercept(self) -> Column:
        """The value of the least-squares line at x = 0."""
        return self.y_mean - self.slope * self.x_mean

    @property
    def least_squared_error(self) -> Column:
        """The sum of squared residuals of the least-squares line."""
        return greatest(self.syy - self.slope * self.sxy, lit(0.0))

    def squared_error(self, intercept: Column, slope: Column) -> Column:
        """Return the sum of squared residuals for the given intercept and slope."""
        bias = self.y_mean - intercept - slope * self.x_mean
        centred_sse = self.syy - slope * (2 * self.sxy - slope * self.sxx)
        return greatest(centred_sse, lit(0.0)) + self.n * bias * bias

    def line(self) -> list[Column]:
        """Return the model table columns ``n_pairs``, ``intercept`` and ``slope``."""
        columns = {"n_pairs": self.n, "intercept": self.intercept, "slope": self.slope}
        return [column.alias(name) for name, column in columns.items()]
