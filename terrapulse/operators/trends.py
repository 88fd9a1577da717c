"""Growth trends: series positions, least-squares lines, rankings and curves.

A country's series is its quarterly counts in time order; the trend is the
least-squares line of count against position. Fits are ordinary grouped
aggregates (``regr_slope`` / ``regr_intercept``), so each series is reduced
map-side and never gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.functions.columns import quarter_index
from terrapulse.operators.periods import CALENDAR_END, CALENDAR_START, quarter_number

SERIES_KEYS = ["kind", "country"]


def index_series(report: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Numbers each series' rows 0 to n-1 in (year, quarter) order as ``x``.

    ``x`` is a position, not elapsed time. Rows with a NULL quarter are left
    out. A series holds at most one row per quarter, so each window partition
    is bounded by the calendar's length.
    """
    keys = keys or SERIES_KEYS
    dated = report.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    order = Window.partitionBy(*keys).orderBy("year", "quarter")
    return dated.withColumn("x", (F.row_number().over(order) - 1).cast("int"))


def calendar_position(report: DataFrame, start=CALENDAR_START) -> DataFrame:
    """``x`` for a dense report: quarters since ``start``.

    On a zero-filled report every quarter is present, so this equals the
    series position without a sort.
    """
    return report.withColumn("x", (quarter_index("year", "quarter") - quarter_number(*start)).cast("int"))


def fit_trends(series: DataFrame, keys: list[str] | None = None, x: str = "x", y: str = "count") -> DataFrame:
    """Least-squares ``slope`` and ``intercept`` of y on x per series, with ``points``.

    A one-point series has no line: both are NULL. Constant counts give slope 0.
    """
    keys = keys or SERIES_KEYS
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"),
    )


def rank_trends(trends: DataFrame, by: list[str] | None = None, value: str = "slope",
                name: str = "country", rank: str = "rank") -> DataFrame:
    """Ranks rows from 1 by falling ``value`` within ``by``; NULL values are left out.

    Ties are judged on the value rounded to 9 decimals, so float noise cannot
    reorder them, and go to the name first in code-point order. A partition
    holds one row per country.
    """
    by = by if by is not None else ["kind"]
    ranked = trends.where(F.col(value).isNotNull())
    order = Window.partitionBy(*by).orderBy(F.round(value, 9).desc(), F.col(name).asc())
    return ranked.withColumn(rank, F.row_number().over(order).cast("int"))


def top_growth(trends: DataFrame, k: int = 10, by: list[str] | None = None, value: str = "slope") -> DataFrame:
    """The ``k`` highest-ranked rows of each group (top-k is the feature here)."""
    return rank_trends(trends, by, value).where(F.col("rank") <= k)


def turning_points(series: DataFrame, least: int = 8) -> DataFrame:
    """Where two lines, one before and one after, fit a series best: ``x`` of the later one's first point.

    Both have at least ``least`` points. ``error_reduction`` is the share of one line's squared
    error that the two avoid. Series whose points all lie on one line have no row. A window
    holds one series, which the calendar bounds.
    """
    whole = Window.partitionBy(*SERIES_KEYS)
    in_order = whole.orderBy("x")
    x, y = F.col("x").cast("double"), F.col("count").cast("double")

    def error(window) -> F.Column:
        left = F.regr_syy(y, x).over(window) - F.regr_slope(y, x).over(window) * F.regr_sxy(y, x).over(window)
        return F.greatest(left, F.lit(0.0))

    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    steps = series.withColumn("step", F.col("count") - F.lag("count").over(in_order))
    fitted = steps.select(
        *SERIES_KEYS, "x", (error(before) + error(after)).alias("two"), error(whole).alias("one"),
        F.regr_slope(y, x).over(before).alias("slope_before"), F.regr_slope(y, x).over(after).alias("slope_after"),
        (F.min("step").over(whole) < F.max("step").over(whole)).alias("bent"),
        F.row_number().over(in_order).alias("place"), F.count(F.lit(1)).over(whole).alias("points"),
    )
    fitted = fitted.where(F.col("bent") & (F.col("place") > least) & (F.col("points") - F.col("place") >= least - 1))
    best = F.min_by(F.struct("x", "slope_before", "slope_after", (1 - F.col("two") / F.col("one")).alias("error_reduction")), F.struct(F.round("two", 6), "x"))
    return fitted.groupBy(*SERIES_KEYS).agg(best.alias("best")).select(*SERIES_KEYS, "best.*")


def trend_curve(trends: DataFrame, points: int = 100, last_x: float | None = None, keys: list[str] | None = None) -> DataFrame:
    """The fitted line sampled at ``points`` even steps from x = 0 to ``last_x``.

    Without ``last_x`` the span is the calendar's (x = 0 to 53).
    """
    keys = keys or SERIES_KEYS
    if last_x is None:
        last_x = quarter_number(*CALENDAR_END) - quarter_number(*CALENDAR_START)
    step = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("step")
    stepped = trends.select(*keys, "slope", "intercept", step)
    x = F.col("step").cast("double") * F.lit(float(last_x)) / F.lit(float(points - 1))
    return stepped.select(
        *keys, F.col("step").cast("int").alias("step"), x.alias("x"),
        (F.col("slope") * x + F.col("intercept")).alias("fitted"),
    )


def keep_last(report: DataFrame, keys: list[str], order: str, value: str = "count") -> DataFrame:
    """When a key repeats, keeps the value of its row with the largest ``order``."""
    return report.groupBy(*keys).agg(F.max_by(value, order).alias(value))
