"""Growth jobs: series positions, trend fits, rankings and the chart data.

The dense report makes position equal time (x = quarters since 2008 Q3), so
dense fits need no sort; sparse fits number each series with a window whose
partitions are bounded by the calendar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.operators import activity as act
from terrapulse.operators import trends as tr
from terrapulse.operators.periods import CALENDAR_END, CALENDAR_START, quarter_number
from terrapulse.plans.inputs import SiteTables
from terrapulse.plans.mapping import build_mappings
from terrapulse.sources.tables import cut_lineage
from terrapulse.plans.reports import DENSE_REPORT_SQL, SPARSE_REPORT_SQL

# Reference SQL: DuckDB's regr_slope gives NaN for a one-point series where
# Spark gives NULL, so those are guarded.
SERIES_INDEX_SQL = f"""
SELECT kind, country, year, quarter, count,
       CAST(row_number() OVER (PARTITION BY kind, country ORDER BY year, quarter) - 1 AS INTEGER) AS x
FROM ({SPARSE_REPORT_SQL}) WHERE year IS NOT NULL AND quarter IS NOT NULL
"""

TREND_FIT_SQL = f"""
SELECT kind, country, COUNT(*) AS points,
       CASE WHEN COUNT(*) > 1 THEN regr_slope(count, x) END AS slope,
       CASE WHEN COUNT(*) > 1 THEN regr_intercept(count, x) END AS intercept
FROM ({SERIES_INDEX_SQL}) GROUP BY kind, country
"""

DENSE_FIT_SQL = f"""
SELECT kind, country, regr_slope(count, x) AS slope, regr_intercept(count, x) AS intercept
FROM (SELECT *, (year * 4 + quarter - 1) - (2008 * 4 + 2) AS x FROM ({DENSE_REPORT_SQL}))
GROUP BY kind, country
"""

TREND_RANK_SQL = f"""
SELECT kind, country, slope, intercept,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY round(slope, 9) DESC, country) AS INTEGER) AS rank
FROM ({DENSE_FIT_SQL})
"""

GROWTH_RANKING_SQL = f"""
SELECT kind, rank, country, slope, intercept FROM ({TREND_RANK_SQL}) WHERE rank <= 10
"""

TREND_CURVES_SQL = f"""
SELECT kind, country, CAST(step AS INTEGER) AS step, step * 53.0 / 99 AS x,
       slope * (step * 53.0 / 99) + intercept AS fitted
FROM ({GROWTH_RANKING_SQL}) CROSS JOIN range(100) s(step)
"""

RELATIVE_GROWTH_SQL = f"""
SELECT kind, rank, country, relative_slope, slope, mean FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY round(relative_slope, 9) DESC, country) AS INTEGER) AS rank
  FROM (SELECT kind, country, regr_slope(count, x) AS slope, avg(count) AS mean,
               regr_slope(count, x) / avg(count) AS relative_slope
        FROM (SELECT *, (year * 4 + quarter - 1) - (2008 * 4 + 2) AS x FROM ({DENSE_REPORT_SQL}))
        GROUP BY kind, country HAVING avg(count) > 0)
) WHERE rank <= 10
"""


COUNTRY_SHARE_SQL = f"""
SELECT kind, country, year, quarter, count, total,
       CASE WHEN total > 0 THEN count / total END AS share
FROM (SELECT *, CAST(SUM(count) OVER (PARTITION BY kind, year, quarter) AS BIGINT) AS total FROM ({DENSE_REPORT_SQL}))
"""

def dense_trends(dense: DataFrame) -> DataFrame:
    """Slope and intercept per (kind, country) of a dense report, x = quarters since the calendar start."""
    return tr.fit_trends(tr.calendar_position(dense)).drop("points")


def _dense(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SiteTables(spark, data_dir)
    return act.dense_report(t.users(), t.posts(), t.comments(), t.mappings())


def fastest_growing(dense: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest-growing countries of each kind: (kind, rank, country, slope, intercept)."""
    top = tr.top_growth(dense_trends(dense), k)
    return top.select("kind", "rank", "country", "slope", "intercept")


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten countries per kind by fitted linear growth of the dense quarterly counts."""
    return fastest_growing(_dense(spark, data_dir))


def trend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country ranked by dense growth slope within each kind."""
    ranked = tr.rank_trends(dense_trends(_dense(spark, data_dir)))
    return ranked.select("kind", "country", "slope", "intercept", "rank")


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse report rows numbered by position in time order within each (kind, country)."""
    t = SiteTables(spark, data_dir)
    sparse = act.sparse_report(t.users(), t.posts(), t.comments(), t.mappings())
    return tr.index_series(sparse).select("kind", "country", "year", "quarter", "count", "x")


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of count on series position per (kind, country) of the sparse report."""
    return tr.fit_trends(series_index(spark, data_dir)).select("kind", "country", "points", "slope", "intercept")


def trend_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten trend lines sampled at 100 even steps over the calendar."""
    return tr.trend_curve(growth_ranking(spark, data_dir))


def relative_growth_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top countries per kind by slope relative to their mean count; all-zero series are left out."""
    dense = tr.calendar_position(_dense(spark, data_dir))
    fits = dense.groupBy("kind", "country").agg(
        F.regr_slope(F.col("count").cast("double"), F.col("x").cast("double")).alias("slope"),
        F.avg("count").alias("mean"),
    ).where(F.col("mean") > 0)
    rel = fits.withColumn("relative_slope", F.col("slope") / F.col("mean"))
    top = tr.top_growth(rel, k, value="relative_slope")
    return top.select("kind", "rank", "country", "relative_slope", "slope", "mean")


def growth_from_raw_sources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """End to end: mappings built from pages, cities and aliases, then the dense report and ranking.

    The built table has one country per location, and its distinct countries
    form the calendar's country list.
    """
    t = SiteTables(spark, data_dir)
    mappings = cut_lineage(build_mappings(t))
    return fastest_growing(act.dense_report(t.users(), t.posts(), t.comments(), mappings), k)


GROWTH_QUALITY_SQL = f"""
SELECT kind, country, COUNT(*) AS points, regr_slope(count, x) AS slope, regr_r2(count, x) AS r2,
       sqrt(greatest(regr_syy(count, x) - regr_slope(count, x) * regr_sxy(count, x), 0) / (COUNT(*) - 2)) AS residual_sd
FROM (SELECT *, (year * 4 + quarter - 1) - (2008 * 4 + 2) AS x FROM ({DENSE_REPORT_SQL}))
GROUP BY kind, country
"""


def fit_quality(dense: DataFrame) -> DataFrame:
    """Per (kind, country): slope, R² and the residual standard deviation of the dense trend line.

    R² is NULL for an all-zero series (nothing to explain).
    """
    d = tr.calendar_position(dense)
    x, y = F.col("x").cast("double"), F.col("count").cast("double")
    fits = d.groupBy("kind", "country").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
    )
    sse = F.greatest(F.col("_syy") - F.col("slope") * F.col("_sxy"), F.lit(0.0))
    return fits.select(
        "kind", "country", "points", "slope", "r2", F.sqrt(sse / (F.col("points") - 2)).alias("residual_sd")
    )


def growth_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a straight line describes each country's dense quarterly counts."""
    return fit_quality(_dense(spark, data_dir))


TREND_QUALITY_SQL = f"""
SELECT kind, country, CAST(row_number() OVER (PARTITION BY kind ORDER BY round(slope, 9) DESC, country) AS INTEGER) AS rank, slope, r_squared
FROM (SELECT kind, country, regr_slope(count, x) AS slope, CASE WHEN min(count) < max(count) THEN regr_r2(count, x) END AS r_squared
      FROM (SELECT *, (year * 4 + quarter - 1) - (2008 * 4 + 2) AS x FROM ({DENSE_REPORT_SQL})) GROUP BY kind, country)
"""


def trend_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's growth slope and rank, with the share of its ups and downs that the line explains.

    That share is NULL where all counts are equal.
    """
    x, y = F.col("x").cast("double"), F.col("count").cast("double")
    explained = F.when(F.min("count") < F.max("count"), F.regr_r2(y, x)).alias("r_squared")
    fits = tr.calendar_position(_dense(spark, data_dir)).groupBy("kind", "country").agg(F.regr_slope(y, x).alias("slope"), explained)
    return tr.rank_trends(fits).select("kind", "country", "rank", "slope", "r_squared")


def growth_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country's growth changed course, with its slope before and after."""
    found = tr.turning_points(tr.calendar_position(_dense(spark, data_dir)))
    quarter = F.col("x") + quarter_number(*CALENDAR_START)
    rounded = [F.round(c, 9).alias(c) for c in ("slope_before", "slope_after", "error_reduction")]
    return found.select("kind", "country", F.floor(quarter / 4).cast("int").alias("year"), (quarter % 4 + 1).cast("int").alias("quarter"), *rounded)


def quarterly_shares(dense: DataFrame) -> DataFrame:
    """Adds ``total`` (all countries of the kind in the quarter) and ``share`` = count / total.

    The window holds one row per country, so its partitions stay as small as
    the country list; ``share`` is NULL for a quarter without activity.
    """
    w = Window.partitionBy("kind", "year", "quarter")
    with_total = dense.withColumn("total", F.sum("count").over(w).cast("long"))
    share = F.when(F.col("total") > 0, F.col("count") / F.col("total"))
    return with_total.select("kind", "country", "year", "quarter", "count", "total", share.alias("share"))


def country_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share of a kind's mapped activity in every calendar quarter."""
    return quarterly_shares(_dense(spark, data_dir))
