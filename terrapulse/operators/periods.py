"""The fixed calendar and zero filling.

The calendar is a bounded dimension (one row per quarter of a fixed span), so
the dense grid is generated per country with ``explode(sequence(...))`` rather
than by joining two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions.columns import quarter_index

# The report calendar: 2008 Q3 through 2021 Q4, both inclusive (54 quarters).
CALENDAR_START = (2008, 3)
CALENDAR_END = (2021, 4)


def quarter_number(year: int, quarter: int) -> int:
    """Python twin of ``quarter_index`` for literals."""
    return year * 4 + quarter - 1


def explode_calendar(df: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Each row of ``df`` repeated once per calendar quarter, with year and quarter."""
    lo, hi = quarter_number(*start), quarter_number(*end)
    q = F.explode(F.sequence(F.lit(lo), F.lit(hi))) if lo <= hi else F.explode(F.array().cast("array<int>"))
    return (
        df.select("*", q.alias("_q"))
        .withColumn("year", F.floor(F.col("_q") / 4).cast("int"))
        .withColumn("quarter", (F.col("_q") % 4 + 1).cast("int"))
        .drop("_q")
    )


def report_grid(countries: DataFrame, kinds: list | None = None, kind_column: str = "kind",
                start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Every country by every calendar quarter, and by every kind when ``kinds`` is given."""
    base = countries.select("country")
    if kinds:
        base = base.select("country", F.explode(F.array(*[F.lit(k) for k in kinds])).alias(kind_column))
    return explode_calendar(base, start, end)


def in_calendar(start=CALENDAR_START, end=CALENDAR_END) -> F.Column:
    """True for rows whose (year, quarter) lies in the calendar; NULL quarters are out."""
    qi = quarter_index("year", "quarter")
    return qi.between(quarter_number(*start), quarter_number(*end))


def zero_fill(counts: DataFrame, grid: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Left-joins counts onto the grid; missing cells become 0, counts off the grid are lost."""
    return grid.join(counts.select(*keys, value), keys, "left").select(
        *keys, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)
    )
