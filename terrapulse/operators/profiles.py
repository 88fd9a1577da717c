"""Profiling and audit operators over members, mappings and activity.

Counts over activity are taken per author first and then joined to the
author's countries, so a prolific author adds one aggregated row per group,
not one row per post.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from terrapulse.functions.columns import with_quarter
from terrapulse.functions.sketches import frequent_values_batches
from terrapulse.functions.text import normalize_location


def location_counts(users: DataFrame) -> DataFrame:
    """Members per raw location text; NULL is a group of its own."""
    return users.groupBy("location").agg(F.count(F.lit(1)).alias("users_count"))


def frequency_order() -> list[Column]:
    """Most members first, then location by code points, NULL last among equals."""
    return [F.col("users_count").desc(), F.col("location").asc_nulls_last()]


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """(column, estimate): summed per-partition Misra-Gries summaries of non-NULL ``column``.

    With N non-NULL rows, each estimate is at most the true count and at least
    the true count minus N / (counters + 1); a value left out has a count of at
    most N / (counters + 1). Each task ships at most ``counters`` rows to the
    final sum, however many distinct values its partition holds, and a value
    that fills a third of the table is just one counter per task.
    """
    schema = StructType([StructField(column, df.schema[column].dataType), StructField("count", LongType())])
    body = functools.partial(frequent_values_batches, column=column, m=counters)
    summaries = df.select(column).where(F.col(column).isNotNull()).mapInPandas(body, schema)
    return summaries.groupBy(column).agg(F.sum("count").alias("estimate"))


def approx_top_values(df: DataFrame, column: str, k: int, max_error: float = 0.0005) -> DataFrame:
    """The ``k`` values with the largest estimates, each within ``max_error`` x N below its count.

    Estimates never exceed true counts, so every value whose count beats the
    k-th largest count by more than ``max_error`` x N is listed, and every
    listed value's count is within ``max_error`` x N of the k-th largest.
    """
    counters = math.ceil(1 / max_error) - 1
    est = frequent_values(df, column, counters)
    return est.orderBy(F.col("estimate").desc(), F.col(column).asc()).limit(k)


def mapping_coverage(users: DataFrame, mappings: DataFrame) -> DataFrame:
    """Each location group with every country the mapping table gives it, or NULL."""
    counts = location_counts(users)
    return counts.join(mappings.select("location", "country"), "location", "left").select(
        "location", "users_count", "country"
    )


def author_counts(activity: DataFrame, *keys: str) -> DataFrame:
    """Activity rows per (owner_user_id, keys...) as ``n``."""
    return activity.groupBy("owner_user_id", *keys).agg(F.count(F.lit(1)).alias("n"))


def paired_counts(per_author: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Per-author counts joined to each mapped row of the author (pairs multiply)."""
    return per_author.join(user_countries.select(F.col("id").alias("owner_user_id"), "country"), "owner_user_id")


def country_totals(activity: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Per country: paired questions, answers, comments and distinct active authors."""
    paired = paired_counts(author_counts(activity.where(F.col("owner_user_id").isNotNull()), "kind"), user_countries)

    def kind_sum(k: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("long")

    return paired.groupBy("country").agg(
        kind_sum("question").alias("questions"), kind_sum("answer").alias("answers"),
        kind_sum("comment").alias("comments"), F.countDistinct("owner_user_id").alias("active_members"),
    )


def member_status(users: DataFrame, mappings: DataFrame) -> DataFrame:
    """(id, mapped): whether any of a member id's rows has a mapped location."""
    mapped_locations = mappings.select("location").distinct().withColumn("_hit", F.lit(True))
    flagged = users.select("id", "location").join(mapped_locations, "location", "left")
    return flagged.groupBy("id").agg(F.max(F.coalesce("_hit", F.lit(False))).alias("mapped"))


def drop_reasons(activity: DataFrame, users: DataFrame, mappings: DataFrame) -> DataFrame:
    """Activity rows per (kind, reason): no_author, unknown_author, unmapped_author or mapped."""
    per_author = author_counts(activity, "kind")
    status = member_status(users, mappings).withColumnRenamed("id", "owner_user_id")
    joined = per_author.join(status, "owner_user_id", "left")
    reason = (
        F.when(F.col("owner_user_id").isNull(), F.lit("no_author"))
        .when(F.col("mapped").isNull(), F.lit("unknown_author"))
        .when(~F.col("mapped"), F.lit("unmapped_author"))
        .otherwise(F.lit("mapped"))
    )
    return joined.groupBy("kind", reason.alias("reason")).agg(F.sum("n").cast("long").alias("rows"))


def calendar_buckets(activity: DataFrame, user_countries: DataFrame, start: str, end: str) -> DataFrame:
    """Paired rows per kind by date bucket: NULL, before ``start``, at or after ``end``, inside."""
    ts = F.col("creation_date")
    bucket = (
        F.when(ts.isNull(), F.lit("null_date"))
        .when(ts < F.lit(start).cast("timestamp_ntz"), F.lit("before_start"))
        .when(ts >= F.lit(end).cast("timestamp_ntz"), F.lit("after_end"))
        .otherwise(F.lit("inside"))
    )
    per_author = author_counts(activity.where(F.col("owner_user_id").isNotNull()).withColumn("bucket", bucket), "kind", "bucket")
    paired = paired_counts(per_author, user_countries)

    def total(b: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col("n"))), F.lit(0)).cast("long")

    return paired.groupBy("kind").agg(*[total(b).alias(b) for b in ("null_date", "before_start", "after_end", "inside")])


def series_span(sparse: DataFrame) -> DataFrame:
    """First and last (year, quarter) and active quarters per (kind, country)."""
    dated = sparse.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    yq = F.struct("year", "quarter")
    agg = dated.groupBy("kind", "country").agg(
        F.min(yq).alias("f"), F.max(yq).alias("l"), F.count(F.lit(1)).alias("active_quarters")
    )
    return agg.select(
        "kind", "country", F.col("f.year").alias("first_year"), F.col("f.quarter").alias("first_quarter"),
        F.col("l.year").alias("last_year"), F.col("l.quarter").alias("last_quarter"), "active_quarters",
    )


def previous_quarter_change(dense: DataFrame) -> DataFrame:
    """Each dense row with the previous quarter's count and the change (NULL for the first quarter)."""
    w = Window.partitionBy("kind", "country").orderBy("year", "quarter")
    prev = F.lag("count").over(w)
    return dense.select("kind", "country", "year", "quarter", "count", prev.alias("previous")).withColumn(
        "change", F.col("count") - F.col("previous")
    )


def running_totals(dense: DataFrame) -> DataFrame:
    """Running total of each series through the calendar."""
    w = Window.partitionBy("kind", "country").orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select("kind", "country", "year", "quarter", F.sum("count").over(w).cast("long").alias("running_total"))


def yearly_totals(dense: DataFrame) -> DataFrame:
    """Yearly sums per (kind, country, year), plus an all-country row per (kind, year) with NULL country."""
    rolled = dense.rollup("kind", "year", "country").agg(
        F.sum("count").cast("long").alias("total"), F.grouping("year").alias("_gy"), F.grouping("kind").alias("_gk")
    )
    return rolled.where((F.col("_gy") == 0) & (F.col("_gk") == 0)).select("kind", "country", "year", "total")


def answer_ratio(dense: DataFrame) -> DataFrame:
    """Questions, answers and answers per question for each country and quarter."""
    def kind_sum(k: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("count"))), F.lit(0)).cast("long")

    qa = dense.where(F.col("kind").isin("question", "answer")).groupBy("country", "year", "quarter").agg(
        kind_sum("question").alias("questions"), kind_sum("answer").alias("answers")
    )
    return qa.withColumn(
        "ratio", F.when(F.col("questions") != 0, F.col("answers").cast("double") / F.col("questions"))
    )


def top_members(activity: DataFrame, user_countries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active members per country: (country, rank, id, activity).

    Ranking uses a row-number window with a rank limit; Spark applies the
    limit per partition before the shuffle, so a populous country sends at
    most ``k`` rows per partition to its final ranking task.
    """
    per_author = author_counts(activity.where(F.col("owner_user_id").isNotNull()))
    countries = user_countries.select(F.col("id").alias("owner_user_id"), "country").distinct()
    member = per_author.join(countries, "owner_user_id").select(
        "country", F.col("owner_user_id").alias("id"), F.col("n").alias("activity")
    )
    w = Window.partitionBy("country").orderBy(F.col("activity").desc(), F.col("id").asc())
    ranked = member.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("country", "rank", "id", "activity")


def quarterly_active_members(activity: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Distinct authors per (country, year, quarter) as ``estimated_members``; NULL dates ignored.

    Activity is first reduced to distinct (author, year, quarter) with a
    map-side partial aggregate, which the join to countries needs anyway so
    that a prolific author is one row per quarter. After the join each
    (author, country, quarter) row is unique, so counting rows gives the exact
    figure at the cost of a sketch: a HyperLogLog here would save no shuffle
    and would miss small groups by more than a few percent when hashes collide.
    """
    dated = with_quarter(activity.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull()))
    authors = dated.select("owner_user_id", "year", "quarter").distinct()
    countries = user_countries.select(F.col("id").alias("owner_user_id"), "country").distinct()
    paired = authors.join(countries, "owner_user_id")
    return paired.groupBy("country", "year", "quarter").agg(
        F.count(F.lit(1)).cast("double").alias("estimated_members")
    )


def variant_groups(users: DataFrame, mappings: DataFrame) -> DataFrame:
    """Raw location spellings grouped by their normalized form, with mapping coverage."""
    counts = location_counts(users.where(F.col("location").isNotNull()))
    mapped = mappings.select("location").distinct().withColumn("_mapped", F.lit(1))
    flagged = counts.join(mapped, "location", "left").withColumn("normalized", normalize_location("location"))
    return flagged.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("users_count").cast("long").alias("users_count"),
        F.count("_mapped").alias("mapped_variants"),
    )
