"""Idempotent merges into stored results: a zero-filled comment report and the mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.operators import activity as act
from terrapulse.operators.periods import in_calendar
from terrapulse.streaming.store import VersionedTable

DENSE_COMMENTS_SCHEMA = "country string, year int, quarter int, comment_count bigint"
KEYS = ["country", "year", "quarter"]


def comment_batch_counts(comments: DataFrame, user_countries: DataFrame) -> DataFrame:
    """Paired comment counts of a batch inside the calendar: (country, year, quarter, delta)."""
    counts = act.activity_counts(act.comment_activity(comments), user_countries)
    return counts.where(in_calendar()).select(*KEYS, F.col("count").alias("delta"))


def merge_comment_batch(report: VersionedTable, comments: DataFrame, user_countries: DataFrame, batch_id: str) -> bool:
    """Adds a comment batch's counts to the stored zero-filled report, once per ``batch_id``.

    Cells outside the stored grid and NULL dates add nothing. Returns False
    when the batch was applied before (the stored report is left unchanged).
    """
    if report.applied(batch_id):
        return False
    current = report.read(DENSE_COMMENTS_SCHEMA)
    delta = comment_batch_counts(comments, user_countries)
    merged = current.join(delta, KEYS, "left").select(
        *KEYS, (F.col("comment_count") + F.coalesce("delta", F.lit(0))).cast("long").alias("comment_count")
    )
    return report.commit(merged, batch_id)


def new_locations(users: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct non-NULL member locations the existing mapping table lacks."""
    locs = users.select("location").where(F.col("location").isNotNull()).distinct()
    return locs.join(existing.select("location"), "location", "left_anti")


def refresh_mappings(spark: SparkSession, mapping_dir: str, new_users: DataFrame, tokens: DataFrame) -> DataFrame:
    """Matches only the new members' unseen locations and appends the matched rows.

    Existing rows are never rewritten: matched rows go to new files in the
    stored table's folder (a Parquet table of location, country). Running it
    again with the same members appends nothing.
    """
    from terrapulse.operators.matching import match_locations

    existing = spark.read.schema("location string, country string").parquet(mapping_dir)
    fresh = match_locations(new_locations(new_users, existing), tokens)
    additions = fresh.where(F.col("country").isNotNull()).select("location", "country")
    additions.write.mode("append").parquet(mapping_dir)
    return spark.read.schema("location string, country string").parquet(mapping_dir)
