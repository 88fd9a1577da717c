"""File exports and their exact read-back: escaped TSV, the quoted mapping file, report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.operators import activity as act
from terrapulse.operators import profiles as pf
from terrapulse.operators.trends import keep_last
from terrapulse.plans.inputs import SiteTables
from terrapulse.plans.reports import SPARSE_REPORT_SQL
from terrapulse.sources.mapping_file import read_mappings, read_mappings_last_tab, write_mappings
from terrapulse.sources.tables import cut_lineage, run_dir
from terrapulse.sources.tsv import parse_tsv_lines, read_tsv, to_tsv_lines

LOCATION_COUNTS_SCHEMA = "location string, users_count bigint"
REPORT_SCHEMA = "country string, year int, quarter int, count bigint"

# Reference SQL used by the tests.
LOCATION_FREQUENCY_SQL = "SELECT location, COUNT(*) AS users_count FROM site_users GROUP BY location"
MAPPINGS_SQL = "SELECT location, country FROM location_mappings"
REPORT_FILE_LOAD_SQL = f"""
SELECT country, year, quarter,
       COALESCE(max(count) FILTER (WHERE kind = 'question'), max(count) FILTER (WHERE kind = 'comment')) AS count
FROM ({SPARSE_REPORT_SQL}) WHERE quarter IS NOT NULL AND kind IN ('question', 'comment')
GROUP BY country, year, quarter
"""


def _t(spark: SparkSession, data_dir: str) -> SiteTables:
    return SiteTables(spark, data_dir)


def write_location_frequencies(counts: DataFrame, path: str) -> None:
    """Escaped TSV of location counts, most common first, replacing earlier output.

    The sort is range-partitioned and each range is written by its own task,
    so part files in name order hold the global order; one row per distinct
    location can grow with the members, so it is never funnelled into one task.
    """
    ordered = counts.orderBy(*pf.frequency_order())
    to_tsv_lines(ordered).write.mode("overwrite").text(path)


def location_frequency_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members per raw location, most common first, exported as escaped TSV."""
    out = run_dir(spark, "location_frequency", out_dir)
    counts = cut_lineage(pf.location_counts(_t(spark, data_dir).users()))
    write_location_frequencies(counts, f"{out}/location_counts")
    return counts.orderBy(*pf.frequency_order())


def escaped_tsv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Location counts written as escaped TSV and read back with a declared schema."""
    out = run_dir(spark, "escaped_tsv", out_dir)
    write_location_frequencies(pf.location_counts(_t(spark, data_dir).users()), f"{out}/location_counts")
    return read_tsv(spark, f"{out}/location_counts", LOCATION_COUNTS_SCHEMA)


def mapping_file_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mapping table written as the quoted mapping file and read back with a fixed schema."""
    out = run_dir(spark, "mapping_file", out_dir)
    write_mappings(_t(spark, data_dir).mappings(), f"{out}/mappings")
    return read_mappings(spark, f"{out}/mappings")


def mapping_file_last_tab_read(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quoted mapping file read line by line, split at each line's last tab."""
    out = run_dir(spark, "mapping_file_last_tab", out_dir)
    write_mappings(_t(spark, data_dir).mappings(), f"{out}/mappings")
    return read_mappings_last_tab(spark, f"{out}/mappings")


def write_stacked_report(parts: list[DataFrame], path: str) -> None:
    """Writes report parts one after another into one escaped TSV file, each part sorted.

    One file means one writing task, which also sorts; the parts are quarterly
    reports, bounded by countries x quarters.
    """
    tagged = None
    for i, p in enumerate(parts):
        p = p.select("country", "year", "quarter", "count").withColumn("_part", F.lit(i))
        tagged = p if tagged is None else tagged.unionByName(p)
    ordered = tagged.repartition(1).sortWithinPartitions("_part", F.col("country").asc_nulls_first(), "year", "quarter").drop("_part")
    to_tsv_lines(ordered).write.mode("overwrite").text(path)


def load_report_file(spark: SparkSession, path: str) -> DataFrame:
    """Loads a report file where a later line for the same (country, year, quarter) replaces earlier ones.

    Line order is file order, taken with ``zipWithIndex`` on the text file:
    partitions follow file and offset order and the indexing runs per
    partition. A line that is not four fields fails the job.
    """
    lines = spark.sparkContext.textFile(path).zipWithIndex().toDF("value string, line long")
    typed = parse_tsv_lines(lines, REPORT_SCHEMA, strict=True)
    return keep_last(typed, ["country", "year", "quarter"], "line").select("country", "year", "quarter", "count")


def report_file_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comment rows then question rows of the sparse report in one file, loaded with last-line-wins."""
    t = _t(spark, data_dir)
    out = run_dir(spark, "report_file", out_dir)
    sparse = act.sparse_report(t.users(), t.posts(), t.comments(), t.mappings()).where(F.col("quarter").isNotNull())
    parts = [sparse.where(F.col("kind") == k) for k in ("comment", "question")]
    write_stacked_report(parts, f"{out}/report.tsv")
    return load_report_file(spark, f"{out}/report.tsv")
