"""The sparse comment report, kept current while comments arrive as a stream.

Comments are read from a folder of Parquet files as a stream. Each micro-batch is first
counted per author and quarter, so a prolific author is one row per quarter where the batch
meets the member-to-country table. The batch's counts are then added to the stored table and
its id is recorded with them, so a batch replayed after a restart adds nothing. No watermark
is used and a late comment is never dropped. The checkpoint records source offsets: a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrapulse.functions.columns import with_quarter
from terrapulse.streaming.store import VersionedTable

COMMENT_SCHEMA = "id bigint, creation_date timestamp_ntz, user_id bigint"
REPORT_SCHEMA = "country string, year int, quarter int, count bigint"
KEYS = ["country", "year", "quarter"]


def comment_batch_counts(comments: DataFrame, user_countries: DataFrame) -> DataFrame:
    """(country, year, quarter, count) of a batch of comments paired with mapped members."""
    authored = with_quarter(comments.where(F.col("user_id").isNotNull()))
    by_author = authored.groupBy("user_id", "year", "quarter").agg(F.count(F.lit(1)).alias("n"))
    members = user_countries.select(F.col("id").alias("user_id"), "country")
    return by_author.join(members, "user_id").groupBy(*KEYS).agg(F.sum("n").alias("count"))


def _add_to(table: VersionedTable, user_countries: DataFrame, query_id: str):
    def apply(comments: DataFrame, batch_id: int) -> None:
        tag = f"{query_id}:{batch_id}"
        if not table.applied(tag):
            both = table.read(REPORT_SCHEMA).unionByName(comment_batch_counts(comments, user_countries))
            table.commit(both.groupBy(*KEYS).agg(F.sum("count").alias("count")), tag)

    return apply


def start_comment_counts(
    spark: SparkSession,
    source_dir: str,
    user_countries: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    query_id: str | None = None,
) -> StreamingQuery:
    """Starts (or resumes) the stream from ``source_dir`` into the table at ``table_dir``.

    Batch ids are tagged with ``query_id`` (by default the checkpoint folder),
    since a new checkpoint numbers its batches from 0 again.
    """
    comments = (
        spark.readStream.schema(COMMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = (
        comments.writeStream
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_add_to(VersionedTable(spark, table_dir), user_countries, query_id or checkpoint_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_comment_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current stored comment report."""
    return VersionedTable(spark, table_dir).read(REPORT_SCHEMA)
