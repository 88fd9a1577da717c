"""Raw U+0001-joined records: the dump layouts, record files and per-kind outputs.

A record is one text line whose fields are joined by U+0001. Record files are
Hadoop SequenceFiles with an empty (null) key and the line as a Text value.
They are read and written through the RDD API, the only API Spark offers for
that container; the data goes back to DataFrames immediately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.columns import record_fields

SEPARATOR = "\x01"

# Fewest fields each raw layout must have.
MIN_FIELDS = {"users": 14, "posts": 21, "comments": 6}


def split_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Adds ``fields`` (the split record, trailing empties kept) and ``width``."""
    fields = record_fields(column, SEPARATOR)
    return records.withColumn("fields", fields).withColumn("width", F.size("fields"))


def min_width(source: F.Column | str) -> F.Column:
    """The minimum field count of a dump source, NULL for an unknown source."""
    src = F.col(source) if isinstance(source, str) else source
    out = F.lit(None).cast("int")
    for name, n in MIN_FIELDS.items():
        out = F.when(src == name, F.lit(n)).otherwise(out)
    return out


def field(i: int) -> F.Column:
    """Field ``i`` of the split record (NULL when the record is shorter)."""
    return F.get(F.col("fields"), i)


def records_to_lines(df: DataFrame) -> DataFrame:
    """Joins all columns of ``df`` into one U+0001 record; NULL becomes an empty field."""
    return df.select(
        F.concat_ws(SEPARATOR, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value")
    )


def write_record_file(df: DataFrame, path: str) -> None:
    """Writes each row as a SequenceFile record with an empty key."""
    records_to_lines(df).rdd.map(lambda row: (None, row[0])).saveAsSequenceFile(path)


def read_record_file(spark: SparkSession, path: str) -> DataFrame:
    """Reads SequenceFile records into a ``record`` column, ignoring the key."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.NullWritable", "org.apache.hadoop.io.Text")
    return rdd.map(lambda kv: (kv[1],)).toDF("record string")


def typed_by_position(
    records: DataFrame, columns: list[tuple[str, str]], exact: bool = True, strict: bool = True, empty_text: bool = False
) -> DataFrame:
    """Names record fields by position and casts them.

    ``columns`` lists (name, type) for fields 0, 1, ... A record whose width is
    not exactly (or, with ``exact=False``, at least) that many fields fails the
    job when ``strict``, else it is dropped. Empty fields become
    NULL; with ``empty_text``, for records whose text is never NULL, they stay the empty string in
    text columns.
    """
    n = len(columns)
    split = split_records(records)
    ok = (F.col("width") == n) if exact else (F.col("width") >= n)
    guard = (
        F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"record without {n} fields: "), F.col("record")))
        )
        if strict
        else ok
    )
    return split.where(guard).select(
        *[
            (field(i) if empty_text and dtype == "string" else F.when(field(i) != "", field(i)).cast(dtype)).alias(name)
            for i, (name, dtype) in enumerate(columns)
        ]
    )


def write_by_kind(df: DataFrame, path: str, kind_column: str = "kind", mode: str = "overwrite") -> None:
    """Routes rows to one output folder per kind (``kind=question`` and so on).

    The kind becomes a directory partition, so a reader that filters on it
    reads only that kind's files.
    """
    df.write.mode(mode).partitionBy(kind_column).parquet(path)
