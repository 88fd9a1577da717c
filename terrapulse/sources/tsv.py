"""Backslash-escaped, unquoted tab-separated text and sorted report files.

Format: one line per row, fields joined by a tab; inside a field a backslash,
tab, newline and carriage return are written ``\\\\``, ``\\t``, ``\\n``, ``\\r``;
NULL is written ``\\N``. It is the text format of Hive's default row format and
reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrapulse.functions.columns import escape_text, unescape_text


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string column holding each row as an escaped TSV line."""
    return df.select(F.concat_ws("\t", *[escape_text(c) for c in df.columns]).alias("value"))


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes ``df`` as escaped TSV text; by default replaces earlier output."""
    to_tsv_lines(df).write.mode(mode).text(path)


def parse_tsv_lines(lines: DataFrame, schema: StructType | str, strict: bool = True) -> DataFrame:
    """Types escaped TSV lines (a ``value`` column) with a declared schema.

    A line whose field count differs from the schema fails the job when
    ``strict``; otherwise it is dropped. Extra columns of ``lines`` are kept.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    n = len(schema.fields)
    fields = F.split(F.col("value"), "\t", -1)
    width_ok = F.size(fields) == n
    guard = (
        F.when(width_ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"TSV line without {n} fields: "), F.col("value")))
        )
        if strict
        else width_ok
    )
    keep = [c for c in lines.columns if c != "value"]
    typed = lines.where(guard).select(
        *keep,
        *[
            unescape_text(F.get(fields, i)).cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )
    return typed


def read_tsv(spark: SparkSession, path: str, schema: StructType | str, strict: bool = True) -> DataFrame:
    """Reads escaped TSV written by ``write_tsv`` with a declared schema."""
    return parse_tsv_lines(spark.read.text(path), schema, strict)


def expose_table(spark: SparkSession, path: str, schema: StructType | str, name: str) -> DataFrame:
    """Registers written TSV as a typed temporary table ``name`` and returns it."""
    df = read_tsv(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df


def write_report(df: DataFrame, path: str, order: list[str], mode: str = "errorifexists") -> None:
    """Writes one sorted, headerless TSV file.

    A single file is written by a single task, which sorts all rows last; use it for reports bounded by
    countries x quarters, not for tables that grow with the members. ``mode``
    defaults to failing on an existing path.
    """
    ordered = df.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    to_tsv_lines(ordered).write.mode(mode).text(path)


def write_merged_report(df: DataFrame, path: str, order: list[str], files: int = 1) -> None:
    """Writes sorted TSV merged into ``files`` files, replacing earlier output (bounded reports)."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    dealt = df.repartition(1) if files == 1 else df.repartitionByRange(files, *keys)
    to_tsv_lines(dealt.sortWithinPartitions(*keys)).write.mode("overwrite").text(path)
