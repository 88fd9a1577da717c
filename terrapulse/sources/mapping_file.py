"""The location-to-country mapping file: quoted, headerless, tab-separated.

Every field is quoted, a double quote inside a field is doubled, and every
backslash is doubled too, so the file reads back unchanged with either reader
below. Padding is kept on both sides (Spark's CSV writer trims it by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAPPINGS_SCHEMA = "location string, country string"

_CSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def _double_backslashes(df: DataFrame) -> DataFrame:
    return df.select(*[F.replace(F.col(c), F.lit("\\"), F.lit("\\\\")).alias(c) for c in df.columns])


def _halve_backslashes(c) -> F.Column:
    return F.replace(c, F.lit("\\\\"), F.lit("\\"))


def write_mappings(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes (location, country) rows as the quoted mapping file."""
    (
        _double_backslashes(df.select("location", "country"))
        .write.options(quoteAll=True, **_CSV_OPTIONS)
        .mode(mode)
        .csv(path)
    )


def read_mappings(spark: SparkSession, path: str) -> DataFrame:
    """Reads the quoted mapping file with a fixed schema.

    Quoted fields may hold tabs and line breaks, so records may span lines. A
    quoted empty field stays the empty string. Backslashes are always doubled in
    the file, so a single one can stand for NULL and no real value reads as NULL.
    """
    raw = (
        spark.read.schema(MAPPINGS_SCHEMA)
        .options(multiLine=True, mode="FAILFAST", emptyValue="", nullValue="\\", **_CSV_OPTIONS)
        .csv(path)
    )
    return raw.select(*[_halve_backslashes(F.col(c)).alias(c) for c in ("location", "country")])


def read_mappings_last_tab(spark: SparkSession, path: str) -> DataFrame:
    """Reads the mapping file line by line, splitting each line at its last tab.

    The key is everything before the last tab, so a key may itself hold tabs;
    one pair of outer quotes is stripped from each side and doubled backslashes
    are halved. Doubled quotes inside a value stay doubled, and a record
    spanning lines is read as separate lines, as in a line-oriented reader.
    A line with no tab fails the job.
    """
    lines = spark.read.text(path)
    has_tab = F.instr("value", "\t") > 0
    checked = lines.where(
        F.when(has_tab, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("mapping line without a tab: "), F.col("value")))
        )
    )
    key = F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)$", 1)
    value = F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)$", 2)

    staged = checked.select(key.alias("k"), value.alias("v"))
    out = staged.select(
        F.when(
            F.col("k").startswith('"') & F.col("k").endswith('"') & (F.length("k") >= 2),
            F.expr("substring(k, 2, length(k) - 2)"),
        ).otherwise(F.col("k")).alias("k"),
        F.when(
            F.col("v").startswith('"') & F.col("v").endswith('"') & (F.length("v") >= 2),
            F.expr("substring(v, 2, length(v) - 2)"),
        ).otherwise(F.col("v")).alias("v"),
    )
    return out.select(_halve_backslashes(F.col("k")).alias("location"), _halve_backslashes(F.col("v")).alias("country"))
