"""Ordered JSON documents: the gazetteer and the token list.

Each is one JSON object with a single key holding a list; list position is the
country's order, which breaks ties in the location matcher. The lists are
bounded by the number of states, so the document is assembled in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

GAZETTEER_LISTS = ["country_exonyms", "capital_exonyms", "country_endonyms", "capital_endonyms", "languages"]

_INFO = StructType([StructField(name, ArrayType(StringType()), True) for name in GAZETTEER_LISTS])
GAZETTEER_DOCUMENT = StructType([StructField("country_infos", ArrayType(_INFO), True)])

_TOKENS_ENTRY = StructType(
    [
        StructField("name", StringType(), True),
        StructField("prioritized_tokens", ArrayType(ArrayType(StringType())), True),
    ]
)
TOKENS_DOCUMENT = StructType([StructField("country_list", ArrayType(_TOKENS_ENTRY), True)])


def _fail_when_null(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    bad = None
    for c in columns:
        cond = F.col(c).isNull()
        bad = cond if bad is None else (bad | cond)
    return df.where(F.when(bad, F.raise_error(F.lit(f"{what}: a required field is missing"))).otherwise(F.lit(True)))


def write_gazetteer(gazetteer: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Saves the gazetteer as one ``{"country_infos": [...]}`` document in ``country_ord`` order."""
    entries = F.array_sort(F.collect_list(F.struct("country_ord", *GAZETTEER_LISTS)))
    doc = gazetteer.agg(entries.alias("e")).select(
        F.transform("e", lambda x: F.struct(*[x[c].alias(c) for c in GAZETTEER_LISTS])).alias("country_infos")
    )
    doc.coalesce(1).write.mode(mode).option("ignoreNullFields", False).json(path)


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Loads a gazetteer document; list position becomes ``country_ord``.

    A malformed document or a missing list fails the job.
    """
    doc = spark.read.schema(GAZETTEER_DOCUMENT).options(multiLine=True, mode="FAILFAST").json(path)
    doc = _fail_when_null(doc, ["country_infos"], "gazetteer document")
    rows = doc.select(F.posexplode("country_infos").alias("country_ord", "info")).select(
        F.col("country_ord").cast(LongType()).alias("country_ord"), *[F.col("info")[c].alias(c) for c in GAZETTEER_LISTS]
    )
    return _fail_when_null(rows, GAZETTEER_LISTS, "gazetteer entry")


def write_tokens(tokens: DataFrame, path: str, tiers: int = 6, mode: str = "overwrite") -> None:
    """Saves flat (country, country_ord, tier, token) rows as one ordered document.

    Each country gets ``tiers`` token lists; a tier with no token keeps its
    slot as an empty list so the later tiers do not shift.
    """
    per_tier = tokens.groupBy("country", "country_ord", "tier").agg(F.array_sort(F.collect_set("token")).alias("t"))
    per_country = per_tier.groupBy("country", "country_ord").agg(F.map_from_entries(F.collect_list(F.struct("tier", "t"))).alias("m"))
    lists = per_country.select(
        "country_ord",
        F.struct(
            F.col("country").alias("name"),
            F.array(*[F.coalesce(F.col("m")[i], F.array().cast("array<string>")) for i in range(tiers)]).alias(
                "prioritized_tokens"
            ),
        ).alias("entry"),
    )
    doc = lists.agg(F.array_sort(F.collect_list(F.struct("country_ord", "entry"))).alias("e")).select(
        F.transform("e", lambda x: x["entry"]).alias("country_list")
    )
    doc.coalesce(1).write.mode(mode).json(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Loads a token document back to flat (country, country_ord, tier, token) rows."""
    doc = spark.read.schema(TOKENS_DOCUMENT).options(multiLine=True, mode="FAILFAST").json(path)
    doc = _fail_when_null(doc, ["country_list"], "token document")
    countries = doc.select(F.posexplode("country_list").alias("country_ord", "entry"))
    tiers = countries.select(
        F.col("entry.name").alias("country"),
        F.col("country_ord").cast(LongType()).alias("country_ord"),
        F.posexplode("entry.prioritized_tokens").alias("tier", "tokens"),
    )
    return tiers.select("country", "country_ord", "tier", F.explode("tokens").alias("token"))
