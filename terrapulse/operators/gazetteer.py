"""The gazetteer: country name lists from saved pages, city tokens and aliases.

Steps: parsed pages (``parse_pages``) -> page rows (``extract_table_rows``) -> cleaned name lists (``clean_cells``)
-> five-cell rows kept when their first exonym is a valid state name
(``keep_valid``), numbered in page and row order (``number_rows``) -> lower-case
tokens per priority tier (``build_tokens``), with city names (``city_tokens``)
and hand-made aliases (``alias_tokens``).

Every step is a DataFrame expression except the HTML reading, which runs per
page on the executors. Order is data here: ``country_ord`` travels as a column
from the page order onwards, because it breaks ties in the matcher.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from terrapulse.functions.html import page_batches
from terrapulse.sources.json_docs import GAZETTEER_LISTS
from terrapulse.sources.tables import cut_lineage

PARSED_SCHEMA = StructType(
    [
        StructField("page_id", LongType(), False),
        StructField("row_ord", IntegerType(), False),
        StructField("cells", ArrayType(ArrayType(StringType()))),
        StructField("name", StringType()),
    ]
)

# Python's str.isspace() set: Unicode White_Space plus the four separators U+001C..U+001F.
_SPACE = r"[\s\x{1c}-\x{1f}]"
# Fragments dropped after cleaning, compared exactly.
NOISE_WORDS = ("or", "formerly")
TOKEN_TIERS = {"country_exonyms": 0, "capital_exonyms": 1, "cities": 2, "country_endonyms": 3, "capital_endonyms": 4}
ALIAS_TIER = 5
MIN_CITY_TOKEN = 5


def parse_pages(pages: DataFrame) -> DataFrame:
    """Country table rows (``cells``) and name list entries (``name``) of each page, which is parsed once."""
    return pages.select("page_id", "html").mapInPandas(page_batches, PARSED_SCHEMA)


def extract_table_rows(parsed: DataFrame) -> DataFrame:
    """(page_id, row_ord, cells): data rows of the country tables of each page."""
    return parsed.where("cells is not null").select("page_id", "row_ord", "cells")


def extract_name_list(parsed: DataFrame) -> DataFrame:
    """(page_id, row_ord, name): the second cell of each body row of ``table.table`` tables."""
    return parsed.where("name is not null").select("page_id", "row_ord", "name")


def unicode_strip(c: Column) -> Column:
    """Strips leading and trailing Unicode white space, newlines and no-break spaces included."""
    return F.regexp_replace(c, rf"(?U)^{_SPACE}+|{_SPACE}+$", "")


def clean_fragment(c: Column) -> Column:
    """Per line, deletes from the first '(' to the last ')'; deletes , [ ] ( ) / \\ ; strips."""
    no_notes = F.regexp_replace(c, r"(?d)\(.*\)", "")
    no_marks = F.regexp_replace(no_notes, r"[,\[\]()/\\]", "")
    return unicode_strip(no_marks)


def keep_fragment(c: Column) -> Column:
    """False for fragments of 2 characters or fewer, all digits, or a noise word."""
    return (F.length(c) > 2) & ~c.rlike(r"(?U)^\d+$") & ~c.isin(*NOISE_WORDS)


def clean_name_list(fragments: Column) -> Column:
    return F.filter(F.transform(fragments, clean_fragment), keep_fragment)


def clean_cells(rows: DataFrame) -> DataFrame:
    """Replaces each cell's raw fragments with its cleaned name list, keeping order and repeats."""
    return rows.withColumn("cells", F.transform("cells", clean_name_list))


def explode_cells(rows: DataFrame) -> DataFrame:
    """One row per cell: (page_id, row_ord, cell, names)."""
    return rows.select("page_id", "row_ord", F.posexplode("cells").alias("cell", "names")).withColumn(
        "cell", F.col("cell").cast("int")
    )


def five_cell_rows(cleaned: DataFrame) -> DataFrame:
    """Rows with exactly five cells, as the five named lists."""
    five = cleaned.where(F.size("cells") == 5)
    return five.select("page_id", "row_ord", *[F.col("cells")[i].alias(n) for i, n in enumerate(GAZETTEER_LISTS)])


def canonicalize(df: DataFrame, column: str, fixes: DataFrame, out: str) -> DataFrame:
    """Adds ``out``: the fixed spelling of ``column`` where ``fixes`` (name, fixed) lists one, else the value.

    A name listed with several fixes takes the smallest, so reruns agree.
    """
    f = fixes.groupBy(F.col("name").alias("_fix_name")).agg(F.min("fixed").alias("_fixed"))
    joined = df.join(f, df[column] == f["_fix_name"], "left")
    return joined.withColumn(out, F.coalesce("_fixed", column)).drop("_fix_name", "_fixed")


def valid_names(name_list: DataFrame, fixes: DataFrame) -> DataFrame:
    """Name list rows with ``fixed_name`` from the 'valid_names' fixes."""
    scoped = fixes.where(F.col("scope") == "valid_names")
    return canonicalize(name_list, "name", scoped, "fixed_name")


def first_exonym(df: DataFrame) -> Column:
    return F.get(F.col("country_exonyms"), 0)


def keep_valid(rows: DataFrame, valid: DataFrame) -> DataFrame:
    """Rows whose first country exonym equals a valid name exactly."""
    names = valid.select(F.col("fixed_name").alias("_valid")).distinct()
    return rows.join(names, first_exonym(rows) == names["_valid"], "left_semi")


def number_rows(rows: DataFrame, order: tuple[str, str] = ("page_id", "row_ord"), name: str = "country_ord") -> DataFrame:
    """Numbers rows 0, 1, 2 ... in (page, row) order without gathering them in one task.

    Each partition holds a range of rows and numbers its own; it starts at the row
    count of the partitions before it. Only those counts reach the driver.
    """
    ranges = cut_lineage(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sizes = sorted(tuple(r) for r in ranges.groupBy("_part").count().collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    offsets = rows.sparkSession.createDataFrame([(part, at) for (part, _), at in zip(sizes, starts)], "_part int, _start long")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    numbered = ranges.withColumn("_within", within).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_start") + F.col("_within")).drop("_part", "_start", "_within")


def gazetteer(parsed: DataFrame, fixes: DataFrame) -> DataFrame:
    """Ordered gazetteer: (country_ord, the five name lists) for valid states."""
    cleaned = clean_cells(extract_table_rows(parsed))
    rows = keep_valid(five_cell_rows(cleaned), valid_names(extract_name_list(parsed), fixes))
    return number_rows(rows).select("country_ord", *GAZETTEER_LISTS)


def reconcile_names(cleaned_rows: DataFrame, valid: DataFrame) -> DataFrame:
    """Names found on one side only: 'invalid' (country table only) or 'not_found' (valid list only)."""
    five = five_cell_rows(cleaned_rows)
    countries = five.select(first_exonym(five).alias("name")).where(F.col("name").isNotNull()).distinct()
    names = valid.select(F.col("fixed_name").alias("name")).distinct()
    invalid = countries.join(names, "name", "left_anti").withColumn("side", F.lit("invalid"))
    not_found = names.join(countries, "name", "left_anti").withColumn("side", F.lit("not_found"))
    return invalid.unionByName(not_found)


def check_rows(cleaned_rows: DataFrame) -> DataFrame:
    """Shape violations per extracted row: (page_id, row_ord, check, found)."""
    size = F.size("cells")
    five = size == 5
    checks = F.array(
        F.when(~five, F.struct(F.lit("cells").alias("check"), size.cast("long").alias("found"))),
        F.when(five & (F.size(F.col("cells")[0]) != 1),
               F.struct(F.lit("exonyms").alias("check"), F.size(F.col("cells")[0]).cast("long").alias("found"))),
        F.when(five & (F.size(F.col("cells")[2]) == 0),
               F.struct(F.lit("endonyms").alias("check"), F.lit(0).cast("long").alias("found"))),
        F.when(five & (F.size(F.col("cells")[4]) == 0),
               F.struct(F.lit("languages").alias("check"), F.lit(0).cast("long").alias("found"))),
    )
    return (
        cleaned_rows.select("page_id", "row_ord", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
        .select(F.col("page_id").cast("long"), F.col("row_ord").cast("int"), "v.check", "v.found")
    )


def check_country_count(gaz: DataFrame, valid: DataFrame) -> DataFrame:
    """One 'country_count' row when the gazetteer size differs from the distinct valid names."""
    found = gaz.agg(F.count(F.lit(1)).alias("found"))
    expected = valid.agg(F.countDistinct("fixed_name").alias("expected"))
    both = found.unionByName(expected, allowMissingColumns=True).agg(
        F.max("found").alias("found"), F.max("expected").alias("expected")
    )
    return both.where(F.col("found") != F.col("expected")).select(
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("int").alias("row_ord"),
        F.lit("country_count").alias("check"), F.col("found").cast("long"),
    )


def city_country_key(cities: DataFrame, fixes: DataFrame) -> DataFrame:
    """Adds ``country_key``: the lower-cased city country, spelling-fixed by 'city_countries'."""
    scoped = fixes.where(F.col("scope") == "city_countries")
    lowered = cities.withColumn("_lc", F.lower("country"))
    return canonicalize(lowered, "_lc", scoped, "country_key").drop("_lc")


def city_token_rows(cities: DataFrame, fixes: DataFrame, min_length: int = MIN_CITY_TOKEN) -> DataFrame:
    """Distinct (country_key, token): both lower-cased spellings of each city, ``min_length`` or longer."""
    keyed = city_country_key(cities, fixes)
    names = keyed.select("country_key", F.explode(F.array(F.lower("city"), F.lower("city_ascii"))).alias("token"))
    return names.where(F.length("token") >= min_length).distinct()


def city_tokens(cities: DataFrame, fixes: DataFrame, min_length: int = MIN_CITY_TOKEN) -> DataFrame:
    """Per country_key, the code-point-sorted distinct city tokens; possibly empty."""
    keyed = city_country_key(cities, fixes)
    names = keyed.select("country_key", F.explode(F.array(F.lower("city"), F.lower("city_ascii"))).alias("token"))
    long_enough = F.when(F.length("token") >= min_length, F.col("token"))
    return names.groupBy("country_key").agg(F.array_sort(F.collect_set(long_enough)).alias("tokens"))


def countries_without_cities(gaz: DataFrame, cities: DataFrame, fixes: DataFrame) -> DataFrame:
    """Gazetteer countries whose lower-cased first exonym is no city country key."""
    keys = city_country_key(cities, fixes).select("country_key").distinct()
    named = gaz.select(first_exonym(gaz).alias("country"), "country_ord")
    return named.join(keys, F.lower("country") == keys["country_key"], "left_anti")


def _named(gaz: DataFrame) -> DataFrame:
    return gaz.withColumn("country", first_exonym(gaz)).withColumn("_key", F.lower(first_exonym(gaz)))


def build_tokens(gaz: DataFrame, city_rows: DataFrame) -> DataFrame:
    """Distinct (country, country_ord, tier, token), lower-cased; tiers 0 to 4.

    Tier 0 country exonyms, 1 capital exonyms, 2 cities, 3 country endonyms,
    4 capital endonyms. Languages are not tokens.
    """
    named = _named(gaz)
    lists = [k for k in TOKEN_TIERS if k != "cities"]
    listed = named.select(
        "country", "country_ord",
        F.explode(F.array(*[F.struct(F.lit(TOKEN_TIERS[k]).alias("tier"), F.col(k).alias("names")) for k in lists])).alias("t"),
    ).select("country", "country_ord", F.col("t.tier").alias("tier"), F.explode("t.names").alias("name"))
    listed = listed.select("country", "country_ord", "tier", F.lower("name").alias("token"))
    cities = named.join(city_rows, named["_key"] == city_rows["country_key"]).select(
        "country", "country_ord", F.lit(TOKEN_TIERS["cities"]).alias("tier"), "token"
    )
    out = listed.unionByName(cities).where(F.length("token") > 0).distinct()
    return out.withColumn("tier", F.col("tier").cast("int"))


def alias_tokens(gaz: DataFrame, aliases: DataFrame, tier: int = ALIAS_TIER) -> DataFrame:
    """Aliases attached to the gazetteer country whose lower-cased first exonym they name."""
    named = _named(gaz).select("country", "country_ord", "_key")
    joined = aliases.join(named, aliases["country"] == named["_key"]).select(
        named["country"], "country_ord", F.lit(tier).cast("int").alias("tier"), aliases["token"]
    )
    return joined.where(F.length("token") > 0).distinct()
