"""From saved pages, a city list and aliases to the location-to-country table.

The gazetteer and its tokens are small (a few names per state and its cities)
but are built from parsed pages, so they are materialized once in the shared
checkpoint folder before the matcher reuses them. Member locations are reduced
to distinct values before matching; each is matched once, not once per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.operators import gazetteer as gz
from terrapulse.operators import matching as mt
from terrapulse.operators import suggestions as sg
from terrapulse.plans.inputs import SiteTables
from terrapulse.sources.json_docs import read_gazetteer, write_gazetteer, write_tokens
from terrapulse.sources.mapping_file import read_mappings, write_mappings
from terrapulse.sources.tables import cut_lineage, run_dir
from terrapulse.sources.tsv import write_tsv


def _t(spark: SparkSession, data_dir: str) -> SiteTables:
    return SiteTables(spark, data_dir)


def _parsed(t: SiteTables) -> DataFrame:
    return cut_lineage(gz.parse_pages(t.pages()))


def wiki_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of the country tables of each saved page, as raw cell fragments."""
    return gz.extract_table_rows(gz.parse_pages(_t(spark, data_dir).pages()))


def cell_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned name lists, one row per cell of each extracted row."""
    return gz.explode_cells(gz.clean_cells(wiki_table_rows(spark, data_dir)))


def valid_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid state names from the member-state page, unfixed."""
    return gz.extract_name_list(gz.parse_pages(_t(spark, data_dir).pages()))


def name_canonicalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid names with ``fixed_name``, the listed spelling fix or the name itself."""
    t = _t(spark, data_dir)
    return gz.valid_names(gz.extract_name_list(gz.parse_pages(t.pages())), t.fixes()).select("page_id", "row_ord", "name", "fixed_name")


def valid_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """State names found only in the country tables ('invalid') or only in the valid list ('not_found')."""
    t = _t(spark, data_dir)
    parsed = _parsed(t)
    cleaned = gz.clean_cells(gz.extract_table_rows(parsed))
    return gz.reconcile_names(cleaned, gz.valid_names(gz.extract_name_list(parsed), t.fixes()))


def _gazetteer(t: SiteTables, parsed: DataFrame | None = None) -> DataFrame:
    return cut_lineage(gz.gazetteer(_parsed(t) if parsed is None else parsed, t.fixes()))


def gazetteer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape violations of extracted rows, plus the country count when it differs from the valid names."""
    t = _t(spark, data_dir)
    parsed = _parsed(t)
    cleaned = gz.clean_cells(gz.extract_table_rows(parsed))
    valid = gz.valid_names(gz.extract_name_list(parsed), t.fixes())
    return gz.check_rows(cleaned).unionByName(gz.check_country_count(_gazetteer(t, parsed), valid))


def gazetteer_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ordered gazetteer, saved as one JSON document; shape checks are written beside it."""
    t = _t(spark, data_dir)
    out = run_dir(spark, "gazetteer", out_dir)
    parsed = _parsed(t)
    gaz = _gazetteer(t, parsed)
    cleaned = gz.clean_cells(gz.extract_table_rows(parsed))
    valid = gz.valid_names(gz.extract_name_list(parsed), t.fixes())
    write_tsv(gz.check_rows(cleaned).unionByName(gz.check_country_count(gaz, valid)), f"{out}/checks")
    write_gazetteer(gaz, f"{out}/gazetteer")
    return gaz


def gazetteer_json_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gazetteer saved as one ordered JSON document and loaded back."""
    out = run_dir(spark, "gazetteer_json", out_dir)
    write_gazetteer(_gazetteer(_t(spark, data_dir)), f"{out}/gazetteer")
    return read_gazetteer(spark, f"{out}/gazetteer")


# Reference SQL: city tokens per lower-cased, spelling-fixed country.
CITY_TOKENS_SQL = """
SELECT country_key, COALESCE(list_sort(list_distinct(list(tok) FILTER (WHERE length(tok) >= 5))), []) AS tokens
FROM (SELECT COALESCE(f.fixed, lower(c.country)) AS country_key, unnest([lower(c.city), lower(c.city_ascii)]) AS tok
      FROM world_cities c
      LEFT JOIN (SELECT name, min(fixed) AS fixed FROM name_fixes WHERE scope = 'city_countries' GROUP BY name) f
        ON lower(c.country) = f.name)
GROUP BY country_key
"""


def city_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """City tokens of five or more characters per lower-cased, spelling-fixed city country."""
    t = _t(spark, data_dir)
    return gz.city_tokens(t.cities(), t.fixes())


def countries_without_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer countries the city list never names."""
    t = _t(spark, data_dir)
    return gz.countries_without_cities(_gazetteer(t), t.cities(), t.fixes())


def alias_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias tokens attached to gazetteer countries at tier 5."""
    t = _t(spark, data_dir)
    return gz.alias_tokens(_gazetteer(t), t.aliases())


def _country_tokens(t: SiteTables, gaz: DataFrame) -> DataFrame:
    return gz.build_tokens(gaz, gz.city_token_rows(t.cities(), t.fixes()))


def country_token_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prioritized lower-case tokens per country; saved as one ordered JSON document.

    Countries without cities are written beside the document.
    """
    t = _t(spark, data_dir)
    out = run_dir(spark, "tokens", out_dir)
    gaz = _gazetteer(t)
    tokens = cut_lineage(_country_tokens(t, gaz))
    write_tsv(gz.countries_without_cities(gaz, t.cities(), t.fixes()), f"{out}/countries_without_cities")
    write_tokens(tokens, f"{out}/tokens")
    return tokens


def all_tokens(t: SiteTables) -> DataFrame:
    """Country tokens plus alias tokens, materialized for reuse by the matcher."""
    gaz = _gazetteer(t)
    return cut_lineage(_country_tokens(t, gaz).unionByName(gz.alias_tokens(gaz, t.aliases())))


def _location_matches(t: SiteTables, users: DataFrame | None = None) -> DataFrame:
    users = users if users is not None else t.users()
    counts = users.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("users_count"))
    return mt.resolve_locations(counts, all_tokens(t)).select("location", "users_count", "country", "tier", "token")


def location_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct member location with its winning country, tier and token, and its member count."""
    return _location_matches(_t(spark, data_dir))


def summarize_matches(matches: DataFrame) -> DataFrame:
    """Matched and unmatched location and member counts."""
    hit = F.col("country").isNotNull()
    return matches.agg(
        F.count_if(hit).alias("matched_locations"),
        F.count_if(~hit).alias("unmatched_locations"),
        F.coalesce(F.sum(F.when(hit, F.col("users_count"))), F.lit(0)).cast("long").alias("matched_users"),
        F.coalesce(F.sum(F.when(~hit, F.col("users_count"))), F.lit(0)).cast("long").alias("unmatched_users"),
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct locations, and members behind them, the matcher resolves."""
    return summarize_matches(location_matches(spark, data_dir))


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations the matcher cannot resolve, most members first (for curating aliases)."""
    m = location_matches(spark, data_dir).where(F.col("country").isNull())
    return m.select("location", "users_count").orderBy(F.desc("users_count"), F.asc("location"))


def build_mappings(t: SiteTables, users: DataFrame | None = None) -> DataFrame:
    """(location, country) for every matched distinct member location."""
    users = users if users is not None else t.users()
    locations = users.select("location").where(F.col("location").isNotNull()).distinct()
    matched = mt.match_locations(locations, all_tokens(t))
    return matched.where(F.col("country").isNotNull()).select("location", "country")


def location_mapping_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The location-to-country table from raw sources, written as the quoted mapping file.

    The match summary (matched and unmatched locations and members) is written beside it.
    """
    t = _t(spark, data_dir)
    out = run_dir(spark, "mapping_build", out_dir)
    matches = cut_lineage(_location_matches(t))
    write_tsv(summarize_matches(matches), f"{out}/match_summary")
    write_mappings(matches.where(F.col("country").isNotNull()).select("location", "country"), f"{out}/mappings")
    return read_mappings(spark, f"{out}/mappings")


def mapping_matcher_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated mapping rows for used locations where the matcher disagrees or finds nothing."""
    t = _t(spark, data_dir)
    matches = _location_matches(t)
    pairs = t.mappings().select("location", F.col("country").alias("mapped_country")).distinct()
    joined = pairs.join(matches, "location")
    differs = F.col("country").isNull() | (F.col("country") != F.col("mapped_country"))
    return joined.where(differs).select(
        "location", "mapped_country", F.col("country").alias("matched_country"), "users_count"
    )


# Locations whose checksum is divisible by this are held out from learning, to measure the suggestions.
HOLD_OUT_EVERY = 5


def location_country_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A suggested country, with its confidence, for each member location that the mapping table lacks.

    Held-out locations of the mapping table get one too; how many of these are right is written beside the result.
    """
    t = _t(spark, data_dir)
    out = run_dir(spark, "location_model", out_dir)
    held_out = F.crc32("location") % HOLD_OUT_EVERY == 0
    model = sg.learn_countries(t.mappings().where(~held_out))
    suggested = sg.suggest(sg.open_locations(t.users(), t.mappings(), held_out), model)
    suggested.select("location", "held_out", "users_count", "country", "confidence").write.parquet(f"{out}/suggestions")
    suggested = spark.read.parquet(f"{out}/suggestions")
    write_tsv(sg.accuracy(suggested, t.mappings()), f"{out}/accuracy")
    return suggested
