"""Location matching: free-text locations to countries by prioritized substrings.

A token matches a location when it occurs anywhere in the lower-cased location
(no word boundaries). The winner has the lowest tier, then the lowest
``country_ord``.

A direct plan joins every location with every token and tests ``contains``:
locations x tokens comparisons, as a nested-loop join. ``match_locations``
instead turns it into an equi-join. Each token is keyed by its first three
characters (the whole token when shorter). Each distinct location gives one short
piece of text for each of its characters: what follows from there, no longer than the longest
token. The join on a piece's first characters yields the candidates, and a token matches if
the piece starts with it. Pieces carry a digest of their location instead of its text, so their
size does not depend on the location's length, and work grows with the total length of all locations.

The token table comes from reference data (gazetteer, cities, aliases) and
stays small while locations grow with the members. Its size is measured first:
under ``BROADCAST_TOKEN_BYTES`` the tokens are broadcast, so pieces are never
shuffled: each task keeps only the best match of each location it holds.
Above the bound both sides are hash partitioned by key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_LENGTH = 3
# Largest token table (UTF-8 bytes of its columns) that is broadcast to every executor.
BROADCAST_TOKEN_BYTES = 32 * 1024 * 1024


def _token_stats(tokens: DataFrame, key_length: int) -> tuple[list[int], int, int]:
    """Key lengths in use, length of the longest token and approximate bytes of the table, in one small aggregate.

    The set of key lengths has at most ``key_length`` values, so the single
    returned row is bounded whatever the table size.
    """
    row = tokens.agg(
        F.collect_set(F.least(F.length("token"), F.lit(key_length))).alias("lengths"),
        F.coalesce(F.max(F.length("token")), F.lit(0)).alias("longest"),
        F.coalesce(F.sum(F.octet_length("token") * 2 + F.octet_length("country") + 24), F.lit(0)).alias("bytes"),
    ).first()
    return sorted(row["lengths"]), row["longest"], int(row["bytes"])


def pieces(text: F.Column, longest: int) -> F.Column:
    """The distinct texts of up to ``longest`` characters that start at each character of ``text``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{longest}}}))"), F.lit(1)))


def _no_tokens(rows: DataFrame) -> DataFrame:
    return rows.select(
        *rows.columns, F.lit(None).cast("string").alias("country"), F.lit(None).cast("int").alias("tier"),
        F.lit(None).cast("string").alias("token"),
    )


def resolve_locations(distinct: DataFrame, tokens: DataFrame, key_length: int = KEY_LENGTH) -> DataFrame:
    """Adds the winning (country, tier, token) to rows with unique non-NULL ``location``.

    Extra columns of ``distinct`` (a member count, say) are kept; a location
    that no token matches gets NULLs.
    """
    rows = distinct.where(F.col("location").isNotNull())
    toks = tokens.where(F.length("token") > 0).select(
        "country", "country_ord", "tier", "token", F.substring("token", 1, key_length).alias("_token_key"),
    )
    lengths, longest, size = _token_stats(toks, key_length)
    if not lengths:
        return _no_tokens(rows)
    digest = F.unhex(F.md5("location"))
    keyed = rows.select(digest.alias("_location"), F.explode(pieces(F.lower("location"), longest)).alias("_piece"))
    keys = F.array_distinct(F.array(*[F.substring("_piece", 1, k) for k in lengths]))
    keyed = keyed.select("*", F.explode(keys).alias("_token_key"))
    side = F.broadcast(toks) if size <= BROADCAST_TOKEN_BYTES else toks
    found = keyed.join(side, "_token_key").where(F.col("_piece").startswith(F.col("token")))
    winner = F.min_by(F.struct("country", "tier", "token"), F.struct("tier", "country_ord", "token")).alias("_winner")
    found = found.groupBy("_location").agg(winner)
    return rows.withColumn("_location", digest).join(found, "_location", "left").select(
        *rows.columns, F.col("_winner.country").alias("country"), F.col("_winner.tier").cast("int").alias("tier"),
        F.col("_winner.token").alias("token"),
    )


def match_locations(locations: DataFrame, tokens: DataFrame, key_length: int = KEY_LENGTH) -> DataFrame:
    """Every distinct non-NULL location with its winning (country, tier, token), NULL when none matches."""
    distinct = locations.select("location").where(F.col("location").isNotNull()).distinct()
    return resolve_locations(distinct, tokens, key_length)
