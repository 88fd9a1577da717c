"""The location matcher: hand-made tier and tie cases, both plans, and a brute-force check."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrapulse.operators import matching as mt
from terrapulse.plans import mapping as mp
from terrapulse.plans.inputs import SiteTables

TOKENS = [
    ("Niger", 0, 0, "niger"), ("Nigeria", 1, 0, "nigeria"), ("Nigeria", 1, 2, "lagos"),
    ("Norway", 2, 1, "oslo"), ("Peru", 3, 0, "peru"), ("United States", 4, 5, "us"),
]
TOKEN_SCHEMA = "country string, country_ord long, tier int, token string"

CASES = {
    "LAGOS": ("Nigeria", 2),
    "Lagos, Nigeria": ("Niger", 0),
    "Oslo / Peru": ("Peru", 0),
    "my house": ("United States", 5),
    "house in Oslo": ("Norway", 1),
    "zzz": (None, None),
    "": (None, None),
}


def _brute_force(locations, tokens):
    out = {}
    for loc in locations:
        low = loc.lower()
        hits = sorted((tier, ordv, country) for country, ordv, tier, tok in tokens if tok and tok in low)
        out[loc] = (hits[0][2], hits[0][0]) if hits else (None, None)
    return out


def match_locations_direct(locations, tokens):
    """Tests every token against every location."""
    distinct = locations.select("location").where("location is not null").distinct()
    found = F.lower("location").contains(F.col("token")) & (F.length("token") > 0)
    order = F.when(F.col("token").isNotNull(), F.struct("tier", "country_ord", "token"))
    winner = F.min_by(F.struct("country", "tier", "token"), order).alias("w")
    return distinct.join(tokens, found, "left").groupBy("location").agg(winner).select("location", "w.country", "w.tier", "w.token")


@pytest.mark.parametrize("plan", [mt.match_locations, match_locations_direct])
def test_hand_made_cases(spark, plan):
    toks = spark.createDataFrame(TOKENS, TOKEN_SCHEMA)
    locs = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "location string")
    got = {r.location: (r.country, r.tier) for r in plan(locs, toks).collect()}
    assert got == CASES


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.text(alphabet="abAB ,ıİσΣ", min_size=0, max_size=12), min_size=1, max_size=20),
    st.lists(st.text(alphabet="abσı", min_size=1, max_size=4), min_size=1, max_size=8),
)
def test_gram_plan_equals_brute_force(spark, locations, token_texts):
    tokens = [(f"C{i % 3}", i % 3, i % 4, t) for i, t in enumerate(token_texts)]
    toks = spark.createDataFrame(tokens, TOKEN_SCHEMA)
    locs = spark.createDataFrame([(x,) for x in locations], "location string")
    got = {r.location: (r.country, r.tier) for r in mt.match_locations(locs, toks).collect()}
    assert got == _brute_force(set(locations), tokens)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_plans_agree_on_member_locations(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    t = SiteTables(spark, d)
    toks = mp.all_tokens(t)
    locs = t.users().select("location")
    a = {r.location: (r.country, r.tier) for r in mt.match_locations(locs, toks).collect()}
    b = {r.location: (r.country, r.tier) for r in match_locations_direct(locs, toks).collect()}
    assert a == b
    tokens = [(r.country, r.country_ord, r.tier, r.token) for r in toks.collect()]
    assert a == _brute_force(set(a), tokens)


def test_shuffled_plan_above_the_broadcast_bound(spark, sf001, monkeypatch):
    t = SiteTables(spark, sf001)
    toks = mp.all_tokens(t)
    locs = t.users().select("location")
    broadcast = {r.location: (r.country, r.tier, r.token) for r in mt.match_locations(locs, toks).collect()}
    monkeypatch.setattr(mt, "BROADCAST_TOKEN_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mt.match_locations(locs, toks)
        shuffled = {r.location: (r.country, r.tier, r.token) for r in plan.collect()}
        assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_case_variants_get_the_same_country(spark, sf001):
    m = mp.location_matches(spark, sf001).collect()
    by_lower = {}
    for r in m:
        by_lower.setdefault(r.location.lower(), set()).add((r.country, r.tier))
    assert all(len(v) == 1 for v in by_lower.values())


def test_summary_adds_up(spark, sf001):
    s = mp.match_summary(spark, sf001).collect()[0]
    t = SiteTables(spark, sf001)
    users = t.users().where("location is not null")
    assert s.matched_users + s.unmatched_users == users.count()
    assert s.matched_locations + s.unmatched_locations == users.select("location").distinct().count()


def test_pieces_of_long_locations_stay_short(spark):
    toks = spark.createDataFrame(TOKENS, TOKEN_SCHEMA)
    long = "".join(chr(0x4E00 + i % 5000) for i in range(10_000)) + " Lagos"
    locs = spark.createDataFrame([(long,), ("é" * 10_000,)], "location string")
    got = {r.location: r.country for r in mt.match_locations(locs, toks).collect()}
    assert got == {long: "Nigeria", "é" * 10_000: None}
    assert locs.select(F.array_max(F.transform(mt.pieces("location", 7), F.length)).alias("n")).agg(F.max("n")).first()[0] == 7
