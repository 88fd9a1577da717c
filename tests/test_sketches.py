"""Frequent-value summaries: error bounds against exact counts, and the top-k guarantees."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from helpers import duck
from terrapulse.functions.sketches import frequent_values_batches, prune
from terrapulse.operators import profiles as pf
from terrapulse.plans import audits


def test_prune_keeps_at_most_m_counters():
    counts = pd.Series({"a": 10, "b": 7, "c": 7, "d": 3, "e": 1})
    assert prune(counts, 5).to_dict() == counts.to_dict()
    assert prune(counts, 2).to_dict() == {"a": 3}
    assert prune(counts, 3).to_dict() == {"a": 7, "b": 4, "c": 4}


def test_batches_bound_holds_for_one_partition():
    rng = random.Random(7)
    values = ["hot"] * 400 + [f"v{rng.randint(0, 300)}" for _ in range(800)] + [None] * 50
    rng.shuffle(values)
    frame = pd.DataFrame({"v": values})
    batches = [frame.iloc[i:i + 100] for i in range(0, len(frame), 100)]
    m = 9
    out = next(frequent_values_batches(iter(batches), "v", m))
    assert len(out) <= m
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    est = dict(zip(out["v"], out["count"]))
    for value, c in exact.items():
        assert c - n / (m + 1) <= est.get(value, 0) <= c


def test_summed_summaries_bound_holds_across_partitions(spark):
    rng = random.Random(11)
    # Made-up values: one holds a third of the rows, the rest spread thin.
    values = ["hot"] * 3000 + [f"v{rng.randint(0, 2000)}" for _ in range(6000)] + [None] * 100
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(6)
    m = 19
    est = {r.v: r.estimate for r in pf.frequent_values(df, "v", m).collect()}
    exact = Counter(v for v in values if v is not None)
    n = sum(exact.values())
    assert None not in est
    for value, c in exact.items():
        assert c - n / (m + 1) <= est.get(value, 0) <= c
    assert est["hot"] >= 3000 - n / (m + 1)


def _check_top(got: list[tuple[str, float]], exact: Counter, k: int, err: float):
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    listed = dict(got)
    assert len(got) <= k
    for loc, e in got:
        assert abs(e - exact[loc]) <= err * n
        assert exact[loc] >= kth - 2 * err * n
    for loc, c in exact.items():
        if c > kth + 2 * err * n:
            assert loc in listed


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_locations_meet_the_bounds(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    got = [(r.location, r.estimated_count) for r in audits.approx_top_locations(spark, d).collect()]
    rows = duck(d).execute("SELECT location, COUNT(*) FROM site_users WHERE location IS NOT NULL GROUP BY location")
    exact = Counter(dict(rows.fetchall()))
    _check_top(got, exact, 100, 0.001)


def test_top_values_with_few_counters_meet_the_bounds(spark):
    rng = random.Random(5)
    values = ["hot"] * 2000 + ["warm"] * 700 + [f"v{rng.randint(0, 400)}" for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    err = 0.02
    got = [(r.v, r.estimate) for r in pf.approx_top_values(df, "v", 10, max_error=err).collect()]
    _check_top(got, Counter(values), 10, err)
    assert [loc for loc, _ in got[:2]] == ["hot", "warm"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_active_member_estimates_within_five_percent(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    got = {(r.country, r.year, r.quarter): r.estimated_members for r in audits.approx_active_members(spark, d).collect()}
    exact = {(c, y, q): n for c, y, q, n in duck(d).execute(audits.ACTIVE_MEMBERS_SQL).fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
