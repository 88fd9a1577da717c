"""Suggested countries: quality on held-out rows, which rows come out, and odd locations."""

from __future__ import annotations

import zlib

import pytest

from helpers import duck
from terrapulse.operators import suggestions as sg
from terrapulse.plans import mapping
from terrapulse.sources.tsv import read_tsv


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_held_out_locations_are_mostly_right(spark, which, sf001, odd_dir, tmp_path):
    d = sf001 if which == "sf0.01" else odd_dir
    got = mapping.location_country_model(spark, d, f"{tmp_path}/out").toPandas()
    con = duck(d)
    pairs = set(con.execute("SELECT location, country FROM location_mappings").fetchall())
    mapped, used = {loc for loc, _ in pairs}, dict(con.execute("SELECT location, COUNT(*) FROM site_users WHERE location IS NOT NULL GROUP BY 1").fetchall())
    held = {loc for loc in mapped if zlib.crc32(loc.encode()) % 5 == 0}
    assert got.location.is_unique and set(got.location) == held | (set(used) - mapped) and set(got.location[got.held_out]) == held
    assert [used.get(loc, 0) for loc in got.location] == got.users_count.tolist()
    assert got.confidence.between(0, 1).all() and set(got.country) <= {c for loc, c in pairs if loc not in held}
    judged = got[got.held_out].sort_values("confidence")
    right = [pair in pairs for pair in zip(judged.location, judged.country)]
    half = len(right) // 2
    assert sum(right) >= 0.6 * len(right) and sum(right[half:]) / (len(right) - half) > sum(right[:half]) / half
    written = read_tsv(spark, f"{tmp_path}/out/accuracy", "held_out long, right long, share double").first()
    assert tuple(written) == (len(right), sum(right), sum(right) / len(right))


def test_held_out_rows_change_nothing(spark):
    # Made-up places whose endings tell the country.
    rows = [(f"{p}{end}", c) for p in ("Nor", "Sul", "Tar", "Vel", "Mir") for end, c in (("heim", "A"), ("opolis", "B"), ("stan", "C"))]
    table = spark.createDataFrame(rows, "location string, country string")
    asked = spark.createDataFrame([("Kolheim", 1), ("KOLOPOLIS, ", 2), ("Kol\nstan" + "x" * 20_000, 3), ("", 4), ("🙂", 5)], "location string, n int")
    got = {r.n: (r.country, r.confidence) for r in sg.suggest(asked, sg.learn_countries(table)).collect()}
    assert [got[n][0] for n in (1, 2, 3)] == ["A", "B", "C"]
    assert got[4][0] in "ABC" and abs(got[4][1] - 1 / 3) < 1e-6 and got[4] == got[5]
