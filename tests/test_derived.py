"""Jobs without a single reference query, checked against row-by-row builds or SQL over their inputs."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pytest

from helpers import assert_same_bag, duck, rows_of, sql_rows
from terrapulse.plans import audits, growth, mapping


def _cleaned(fragment: str) -> str | None:
    """One fragment cleaned by the stated rules, or None when it drops."""
    text = "\n".join(re.sub(r"\(.*\)", "", line) for line in fragment.split("\n"))
    text = re.sub(r"[,\[\]()/\\]", "", text).strip()
    if len(text) <= 2 or re.fullmatch(r"\d+", text) or text in ("or", "formerly"):
        return None
    return text


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cell_cleaning_equals_a_fragment_by_fragment_build(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    expected = set()
    for r in mapping.wiki_table_rows(spark, d).collect():
        for i, cell in enumerate(r.cells):
            names = tuple(c for c in (_cleaned(f) for f in cell) if c is not None)
            expected.add((r.page_id, r.row_ord, i, names))
    got = [(r.page_id, r.row_ord, r.cell, tuple(r.names)) for r in mapping.cell_cleaning(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_variant_groups_equal_a_row_by_row_build(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    con = duck(d)
    users = Counter(loc for (loc,) in con.execute("SELECT location FROM site_users WHERE location IS NOT NULL").fetchall())
    mapped = {loc for (loc,) in con.execute("SELECT location FROM location_mappings").fetchall()}
    groups = {}
    for loc, n in users.items():
        key = " ".join(unicodedata.normalize("NFKC", loc).casefold().split())
        g = groups.setdefault(key, [0, 0, 0])
        g[0] += 1
        g[1] += n
        g[2] += loc in mapped
    got = {r.normalized: [r.variants, r.users_count, r.mapped_variants] for r in audits.location_variant_groups(spark, d).collect()}
    assert got == groups


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matcher_disagreement_equals_a_row_by_row_build(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    con = duck(d)
    matched = {r.location: (r.country, r.users_count) for r in mapping.location_matches(spark, d).collect()}
    pairs = set(con.execute("SELECT location, country FROM location_mappings").fetchall())
    expected = {
        (loc, country, matched[loc][0], matched[loc][1])
        for loc, country in pairs
        if loc in matched and matched[loc][0] != country
    }
    got = [
        (r.location, r.mapped_country, r.matched_country, r.users_count)
        for r in mapping.mapping_matcher_disagreement(spark, d).collect()
    ]
    assert len(got) == len(set(got)) and set(got) == expected


def test_growth_from_raw_sources_equals_ranking_sql_over_the_built_mapping(spark, sf001):
    built = mapping.location_mapping_build(spark, sf001).collect()
    con = duck(sf001)
    con.execute("CREATE OR REPLACE TABLE built_mappings (location VARCHAR, country VARCHAR)")
    con.executemany("INSERT INTO built_mappings VALUES (?, ?)", [(r.location, r.country) for r in built])
    con.execute("CREATE OR REPLACE VIEW location_mappings AS SELECT * FROM built_mappings")
    want = sql_rows(con, growth.GROWTH_RANKING_SQL)
    assert_same_bag(rows_of(growth.growth_from_raw_sources(spark, sf001)), want)
