"""Page extraction, cell cleaning, spelling fixes and the ordered gazetteer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import duck
from terrapulse.functions.html import country_table_rows, name_list_cells
from terrapulse.operators import gazetteer as gz
from terrapulse.plans import mapping as mp

PAGE = (
    '<html><body><div class="x mw-parser-output"><table class="wikitable sortable"><tbody>'
    "<tr><th>A</th><th>B</th></tr>"
    "<tr><td><b><a>Alpha</a></b><br>Beta<sup>[1]</sup></td><td>Cap &amp; Co</td><th>ignored</th>"
    "<tr><td>Gamma (formerly Delta)<td> x / y, z </td></tr>"
    "</tbody></table>"
    '<div><table class="wikitable"><tr><th>h</th></tr><tr><td>nested</td></tr></table></div>'
    '<table class="navbox"><tr><td>h</td></tr><tr><td>nav</td></tr></table>'
    "</div></body></html>"
)


def test_country_rows_follow_the_selector():
    rows = country_table_rows(PAGE)
    assert rows == [
        [["Alpha", "", "Beta", "[1]"], ["Cap & Co"]],
        [["Gamma (formerly Delta)"], [" x / y, z "]],
    ]


def test_name_list_takes_the_second_cell():
    page = (
        '<table class="table"><thead><tr><th>#</th><th>Name</th></tr></thead><tbody>'
        "<tr><td>1</td><td> Alpha&nbsp;</td><td>1990</td></tr><tr><td>2</td></tr>"
        "<tr><td>3</td><td>\nBeta </td></tr></tbody></table>"
        '<table class="wikitable"><tbody><tr><td>1</td><td>Nope</td></tr></tbody></table>'
    )
    assert name_list_cells(page) == ["Alpha", "Beta"]


def test_cell_cleaning_cases(spark):
    fragments = ["Alpha (b) c (d)", "x/y, z", "[note 1]", " Oslo\n", "[12]", "[123]", "or", "formerly", "UK", "١٢٣", "a (b\nc) d"]
    df = spark.createDataFrame([(fragments,)], "f array<string>")
    got = df.select(gz.clean_name_list(F.col("f")).alias("n")).collect()[0].n
    assert got == ["Alpha", "xy z", "note 1", "Oslo", "a b\nc d"]


def test_canonicalize_keeps_unlisted_names(spark):
    names = spark.createDataFrame([("A, Republic of",), ("B",)], "name string")
    fixes = spark.createDataFrame([("A, Republic of", "A")], "name string, fixed string")
    got = sorted(map(tuple, gz.canonicalize(names, "name", fixes, "fixed_name").collect()))
    assert got == [("A, Republic of", "A"), ("B", "B")]


def test_number_rows_follows_page_then_row_order(spark):
    rows = spark.createDataFrame([(102, 0), (101, 5), (101, 2), (103, 1), (102, 7)], "page_id long, row_ord int")
    got = sorted((r.country_ord, r.page_id, r.row_ord) for r in gz.number_rows(rows).collect())
    assert got == [(0, 101, 2), (1, 101, 5), (2, 102, 0), (3, 102, 7), (4, 103, 1)]


def test_gazetteer_on_given_pages(spark, sf001):
    gaz = mp.gazetteer_build(spark, sf001).collect()
    ords = sorted(r.country_ord for r in gaz)
    assert ords == list(range(len(gaz)))
    names = [r.country_exonyms[0] for r in sorted(gaz, key=lambda r: r.country_ord)]
    valid = {r.fixed_name for r in mp.name_canonicalization(spark, sf001).collect()}
    assert set(names) <= valid
    assert all(len(r.country_endonyms) >= 0 and r.languages is not None for r in gaz)


def test_gazetteer_json_round_trip_keeps_order_and_empty_lists(spark, sf001):
    built = sorted(map(tuple, mp.gazetteer_build(spark, sf001).collect()))
    loaded = sorted(map(tuple, mp.gazetteer_json_round_trip(spark, sf001).collect()))
    assert built == loaded


def test_tokens_are_lower_case_and_tiered(spark, sf001):
    toks = mp.country_token_build(spark, sf001).collect()
    assert all(r.token == r.token.lower() and r.token for r in toks)
    assert {r.tier for r in toks} <= {0, 1, 2, 3, 4}


def test_city_tokens_are_sorted_distinct_and_long(spark, sf001):
    for r in mp.city_tokens(spark, sf001).collect():
        assert r.tokens == sorted(set(r.tokens))
        assert all(len(t) >= 5 for t in r.tokens)


def _expected_tokens(gaz, cities, fixes, aliases):
    """Tokens, alias tokens and countries without cities, computed row by row from the gazetteer."""
    fix = {}
    for scope, name, fixed in fixes:
        if scope == "city_countries":
            fix[name] = min(fixed, fix.get(name, fixed))
    city_names = {}
    for city, city_ascii, country in cities:
        key = None if country is None else fix.get(country.lower(), country.lower())
        names = city_names.setdefault(key, set())
        names.update(n.lower() for n in (city, city_ascii) if n is not None and len(n.lower()) >= 5)
    tokens, alias_rows, no_cities = set(), set(), set()
    for g in gaz:
        country, ords = g.country_exonyms[0], g.country_ord
        for tier, names in enumerate([g.country_exonyms, g.capital_exonyms, None, g.country_endonyms, g.capital_endonyms]):
            if tier == 2:
                names = city_names.get(country.lower(), set())
            tokens.update((country, ords, tier, n.lower()) for n in names if n and n.lower())
        if country.lower() not in city_names:
            no_cities.add((country, ords))
        alias_rows.update((country, ords, 5, tok) for a_country, tok in aliases if a_country == country.lower())
    return tokens, alias_rows, no_cities


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tokens_equal_a_row_by_row_build(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    con = duck(d)
    gaz = mp.gazetteer_build(spark, d).collect()
    tokens, alias_rows, no_cities = _expected_tokens(
        gaz,
        con.execute("SELECT city, city_ascii, country FROM world_cities").fetchall(),
        con.execute("SELECT scope, name, fixed FROM name_fixes").fetchall(),
        con.execute("SELECT country, token FROM location_aliases").fetchall(),
    )
    got = [(r.country, r.country_ord, r.tier, r.token) for r in mp.country_token_build(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == tokens
    got_alias = [(r.country, r.country_ord, r.tier, r.token) for r in mp.alias_tokens(spark, d).collect()]
    assert len(got_alias) == len(set(got_alias)) and set(got_alias) == alias_rows
    assert {(r.country, r.country_ord) for r in mp.countries_without_cities(spark, d).collect()} == no_cities


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_gazetteer_and_reconciliation_equal_a_row_by_row_build(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    fixes = {}
    for scope, name, fixed in duck(d).execute("SELECT scope, name, fixed FROM name_fixes").fetchall():
        if scope == "valid_names":
            fixes[name] = min(fixed, fixes.get(name, fixed))
    raw_names = mp.valid_name_list(spark, d).collect()
    canonical = {(r.page_id, r.row_ord, r.name, r.fixed_name) for r in mp.name_canonicalization(spark, d).collect()}
    assert canonical == {(r.page_id, r.row_ord, r.name, fixes.get(r.name, r.name)) for r in raw_names}
    valid = {fixed for _, _, _, fixed in canonical}

    rows = {}
    for r in mp.cell_cleaning(spark, d).collect():
        rows.setdefault((r.page_id, r.row_ord), {})[r.cell] = list(r.names)
    five = [
        [cells[i] for i in range(5)]
        for key, cells in sorted(rows.items())
        if sorted(cells) == [0, 1, 2, 3, 4] and cells[0]
    ]
    kept = [cells for cells in five if cells[0][0] in valid]
    built = sorted(mp.gazetteer_build(spark, d).collect(), key=lambda r: r.country_ord)
    assert [r.country_ord for r in built] == list(range(len(kept)))
    assert [[list(r[c]) for c in range(1, 6)] for r in built] == kept

    country_names = {cells[0][0] for cells in five}
    expected = {(n, "invalid") for n in country_names - valid} | {(n, "not_found") for n in valid - country_names}
    assert {(r.name, r.side) for r in mp.valid_name_reconciliation(spark, d).collect()} == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_checks_equal_a_row_by_row_build(spark, which, sf001, odd_dir):
    d = sf001 if which == "sf0.01" else odd_dir
    cleaned = {}
    for r in mp.cell_cleaning(spark, d).collect():
        cleaned.setdefault((r.page_id, r.row_ord), {})[r.cell] = list(r.names)
    expected = set()
    for r in mp.wiki_table_rows(spark, d).collect():
        key, n = (r.page_id, r.row_ord), len(r.cells)
        if n != 5:
            expected.add((*key, "cells", n))
            continue
        cells = cleaned[key]
        if len(cells[0]) != 1:
            expected.add((*key, "exonyms", len(cells[0])))
        if not cells[2]:
            expected.add((*key, "endonyms", 0))
        if not cells[4]:
            expected.add((*key, "languages", 0))
    valid = {r.fixed_name for r in mp.name_canonicalization(spark, d).collect()}
    countries = len(mp.gazetteer_build(spark, d).collect())
    if countries != len(valid):
        expected.add((None, None, "country_count", countries))
    got = [(r.page_id, r.row_ord, r.check, r.found) for r in mp.gazetteer_checks(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_row_counts_equal_tag_counts(spark, which, sf001, odd_dir):
    # The given pages hold flat tables (no nesting), so counting tags per table is exact for them.
    import re

    d = sf001 if which == "sf0.01" else odd_dir
    got = {}
    for r in mp.wiki_table_rows(spark, d).collect():
        got[r.page_id] = got.get(r.page_id, 0) + 1
    for page_id, html in duck(d).execute("SELECT page_id, html FROM geo_pages").fetchall():
        tables = re.findall(r'<table[^>]*class="[^"]*\bwikitable\b[^"]*"[^>]*>(.*?)</table>', html, re.S)
        rows = sum(len(re.findall(r"<tr[\s>]", t)) for t in tables)
        groups = sum(max(len(re.findall(r"<(?:tbody|thead|tfoot)[\s>]", t)), 1) for t in tables)
        assert got.get(page_id, 0) == rows - groups


def test_number_rows_over_many_partitions_and_none(spark):
    rows = spark.createDataFrame([(p, r) for p in (9, 3, 5) for r in range(40, 0, -1)], "page_id long, row_ord int").repartition(7)
    got = sorted((r.page_id, r.row_ord, r.country_ord) for r in gz.number_rows(rows).collect())
    assert [x[2] for x in got] == list(range(120))
    assert gz.number_rows(rows.where("page_id < 0")).count() == 0


def test_pages_are_parsed_in_one_step(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, PAGE)], "page_id long, html string")
    parsed = gz.parse_pages(pages)
    assert [r.cells for r in gz.extract_table_rows(parsed).orderBy("row_ord").collect()] == country_table_rows(PAGE)
    assert [r.name for r in gz.extract_name_list(parsed).orderBy("row_ord").collect()] == name_list_cells(PAGE)
