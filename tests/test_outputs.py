"""Files and tables that jobs leave behind, read back and compared."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck, rows_of, sql_rows
from terrapulse.functions.columns import parse_strict_timestamp
from terrapulse.functions.html import name_list_cells
from terrapulse.operators import activity as act
from terrapulse.operators import validation as v
from terrapulse.plans import published, raw, reports
from terrapulse.plans.inputs import SiteTables
from terrapulse.sources import records
from terrapulse.sources.mapping_file import write_mappings
from terrapulse.sources.tsv import read_tsv


def test_second_cells_of_name_lists():
    page = """<table class="table"><tbody><tr><td>1</td><td> Peru </td><td>x</td></tr>
      <tr><th>2</th><td>Norway</td><td>x</td></tr><tr><td>3</td><th>Chile</th><td>x</td></tr><tr><td>4</td></tr></tbody></table>"""
    assert name_list_cells(page) == ["Peru", "Norway"]


def plain_paired(con) -> tuple[Counter, Counter]:
    """(kind, id, date, country) of every pair, and (source, record, reason) of unusable records, record by record."""
    def number(text: str) -> int | None:
        digits = text[1:] if text[:1] in ("+", "-") else text
        return int(text) if digits.isascii() and digits.isdigit() and -(2**63) <= int(text) < 2**63 else None

    countries: dict = {}
    for location, country in con.execute("SELECT location, country FROM location_mappings").fetchall():
        countries.setdefault(location, []).append(country)
    members, activity, unusable = {}, [], Counter()
    owner_field, date_field = {"users": 0, "posts": 8, "comments": 5}, {"posts": 4, "comments": 3}
    for source, record in con.execute("SELECT source, record FROM dump_records").fetchall():
        f = record.split("\x01")
        reason = "short_record" if len(f) < records.MIN_FIELDS[source] else "bad_id" if number(f[0]) is None else "bad_owner" if number(f[owner_field[source]]) is None else None
        if reason:
            unusable[source, record, reason] += 1
        elif source == "users":
            members.setdefault(number(f[0]), []).extend(countries.get(f[6], []))
        elif kind := {"1": "question", "2": "answer"}.get(f[1]) if source == "posts" else "comment" if number(f[5]) != -1 else None:
            activity.append((source, record, kind, f[0], f[date_field[source]], number(f[owner_field[source]])))
    paired = Counter()
    for source, record, kind, id_text, date, owner in activity:
        for country in members.get(owner, []):
            paired[source, record, kind, id_text, date, country] += 1
    return paired, unusable


@pytest.mark.parametrize("which", ["sf0.1", "odd"])  # the larger table has mapped members with invalid dates
def test_every_output_of_the_record_file_report(spark, which, sf001, tmp_path):
    d = os.path.join(os.path.dirname(sf001), which)
    t, out = SiteTables(spark, d), f"{tmp_path}/out"
    for source in records.MIN_FIELDS:
        records.write_record_file(t.dump().where(F.col("source") == source).select("record"), f"{tmp_path}/in/{source}")
    write_mappings(t.mappings(), f"{tmp_path}/in/mappings")
    report = rows_of(raw.report_from_record_files(spark, f"{tmp_path}/in", f"{tmp_path}/in/mappings", out))
    con = duck(d)
    assert_same_bag(report, sql_rows(con, raw.DUMP_ACTIVITY_REPORT_SQL))
    parts = [read_tsv(spark, f"{out}/report/{k}", reports.REPORT_SCHEMA).select(F.lit(k), "*") for k in raw.KINDS]
    assert sum(map(rows_of, parts), Counter()) == report

    paired, unusable = plain_paired(con)
    activity = Counter()
    for (_, _, *row), n in paired.items():
        activity[tuple(row)] += n
    assert_same_bag(rows_of(raw.read_kind_record_files(spark, f"{out}/activity")), activity)
    assert_same_bag(rows_of(raw.record_files_by_kind(spark, d)), activity)
    members = records.typed_by_position(records.read_record_file(spark, f"{out}/members"), [("id", "bigint"), ("country", "string")], empty_text=True)
    assert_same_bag(rows_of(members), rows_of(act.map_users(v.dump_members(v.read_dump(t.dump())), t.mappings())))

    dates = {date for *_, date, _ in paired}
    table = spark.createDataFrame([(x,) for x in dates], "date string")
    bad = {r.date for r in table.where(parse_strict_timestamp("date").isNull()).collect()}
    for (source, record, _, _, date, _), n in paired.items():
        if date in bad:
            unusable[source, record, "bad_date"] += n
    assert unusable and (bad or which == "odd")
    # Both ways to the report quarantine the same records.
    assert_same_bag(rows_of(read_tsv(spark, f"{out}/quarantine", "source string, record string, reason string")), unusable)
    assert_same_bag(rows_of(raw.report_from_records(v.read_dump(t.dump()), t.mappings())[1]), unusable)


def test_publishing_again_replaces_only_the_same_namespace(spark, sf0001, odd_dir, tmp_path):
    first = rows_of(published.published_mapped_tables(spark, sf0001, f"{tmp_path}/a"))
    con = duck(sf0001)
    queries = {"users_mapped": reports.MAPPED_MEMBERS_SQL, "posts_mapped": reports.MAPPED_POSTS_SQL, "comments_mapped": reports.MAPPED_COMMENTS_SQL}
    assert_same_bag(first, sum((sql_rows(con, f"SELECT '{n}', country, COUNT(*) FROM ({q}) GROUP BY country") for n, q in queries.items()), Counter()))
    other = rows_of(published.published_mapped_tables(spark, odd_dir, f"{tmp_path}/b"))
    assert other != first and rows_of(published.profile_countries(spark.newSession(), f"{tmp_path}/a")) == first
    published.published_mapped_tables(spark, sf0001, f"{tmp_path}/a")
    assert rows_of(published.profile_countries(spark, f"{tmp_path}/a")) == first
    published.published_mapped_tables(spark, odd_dir, f"{tmp_path}/a")
    assert rows_of(published.profile_countries(spark, f"{tmp_path}/a")) == other


def test_report_on_catalog_tables(spark, sf0001, odd_dir, tmp_path):
    def save(namespace: str, d: str) -> None:
        t = SiteTables(spark, d)
        spark.sql(f"CREATE DATABASE {namespace} LOCATION '{tmp_path}/{namespace}'")
        t.users().selectExpr("location AS LOCATION", "1 AS extra", "id AS Id").write.saveAsTable(f"{namespace}.users")
        t.posts().selectExpr("owner_user_id AS owneruserid", "id AS Id", "post_type_id AS PostTypeId", "creation_date AS CreationDate").write.saveAsTable(f"{namespace}.posts")
        t.comments().toDF("id", "creationDate", "userId").write.saveAsTable(f"{namespace}.comments")

    save("site_one", odd_dir)
    save("site_two", sf0001)
    write_mappings(SiteTables(spark, odd_dir).mappings(), f"{tmp_path}/mappings")
    try:
        got = rows_of(reports.report_from_catalog(spark, "site_one", f"{tmp_path}/mappings", f"{tmp_path}/report"))
        assert_same_bag(got, sql_rows(duck(odd_dir), reports.SPARSE_REPORT_SQL))
        with pytest.raises(Exception, match="(?i)exists"):
            reports.report_from_catalog(spark, "site_one", f"{tmp_path}/mappings", f"{tmp_path}/report")
    finally:
        for name in ("site_one", "site_two"):
            spark.sql(f"DROP DATABASE {name} CASCADE")
