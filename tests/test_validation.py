"""Strict parsing, raw record checks and the strict-mode failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrapulse.functions.columns import parse_strict_timestamp, parse_timestamp, strict_long
from terrapulse.operators import validation as v
from terrapulse.plans import raw

SEP = "\x01"


def _user(uid: str, location: str = "Oslo", width: int = 14) -> str:
    f = [""] * max(width, 14)
    f[0], f[6] = uid, location
    return SEP.join(f[:width])


def _post(pid: str, owner: str, ptype: str = "1", date: str = "2020-01-02T03:04:05.678", width: int = 21) -> str:
    f = [""] * max(width, 21)
    f[0], f[1], f[4], f[8] = pid, ptype, date, owner
    return SEP.join(f[:width])


def _comment(cid: str, user: str, date: str = "2020-01-02T03:04:05.678", width: int = 6) -> str:
    f = [""] * max(width, 6)
    f[0], f[3], f[5] = cid, date, user
    return SEP.join(f[:width])


def test_strict_long(spark):
    vals = ["12", "+5", "-1", " 12", "12a", "abc", "", "\\N", "99999999999999999999", "٣"]
    df = spark.createDataFrame([(x,) for x in vals], "t string")
    got = [r[0] for r in df.select(strict_long("t")).collect()]
    assert got == [12, 5, -1, None, None, None, None, None, None, None]


def test_timestamps(spark):
    vals = [
        "2020-01-02T03:04:05.678", "2020-01-02 03:04:05.678", "2020-01-02T03:04:05", "2020-01-02T03:04:05.1",
        "2020-02-30T01:02:03.456", "junk", "2020-01-02T03:04:05.1234567",
    ]
    df = spark.createDataFrame([(x,) for x in vals], "t string")
    rows = df.select(parse_timestamp("t").alias("p"), parse_strict_timestamp("t").alias("s")).collect()
    assert [r.p for r in rows] == [
        dt.datetime(2020, 1, 2, 3, 4, 5, 678000), dt.datetime(2020, 1, 2, 3, 4, 5, 678000),
        dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 3, 4, 5, 100000), None, None, None,
    ]
    assert [r.s is not None for r in rows] == [True, False, False, False, False, False, False]


@pytest.fixture()
def dump(spark):
    """Made-up raw records covering each bad-record rule."""
    rows = [
        ("users", _user("1")), ("users", _user("2", "Lima")), ("users", _user("3", width=13)),
        ("users", _user("abc")), ("users", _user("4", "Dup")),
        ("posts", _post("10", "1")), ("posts", _post("11", "abc")), ("posts", _post("12", "1", width=20)),
        ("posts", _post("13", "1", date="2020-01-02 03:04:05.678")), ("posts", _post("14", "1", date="junk")),
        ("posts", _post("15", "1", ptype="5")), ("posts", _post("16", "-1")), ("posts", _post("17", "9", date="junk")),
        ("comments", _comment("20", "1")), ("comments", _comment("21", "")), ("comments", _comment("22", "abc")),
        ("comments", _comment("23", "\\N")), ("comments", _comment("24", "-1")), ("comments", _comment("25", "1", width=5)),
    ]
    return spark.createDataFrame(rows, "source string, record string")


@pytest.fixture()
def mappings(spark):
    return spark.createDataFrame([("Oslo", "Norway"), ("Lima", "Peru"), ("Dup", "X"), ("Dup", "Y")], "location string, country string")


def test_width_and_id_checks(dump):
    widths = {(r.source, r.fields) for r in v.width_violations(dump).collect()}
    assert widths == {("users", 13), ("posts", 20), ("comments", 5)}
    bad = {(r.source, r.value) for r in v.bad_id_records(dump).collect()}
    assert bad == {("users", "abc"), ("posts", "abc")}
    status = {r.status: r.records for r in v.comment_owner_counts(dump).collect()}
    assert status == {"kept": 1, "empty": 1, "invalid": 2, "excluded": 1}


def test_lenient_report_quarantines_and_counts(dump, mappings):
    report, quarantine = raw.report_from_records(v.read_dump(dump), mappings)
    got = sorted(map(tuple, report.collect()))
    # Post 10 and comment 20 by member 1 (Norway) count; 13 and 14 have bad dates.
    assert got == [("comment", "Norway", 2020, 1, 1), ("question", "Norway", 2020, 1, 1)]
    reasons = {(r.source, r.reason) for r in quarantine.collect()}
    assert ("posts", "bad_date") in reasons and ("posts", "bad_owner") in reasons
    assert ("comments", "short_record") in reasons and ("comments", "bad_owner") in reasons


def test_strict_violations(dump, mappings):
    got = {(r.source, r.reason, r.record) for r in raw.strict_violations(dump, mappings).collect()}
    reasons = {(s, r) for s, r, _ in got}
    assert reasons == {
        ("users", "short_record"), ("posts", "short_record"), ("comments", "short_record"),
        ("comments", "bad_comment_user"), ("location_mappings", "duplicate_mapping_key"),
        ("users", "duplicate_mapped_user"), ("posts", "bad_date"),
    }
    bad_dates = {rec for s, r, rec in got if r == "bad_date"}
    # Post 17 has a junk date but its owner is not mapped: dates are checked after the join.
    assert bad_dates == {_post("13", "1", date="2020-01-02 03:04:05.678"), _post("14", "1", date="junk")}


def test_fail_if_any_raises_only_with_rows(spark):
    empty = spark.createDataFrame([], "a int")
    assert v.fail_if_any(empty, "nothing").count() == 0
    with pytest.raises(Exception):
        v.fail_if_any(spark.createDataFrame([(1,)], "a int"), "something").count()


def test_strict_jobs_fail_on_the_given_dump(spark, sf001):
    with pytest.raises(Exception):
        raw.dump_strict_validation(spark, sf001, strict=True).collect()


def test_typed_tables_keep_repeats_and_null_markers(spark, dump):
    users, quarantine = v.typed_users(dump)
    assert users.where(F.col("id") == 1).count() == 1
    assert {r.reason for r in quarantine.collect()} == {"short_record", "bad_id"}
    comments, _ = v.typed_comments(dump)
    by_id = {r.id: r.user_id for r in comments.collect()}
    assert by_id[22] is None and by_id[23] is None and by_id[24] == -1


def test_ids_and_dates_that_end_in_a_newline_are_rejected(spark):
    from terrapulse.functions.columns import parse_strict_timestamp, parse_timestamp, strict_int, strict_long

    df = spark.createDataFrame([("12\n", "2020-01-02T03:04:05.678\n"), ("12", "2020-01-02T03:04:05.678")], "id string, at string")
    got = df.select(strict_long("id"), strict_int("id"), parse_timestamp("at"), parse_strict_timestamp("at")).collect()
    assert tuple(got[0]) == (None,) * 4 and None not in tuple(got[1])


def test_report_quarantines_unusable_members(spark):
    from terrapulse.plans.raw import report_from_records

    # Made-up records: a member with a bad id and one that is too short.
    dump = spark.createDataFrame([("users", "\x01".join(["abc", *["x"] * 13])), ("users", "1\x01x")], "source string, record string")
    _, quarantine = report_from_records(v.read_dump(dump), spark.createDataFrame([], "location string, country string"))
    assert sorted(r["reason"] for r in quarantine.collect()) == ["bad_id", "short_record"]
