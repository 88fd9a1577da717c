"""Answers, topics and lasting members on small made-up tables, against row-by-row builds."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from terrapulse.operators import community

QUESTION, ANSWER = 1, 2
POSTS = "id long, post_type_id int, parent_id long, creation_date timestamp_ntz, owner_user_id long, tags string"


def day(n: float) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def members(spark):
    # Member 2 has two countries; the mapping gave one of them twice.
    return spark.createDataFrame([(1, "A"), (2, "A"), (2, "B"), (2, "B"), (3, "B")], "id long, country string")


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (10, QUESTION, None, day(0), 1, "<x><y><x>"), (11, QUESTION, None, day(1), 1, "<x>"), (12, QUESTION, None, day(2), 2, ""), (13, QUESTION, None, None, 1, "<x>"), (14, QUESTION, None, day(100), 3, None), (15, QUESTION, None, day(3), None, "<x>"),
        (20, ANSWER, 10, day(0.5), 2, None), (21, ANSWER, 10, day(0.25), 99, None), (22, ANSWER, 11, day(0), 1, None), (23, ANSWER, 11, day(2), None, None), (24, ANSWER, 12, None, 3, None), (25, ANSWER, 14, day(100), 3, None), (26, ANSWER, 77, day(1), 1, None),
        (30, 5, None, day(1), 1, "<x>"),
    ]
    return spark.createDataFrame(rows + rows[:3] + rows[6:8], POSTS)


def test_first_answers(posts, members):
    got = {tuple(r) for r in community.first_answers(posts, members).collect()}
    # Country A waited 6 and 24 hours; one of its questions has an answer without a date.
    assert got == {("A", 2020, 1, 3, 2, 15.0), ("B", 2020, 1, 1, 0, None), ("B", 2020, 2, 1, 1, 0.0)}


def test_answer_flows(posts, members):
    got = {(r.question_country, r.answer_country): (r.answers, r.share) for r in community.answer_flows(posts, members).collect()}
    assert got == {("A", "A"): (2, 0.5), ("A", "B"): (2, 0.5), ("B", "B"): (2, 1.0)}


def test_exact_medians(spark):
    r = random.Random(1)
    rows = [(g, r.choice([5, r.randrange(-50, 10_000)])) for g in range(40) for _ in range(r.randint(1, 60))]
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    table = spark.createDataFrame(rows, "g int, v long")
    for width in (1, 700, 100_000):
        assert {x.g: x.median for x in community.exact_median(table, ["g"], "v", width).collect()} == {g: median(v) for g, v in groups.items()}


def test_tag_slopes_equal_fits_of_zero_filled_series(spark, members):
    r = random.Random(2)
    start = dt.datetime(2008, 7, 1)
    rows = [(i, QUESTION, None, start + dt.timedelta(days=r.randrange(-200, 5100)), r.choice([1, 2, 3, 9]), "".join(f"<t{t}>" for t in r.sample(range(15), 3))) for i in range(600)]
    counts = defaultdict(lambda: np.zeros(54))
    for _, _, _, at, owner, tags in rows:
        x = at.year * 4 + (at.month - 1) // 3 - 8034
        for country in {1: "A", 2: "AB", 3: "B"}.get(owner, ""):
            for tag in tags[1:-1].split("><"):
                if 0 <= x < 54:
                    counts[country, tag][x] += 1
    got = community.tag_growth(spark.createDataFrame(rows, POSTS), members).collect()
    assert len(got) == 20
    for row in got:
        series = counts[row.country, row.tag]
        better = [t for (c, t), s in counts.items() if c == row.country and (-round(np.polyfit(range(54), s, 1)[0], 9), t) < (-round(row.slope, 9), row.tag)]
        assert abs(np.polyfit(range(54), series, 1)[0] - row.slope) < 1e-9 and row.questions == series.sum() and row["rank"] == len(better) + 1


def test_retention(spark, members):
    at = lambda year: dt.datetime(year, 5, 1)
    rows = [(1, at(2018)), (1, at(2018)), (1, at(2020)), (2, at(2018)), (3, at(2021)), (3, at(2022)), (3, None), (9, at(2018)), (None, at(2018))]
    activity = spark.createDataFrame(rows, "owner_user_id long, creation_date timestamp_ntz")
    got = {tuple(r) for r in community.retention(activity, members).collect()}
    a = {("A", 2018, 0, 2, 2, 1.0), ("A", 2018, 1, 2, 0, 0.0), ("A", 2018, 2, 2, 1, 0.5), ("A", 2018, 3, 2, 0, 0.0)}
    b = {("B", 2018, 0, 1, 1, 1.0), *(("B", 2018, n, 1, 0, 0.0) for n in (1, 2, 3)), ("B", 2021, 0, 1, 1, 1.0)}
    assert got == a | b


def test_waits_do_not_depend_on_the_time_zone(spark):
    # Clocks went forward in New York between these two moments.
    rows = spark.createDataFrame([(dt.datetime(2020, 3, 7, 12), dt.datetime(2020, 3, 8, 12, 0, 0, 5))], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = rows.select(community.microseconds_between("a", "b"), community.microseconds_between("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == (24 * community.HOUR + 5, -24 * community.HOUR - 5)


def test_empty_tables(posts, members):
    none = posts.limit(0)
    for found in (community.first_answers(none, members), community.tag_growth(none, members), community.answer_flows(none, members), community.retention(none, members), community.answer_flows(posts, members.limit(0))):
        assert found.count() == 0
