"""Trend fits against NumPy, one-point series, and tie-breaking in rankings."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from terrapulse.operators import trends as tr


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=1000), min_size=2, max_size=30))
def test_fit_matches_numpy_polyfit(spark, counts):
    rows = [("question", "A", i, c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "kind string, country string, x int, count long")
    r = tr.fit_trends(df).collect()[0]
    slope, intercept = np.polyfit(np.arange(len(counts)), np.array(counts, dtype=float), 1)
    assert r.points == len(counts)
    assert abs(r.slope - slope) < 1e-6 * max(1.0, abs(slope))
    assert abs(r.intercept - intercept) < 1e-6 * max(1.0, abs(intercept))


def test_one_point_series_has_no_line_and_no_rank(spark):
    df = spark.createDataFrame([("question", "A", 0, 5)], "kind string, country string, x int, count long")
    fit = tr.fit_trends(df).collect()[0]
    assert fit.slope is None and fit.intercept is None
    assert tr.rank_trends(tr.fit_trends(df)).count() == 0


def test_position_not_time(spark):
    df = spark.createDataFrame(
        [("q", "A", 2010, 1, 1), ("q", "A", 2012, 1, 3)], "kind string, country string, year int, quarter int, count long"
    )
    xs = sorted(r.x for r in tr.index_series(df).collect())
    assert xs == [0, 1]


def test_ties_go_to_the_first_name_and_ranks_are_consecutive(spark):
    df = spark.createDataFrame(
        [("q", "B", 1.0 + 1e-12), ("q", "A", 1.0), ("q", "C", 2.0), ("c", "Z", 0.5)],
        "kind string, country string, slope double",
    )
    ranked = {(r.kind, r.country): r["rank"] for r in tr.rank_trends(df).collect()}
    assert ranked == {("q", "C"): 1, ("q", "A"): 2, ("q", "B"): 3, ("c", "Z"): 1}


def test_curve_spans_the_calendar(spark):
    df = spark.createDataFrame([("q", "A", 2.0, 1.0)], "kind string, country string, slope double, intercept double")
    rows = sorted(tr.trend_curve(df).collect(), key=lambda r: r.step)
    assert len(rows) == 100
    assert rows[0].x == 0.0 and abs(rows[-1].x - 53.0) < 1e-9
    assert abs(rows[-1].fitted - 107.0) < 1e-9


def test_keep_last(spark):
    df = spark.createDataFrame([("A", 1, 5), ("A", 2, 7), ("B", 1, 3)], "country string, line long, count long")
    assert sorted(map(tuple, tr.keep_last(df, ["country"], "line").collect())) == [("A", 7), ("B", 3)]


def test_turning_points_equal_a_search_of_all_splits(spark):
    def error(y: np.ndarray) -> tuple[float, float]:
        line = np.polyfit(range(len(y)), y, 1)
        return ((np.polyval(line, range(len(y))) - y) ** 2).sum(), line[0]

    r = np.random.default_rng(5)
    series = {f"C{i}": r.poisson(5 + np.maximum(0, np.arange(54) - r.integers(0, 54)) * r.uniform(0, 4)) for i in range(12)}
    series |= {"bent": np.maximum(0, np.arange(54) - 20), "line": np.arange(54) * 3, "flat": np.zeros(54, int), "late": np.append(np.zeros(53, int), 9)}
    table = spark.createDataFrame([("question", c, x, int(n)) for c, counts in series.items() for x, n in enumerate(counts)], "kind string, country string, x int, count long")
    got = {r.country: r for r in tr.turning_points(table).collect()}
    assert set(got) == set(series) - {"line", "flat"}
    for country, found in got.items():
        y = series[country]
        splits = [(round(error(y[:s])[0] + error(y[s:])[0], 6), s) for s in range(8, 47)]
        left, at = min(splits)
        assert found.x == at and abs(found.error_reduction - (1 - left / error(y)[0])) < 1e-6
        assert abs(found.slope_before - error(y[:at])[1]) < 1e-9 and abs(found.slope_after - error(y[at:])[1]) < 1e-9
