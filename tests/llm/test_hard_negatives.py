"""Hard negatives against a plain search with integers of any size."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from terrapulse.llm import hard_negatives


def plain(rows: list[tuple]) -> set[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in usable if i % 50 == 0):
        label, vector = usable[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items()}
        order = sorted((i for i in usable if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][:5]:
            fits = [n for n in order if usable[n][0] != label and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 6e5])  # the larger vectors need more primes
def test_negatives_equal_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    r = random.Random(9)
    middle = [[r.gauss(0, size) for _ in range(12)] for _ in range(4)]
    rows = [(i, [x + r.gauss(0, size / 2) for x in r.choice(middle)], i % 3, "x", 1) for i in range(900)]
    # Ties, lone labels, an anchor without positives, vectors of another length, and rows that take no part.
    rows += [(1000 + i, rows[0][1], i % 2, "x", 1) for i in range(40)] + [(2000, rows[3][1], 77, "x", 1), (2001, rows[4][1][:5], 1, "x", 1)]
    rows += [(3000, None, 1, "x", 1), (3050, [None, size], 1, "x", 1), (3100, [math.nan] * 12, 1, "x", 1), (3150, [math.inf] * 12, 1, "x", 1), (3200, rows[5][1], None, "x", 1), (None, rows[5][1], 1, "x", 1), (3250, [], 1, "x", 1)]
    rows += [rows[50], rows[51]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, components string, a int")
    want = plain(rows)
    assert len(want) > 200
    assert Counter(map(tuple, hard_negatives.mine(table).collect())) == Counter(want)
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_products_are_exact():
    r = np.random.default_rng(3)
    for width, largest in ((3, 2**30), (700, 2**26), (5000, 100)):
        a, b = r.integers(-largest, largest, (5, width)), r.integers(-largest, largest, (6, width))
        assert (hard_negatives.exact_products(a, b, hard_negatives.PRIMES) == a @ b.T).all()
