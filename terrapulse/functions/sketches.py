"""Frequent-value summaries computed inside tasks (Misra-Gries, batched).

A summary with ``m`` counters of a partition of ``n`` rows keeps, for each value,
an estimate ``e`` with ``c - n / (m + 1) <= e <= c`` where ``c`` is the value's
count in the partition; values missing from it have ``c <= n / (m + 1)``.
Summing the summaries of all partitions keeps the same bound for the whole
table with ``n`` the table's row count, so no global pruning step is needed.

Counts are taken per Arrow batch with ``value_counts`` and pruned whenever the
summary grows past a few times ``m``: the ``(m + 1)``-th largest count is
subtracted from every counter and non-positive counters drop. Each pruning
removes at least ``(m + 1) * t`` rows' worth of count for a decrement of ``t``,
which is what bounds the total error.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from terrapulse.functions import ship_with_tasks

# A summary grows to this many times ``m`` counters before it is pruned.
SLACK = 4


def prune(counts: pd.Series, m: int) -> pd.Series:
    """Keeps at most ``m`` counters, decremented by the (m + 1)-th largest count."""
    if len(counts) <= m:
        return counts
    t = counts.nlargest(m + 1).iloc[-1]
    left = counts - t
    return left[left > 0]


def frequent_values_batches(batches: Iterator[pd.DataFrame], column: str, m: int) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: one summary of (value, count) rows per partition; NULLs are skipped."""
    counts = pd.Series(dtype="int64")
    for batch in batches:
        vc = batch[column].value_counts(dropna=True)
        counts = vc if counts.empty else counts.add(vc, fill_value=0).astype("int64")
        if len(counts) > SLACK * (m + 1):
            counts = prune(counts, m)
    counts = prune(counts, m)
    yield pd.DataFrame({column: counts.index.astype(object), "count": counts.to_numpy(dtype="int64")})


ship_with_tasks(__name__)
