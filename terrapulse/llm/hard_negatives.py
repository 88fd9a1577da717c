"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of integer components and must be exact, since windows and ties
depend on them. Float32 products are fast but exact only up to 2 to the power 24. So each matrix
is multiplied several times, with its components modulo a different small prime each time;
Chinese remaindering then gives the exact signed score.

Anchors and rows are dealt into blocks, and every anchor block meets every row block. Each
meeting returns only the few best rows, which Spark then ranks over all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.texts import store

# Residues lie between -254 and 254; a sum of 256 of their products stays below 2 to the power 24.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
PANEL = 256
# Components are multiplied by this and rounded down.
SCALE = 256
ANCHOR_BLOCK = 8192
ROW_BLOCK = 4096
# Anchors whose scores are held at once.
STEP = 256
NONE = np.iinfo(np.int64).min


def usable(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and integer ``components``.

    Rows with NULL in ``vec_id``, ``label`` or the vector, and those with NULL, NaN or infinite
    components, take no part; nor do vectors so long that scores might not fit 64 bits. Of rows
    that share an id, the one with the smallest label, then components, counts.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    df = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fine)
    df = df.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("components")).alias("row"))
    df = df.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.components")
    df = df.where(F.aggregate("components", F.lit(0.0), lambda a, x: a + x * x) < 2.0**62)
    return df.withColumn("components", F.col("components").cast("array<int>"))


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2."""
    return (x + prime // 2) % prime - prime // 2


def exact_products(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """``a @ b.T`` of integers, exact where twice its size is below the product of ``primes``."""
    total, digits = np.zeros((len(a), len(b)), np.int64), []
    for k, prime in enumerate(primes):
        x, y = (_centred(m, prime).astype(np.float32) for m in (a, b))
        rest = np.zeros(total.shape, np.int32)
        for at in range(0, a.shape[1], PANEL):
            rest = _centred(rest + (x[:, at : at + PANEL] @ y[:, at : at + PANEL].T).astype(np.int32), prime)
        # A score is d0 + d1 p0 + d2 p0 p1 + ..., where each digit d lies between -p/2 and p/2.
        for digit, earlier in zip(digits, primes):
            rest = _centred((rest - digit) * pow(earlier, -1, prime), prime)
        digits.append(rest)
        total += rest.astype(np.int64) * math.prod(primes[:k])
    return total


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def best(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and scores of each row's ``k`` largest but ``NONE``; ties go to the first column. Overwrites ``scores``."""
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(1)
        row = np.flatnonzero(scores[np.arange(len(scores)), column] != NONE)
        yield row, column[row], scores[row, column[row]]
        scores[row, column[row]] = NONE


def percent(scores: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of each score, rounded down, without overflow."""
    return scores // 100 * share + scores % 100 * share // 100


def meet(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], compare: Callable[[pa.Table, pa.Table], Iterator], schema: str) -> DataFrame:
    """Results of ``compare`` for every block of anchors with every block of rows, in id order."""
    blocks = {"a": -(-counts[0] // ANCHOR_BLOCK), "r": -(-counts[1] // ROW_BLOCK)}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(blocks[own])), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long")))})

    names = [f.name for f in anchors.sparkSession.createDataFrame([], schema).schema]

    def run(key: tuple, a: pa.Table, r: pa.Table) -> pa.Table:
        found = list(compare(a.sort_by("id"), r.sort_by("id"))) if a.num_rows and r.num_rows else []
        columns = map(np.concatenate, zip(*found)) if found else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    # Renaming tells the columns of rows from those of the anchors taken from them.
    rows = rows.toDF(*rows.columns)
    return dealt(anchors, "a", "r").groupBy("a", "r").cogroup(dealt(rows, "r", "a").groupBy("a", "r")).applyInArrow(run, schema)


def mine(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. An anchor's positives are its
    ``positives`` best other rows of the same label; each gets the first ``negatives`` rows of other labels
    whose score is ``low`` to ``high`` percent of its own. Higher scores come first, then smaller
    ids; where there are fewer rows, all are returned. See ``usable`` for rows that take no part.
    Vectors of different lengths are compared as if the shorter ended in zeros.
    """
    rows = store(usable(vectors), "integer-vectors")
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    squares = F.aggregate("components", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    is_anchor = F.col("id") % every == 0
    asked, total, width, longest = rows.agg(F.count_if(is_anchor), F.count("*"), F.max(F.size("components")), F.max(squares)).first()
    if not asked or not width:
        return rows.sparkSession.createDataFrame([], names)
    # No score exceeds the longest vector's with itself.
    primes = next(PRIMES[:k] for k in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:k]) > 2 * longest + 1)
    anchors = rows.where(is_anchor)

    def same_label(a: pa.Table, r: pa.Table) -> Iterator:
        (a_id, a_label), (r_id, r_label) = ((t["id"].to_numpy(), t["label"].to_numpy()) for t in (a, r))
        x, y = matrix(a["components"], width), matrix(r["components"], width)
        for label in np.intersect1d(a_label, r_label):
            mine, others = np.flatnonzero(a_label == label), np.flatnonzero(r_label == label)
            for at in range(0, len(mine), STEP):
                part = mine[at : at + STEP]
                scores = exact_products(x[part], y[others], primes)
                scores[a_id[part, None] == r_id[others]] = NONE
                for row, column, score in best(scores, positives):
                    yield a_id[part[row]], r_id[others[column]], score

    def in_windows(a: pa.Table, r: pa.Table) -> Iterator:
        a_id, a_label, r_id, r_label = a["id"].to_numpy(), a["label"].to_numpy(), r["id"].to_numpy(), r["label"].to_numpy()
        x, y = matrix(a["components"], width), matrix(r["components"], width)
        count = a["positive_ids"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        ids, limits = matrix(a["positive_ids"], positives), matrix(a["positive_scores"], positives)
        for at in range(0, len(a_id), STEP):
            part = np.arange(at, min(at + STEP, len(a_id)))
            scores = exact_products(x[part], y, primes)
            scores[a_label[part, None] == r_label] = NONE
            for k in range(positives):
                limit = limits[part, k, None]
                inside = (scores >= -percent(-limit, low)) & (scores <= percent(limit, high)) & (count[part, None] > k)
                for row, column, score in best(np.where(inside, scores, NONE), negatives):
                    yield a_id[part[row]], ids[part[row], k], r_id[column], limits[part[row], k], score

    near = meet(anchors, rows, (asked, total), same_label, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    lists = [F.collect_list(c).alias(f"{c}s") for c in ("positive_id", "positive_score")]
    near = store(near.groupBy(F.col("anchor_id").alias("id")).agg(*lists), "positives")

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = meet(anchors.join(near, "id"), rows, (asked, total), in_windows, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


ship_with_tasks(__name__)
