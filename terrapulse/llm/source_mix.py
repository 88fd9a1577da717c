"""Mixes sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are taken as whole copies as
often as the target holds the source completely; what is left of the target is filled by
a sample of fixed size in words. For the sample, a document's random odds are divided by
its inclusion odds and the smallest quotients win (Pareto order sampling), so preferred
documents are likelier to win and the sample still ends at its target.

The winning quotient of a source is found from sums over a grid, refined once; no source
is ever sorted as a whole. It is a bound in a small table with one row for each source,
so taking the documents needs no further shuffle, and the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.llm.texts import store

WORD = r"[^\x20\x09-\x0D]+"
GRID = 256
SEED = 20


def _size() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def _draw() -> Column:
    """Random between 0 and 1, the same for equal ids and texts."""
    return (F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text"), F.lit(1 << 50)) + 0.5) / float(1 << 50)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mix_size`` (words) and ``mix_draw`` (a random number).

    Reading texts is most of the work. Stored without them, the result serves both ``mix_plan`` and ``take``.
    """
    return docs.withColumns({"mix_size": _size(), "mix_draw": _draw()})


def _place(size: Column, draw: Column, odds: Column) -> Column:
    """Random odds over inclusion odds, squeezed into 0 to 1; longer documents are moderately preferred."""
    quotient = draw / (1 - draw) / (odds * F.log2(size + 2.0))
    return quotient / (1 + quotient)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """One row for each source: its size, target, whole copies and the inclusion odds of one more.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, NULL last, take
    the ``weights`` in turn. Targets sum to ``share`` times all sizes and none exceeds ``most``
    times its source: what is cut off goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(in_order) - 1)
    ranked = ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")))
    # Sources that fill up first come first; each sees what those before it have left over.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    full = F.lit(most) * F.col("source_size")
    left = F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(full).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", level).withColumn("is_full", F.col("level") * F.col("weight") >= full)
    common = F.max(F.when(~F.col("is_full"), F.col("level"))).over(Window.partitionBy())
    ranked = ranked.withColumn("target", F.when(F.col("is_full"), full).otherwise(common * F.col("weight")))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = copies - F.floor(copies)
    return ranked.select("rank", "source", "source_size", "target", F.floor(copies).cast("int").alias("whole"), (part / (1 - part)).alias("odds"))


def _bounds(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """``bound`` for each source: documents placed up to it are in the sample."""
    need = targets.select("rank", F.lit(0.0).alias("low"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"))
    width = 1.0
    for _ in range(2):
        cell = F.least(F.floor((F.col("place") - F.col("low")) / F.lit(width / GRID)), F.lit(GRID - 1))
        inside = (F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + width)
        sums = placed.join(need, "rank").where(inside).groupBy("rank", "low", "need", cell.alias("cell")).agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("rank").orderBy("cell"))
        sums = sums.withColumn("before", so_far - F.col("size"))
        last = sums.where(F.col("before") <= F.col("need")).groupBy("rank").agg(F.max(F.struct("cell", "low", "need", "before")).alias("x"))
        width /= GRID
        need = store(last.select("rank", (F.col("x.low") + F.col("x.cell") * width).alias("low"), (F.col("x.need") - F.col("x.before")).alias("need")), "mix-cells")
    # A cell now holds one in GRID squared of its source's documents; the last document goes where it brings the sum nearer.
    rows = placed.join(need, "rank").where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + width))
    so_far = F.sum("size").over(Window.partitionBy("rank").orderBy("place"))
    rows = rows.withColumn("fits", so_far - F.col("size") / 2 <= F.col("need"))
    found = rows.where("fits").groupBy("rank").agg(F.max("place").alias("place"))
    return need.join(found, "rank", "left").select("rank", F.coalesce("place", F.col("low") - 1e-12).alias("bound"))


def mix_plan(docs: DataFrame, weights: list[float], share: float, most: float, measured: bool = False) -> DataFrame:
    """One row for each source with all that ``take`` needs. ``measured``: ``docs`` come from ``measure``."""
    sized = docs if measured else store(measure(docs.select("doc_id", "source", "text")).drop("doc_id", "text"), "mix-sizes")
    targets = store(source_targets(sized.groupBy("source").agg(F.sum("mix_size").alias("source_size")), weights, share, most), "mix-targets")
    with_odds = sized.select("source", F.col("mix_size").alias("size"), "mix_draw").alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    place = _place(F.col("size"), F.col("mix_draw"), F.col("odds"))
    placed = store(with_odds.where("odds > 0 and size > 0").select("rank", "size", place.alias("place")), "mix-places")
    return store(targets.join(_bounds(placed, targets), "rank", "left"), "mix-plan")


def take(docs: DataFrame, plan: DataFrame, measured: bool = False) -> DataFrame:
    """``docs`` with ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and ``mix_copies`` (times it is taken).

    A document without words is taken once: it adds nothing to any sum. ``measured``: ``docs`` come from ``measure``.
    """
    names = [f"mix_plan_{c}" for c in plan.columns]
    own = [c for c in docs.columns if not measured or c not in ("mix_size", "mix_draw")]
    sized, draw = (docs, F.col("mix_draw")) if measured else (docs.withColumn("mix_size", _size()), _draw())
    joined = sized.join(plan.toDF(*names), F.col("source").eqNullSafe(F.col("mix_plan_source")))
    size, odds = F.col("mix_size"), F.col("mix_plan_odds")
    chosen = (odds > 0) & (_place(size, draw, odds) <= F.col("mix_plan_bound"))
    copies = F.when(size == 0, 1).otherwise(F.col("mix_plan_whole") + F.coalesce(chosen, F.lit(False)).cast("int"))
    return joined.select(*own, "mix_size", F.col("mix_plan_source_size").alias("mix_source_size"), F.col("mix_plan_target").alias("mix_target"), copies.alias("mix_copies"))
