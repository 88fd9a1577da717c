"""Near-duplicate documents: an exact join on the Jaccard distance of word shingles.

A document is the set of its distinct five-word shingles, in lower case. Two documents
link when their distance is at most 0.2 (a similarity of 0.8), and links make groups.

Jaccard distance is a metric, so documents can be compared through pivots: what lies near a
pivot forms its region, and by the triangle inequality two documents whose distances to
the pivot differ by more than 0.2 don't link. Most documents are at distance 1 from each
other, though, where pivots tell nothing apart. Regions therefore start from shingles that
linked documents must have in common:

1. All shingles stand in one order, from rare to common. Linked documents share some
   of the first quarter of theirs; documents that share too few of it with any other can't
   link and drop out.
2. For each shared shingle the document that shares most of its first part is the pivot, and
   its region are the others.
   Most near-duplicates are linked to a pivot. Two documents meet only at shingles early enough
   in both to be the first that they share. Parities of shingle counts bound a distance from
   below, so only pairs that may link are compared in full.
3. Regions that still hold documents of different groups are joined recursively: documents
   outside the region's largest group become new pivots and meet those inside their distance window.

Documents with equal sets count as one throughout. Sets and shingles are told apart by
64-bit hashes.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.components import components
from terrapulse.llm.texts import likely_in, map_texts, raw, store, window_hashes, word_hashes

WORDS = 5
# Shared part of the joined sets, in hundredths.
SIMILARITY = 80
# Part of each document's shingles that is looked at first; it must exceed 1 - SIMILARITY.
PREFIX = 0.25
# The order of shingles, from rare to common, comes from counts in about so many documents. It changes the work, not the result.
SAMPLE = 10_000
# Shingles in over one in so many documents are dealt to several tasks.
FREQUENT = 100
# New pivots that a region gets in the first turn; each further turn takes 16 times as many, as groups have grown together.
PIVOTS = 32
# 64-bit numbers with parities that documents carry into a region, so that most pairs too far apart are never made.
CARRIED = 8


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, a text without words has none."""
    hashes = word_hashes(text.lower().split())
    return np.unique(window_hashes(hashes, min(WORDS, len(hashes)))) if len(hashes) else hashes


def set_key(found: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def _common(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample have, and in how many; all others count as rarer.

    There are at most a third as many as the sample has shingles.
    """
    rows = docs.count()
    some = docs.sample(min(1.0, SAMPLE / max(rows, 1)), seed=1)
    found = map_texts(some, lambda b: {"shingle": np.concatenate([np.zeros(0, np.uint64), *map(shingles, raw(b["text"]))]).view(np.int64)}, "shingle long")
    often = found.groupBy("shingle").agg(F.count("*").cast("int").alias("n")).where("n > 2").toArrow()
    shingle, n = often["shingle"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(shingle)
    return shingle[order], n[order]


def _prefixes(docs: DataFrame) -> DataFrame:
    """``shingle``, ``set`` and ``place`` for the first part of each document's shingles; ``salt`` spreads frequent ones."""
    common = _common(docs)
    shared = docs.sparkSession.sparkContext.broadcast(common)
    often = SAMPLE // FREQUENT

    def run(batch: pa.RecordBatch) -> dict:
        common, counts = shared.value
        first, sets, places, salts = [], [], [], []
        for i, found in enumerate(map(shingles, raw(batch["text"]))):
            count = np.zeros(len(found), np.int32)
            if len(common):
                at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                count = np.where(common[at] == found, counts[at], 0)
            order = np.lexsort((found, count))[: int(np.ceil(PREFIX * len(found))) + 1]
            first.append(found[order])
            sets.append(np.full(len(order), set_key(found) or 0, np.int64))
            places.append(np.arange(len(order)))
            salts.append(np.where(count[order] > often, 1 + i % 255, 0))
        return {n: np.concatenate(x) if x else [] for n, x in (("shingle", [f.view(np.int64) for f in first]), ("set", sets), ("place", places), ("salt", salts))}

    return map_texts(docs.select("text"), run, "shingle long, set long, place int, salt int")


def _may_start(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether a shingle at these places, counted from 0, can be the first that two linked sets share."""
    overlap = SIMILARITY * (size + other_size) / F.lit(100.0 + SIMILARITY) - 1e-9
    return F.least(size - place, other_size - other_place) >= overlap


def parities(found: np.ndarray, slots: int | None = None) -> bytes:
    """For each slot, at least twice as many as there are shingles unless given, whether an odd number of them falls into it."""
    slots = slots or 1 << max(6, int(2 * len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """Two sets differ in at least so many shingles: each slot whose parities differ holds one."""
    size = min(len(x), len(y))
    folded = []
    for bits in (x, y):
        number = int.from_bytes(bits, "little")
        for half in (len(bits) >> i for i in range(1, (len(bits) // size).bit_length())):
            number = (number >> 8 * half) ^ (number & ((1 << 8 * half) - 1))
        folded.append(number)
    return (folded[0] ^ folded[1]).bit_count()


def _may_link(size: Column, carried: Column, other_size: Column, other_carried: Column) -> Column:
    """Whether carried parities allow a link; those of long documents always do."""
    differ = sum((F.bit_count(carried[i].bitwiseXOR(other_carried[i])) for i in range(CARRIED)), F.lit(0))
    return differ <= (100 - SIMILARITY) * (size + other_size) / F.lit(100.0 + SIMILARITY) + 1e-6


def _distances(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """``a``, ``b``, shingles in both and in either, for those ``pairs`` whose parities allow a link."""
    both = pairs.join(sketches.toDF("a", "size_a", "odd_a"), "a").join(sketches.toDF("b", "size_b", "odd_b"), "b")

    def near(batch: pa.RecordBatch) -> dict:
        most = (100 - SIMILARITY) * (batch["size_a"].to_numpy() + batch["size_b"].to_numpy()) / (100 + SIMILARITY)
        keep = [least_difference(x, y) <= m + 1e-6 for x, y, m in zip(batch["odd_a"].to_pylist(), batch["odd_b"].to_pylist(), most)]
        return {n: batch[n].filter(pa.array(keep, pa.bool_())) for n in ("a", "b")}

    likely = store(map_texts(both, near, "a long, b long"), "likely-pairs")
    with_texts = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def run(batch: pa.RecordBatch) -> dict:
        common, united = [], []
        for x, y in zip(raw(batch["text_a"]), raw(batch["text_b"])):
            x, y = shingles(x), shingles(y)
            common.append(len(np.intersect1d(x, y, assume_unique=True)))
            united.append(len(x) + len(y) - common[-1])
        return {"a": batch["a"], "b": batch["b"], "common": common, "united": united}

    return store(map_texts(with_texts, run, "a long, b long, common long, united long"), "distances")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of its group.

    Texts without words (NULL, empty, blank) and rows with a NULL ``doc_id`` link with nothing. Repeated rows and rows with
    equal texts are in one group. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")

    def keys(batch: pa.RecordBatch) -> dict:
        found = [shingles(t) for t in raw(batch["text"])]
        return {"doc_id": batch["doc_id"], "n_shingles": [len(f) for f in found], "set": [set_key(f) if i is not None else None for f, i in zip(found, batch["doc_id"].to_pylist())]}

    members = store(map_texts(docs, keys, "doc_id long, n_shingles long, set long"), "shingle-sets")
    docs = docs.where("doc_id is not null")
    sets = members.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))

    # 1. Shingles that two sets or more have in their first parts, and documents with enough of them.
    block = Window.partitionBy("shingle", "salt")
    first = _prefixes(docs).withColumns({"low": F.min("set").over(block), "high": F.max("set").over(block)})
    shared = store(first.where("low <> high or salt > 0").select("shingle", "set", "place").distinct(), "shared-shingles")
    enough = shared.groupBy("set").agg(F.count("*").alias("n")).join(sets, "set").where(F.col("n") >= (PREFIX - 1 + SIMILARITY / 100) * F.col("size") - 1e-9)
    # Documents with the largest shared part are nearest to the others and make the best pivots.
    near = store(enough.select("set", "size", "doc_id", F.round(-100 * F.col("n") / (PREFIX * F.col("size") + 1)).cast("int").alias("rim")), "near-sets")
    parts = shared.join(near.drop("doc_id"), "set")
    parts = store(parts.where(_may_start(F.col("size"), F.col("place"), SIMILARITY / 100 * F.col("size"), F.lit(0))), "regions")

    def own(batch: pa.RecordBatch) -> dict:
        """Leaves out rows that share an id, but not the shingles, with one that takes part."""
        keep = pa.array([set_key(shingles(t)) == k for t, k in zip(raw(batch["text"]), batch["set"].to_pylist())], pa.bool_())
        return {n: batch[n].filter(keep) for n in ("set", "text")}

    texts = map_texts(likely_in(docs, near, "doc_id").join(near.select("set", "doc_id"), "doc_id"), own, "set long, text string")
    texts = store(texts.dropDuplicates(["set"]), "near-texts")

    def sketch(batch: pa.RecordBatch) -> dict:
        found = [shingles(t) for t in raw(batch["text"])]
        carried = [np.frombuffer(parities(f, 64 * CARRIED), "<i8") for f in found]
        return {"set": batch["set"], "size": list(map(len, found)), "odd": list(map(parities, found)), "carried": carried}

    sketches = store(map_texts(texts, sketch, "set long, size long, odd binary, carried array<long>"), "parities")
    carried, sketches = sketches.select("set", "carried"), sketches.drop("carried")

    # 2. Each shared shingle's most central set is its pivot.
    pivots = store(parts.groupBy("shingle").agg(F.min(F.struct("rim", "set", "place", "size")).alias("first")), "pivots")
    region = parts.join(pivots, "shingle").withColumn("pivot", F.col("first.set")).where("set <> pivot")
    pairs = region.where(_may_start(F.col("size"), F.col("place"), F.col("first.size"), F.col("first.place"))).select(F.col("set").alias("a"), F.col("pivot").alias("b")).distinct()
    to_pivot = _distances(pairs, sketches, texts)
    linked = F.expr(f"100 * common >= {SIMILARITY} * united")
    links = to_pivot.where(linked).select("a", "b")
    distance = (1 - F.col("common") / F.col("united")).alias("distance")
    region = region.join(to_pivot.select(F.col("a").alias("set"), F.col("b").alias("pivot"), distance), ["set", "pivot"], "left")
    region = store(region.select("shingle", "set", "place", "size", "rim", "distance"), "regions")

    # 3. Regions whose sets aren't all in one group yet.
    for turns in count():
        groups = components(links)
        labelled = region.join(groups.toDF("set", "root"), "set", "left").withColumn("group", F.coalesce("root", "set")).drop("root")
        sizes = labelled.groupBy("shingle", "group").agg(F.count("*").alias("n"))
        mixed = sizes.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
        mixed = store(mixed.select("shingle", F.col("largest.group").alias("main")), "mixed-regions")
        labelled = store(labelled.join(mixed, "shingle").join(carried, "set"), "mixed-regions")
        if labelled.isEmpty():
            break
        turn = Window.partitionBy("shingle").orderBy("rim", "set")
        chosen = store(labelled.where("group <> main").withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= PIVOTS * 16**turns), "pivots")
        other = chosen.select("shingle", F.col("set").alias("pivot"), F.col("group").alias("its_group"), F.col("distance").alias("its_distance"), F.col("place").alias("its_place"), F.col("size").alias("its_size"), F.col("carried").alias("its_carried"))
        window = F.coalesce(F.abs(F.col("distance") - F.col("its_distance")) <= 1 - SIMILARITY / 100 + 1e-9, F.lit(True))
        window &= _may_start(F.col("size"), F.col("place"), F.col("its_size"), F.col("its_place")) & _may_link(F.col("size"), F.col("carried"), F.col("its_size"), F.col("its_carried"))
        pairs = labelled.join(other, "shingle").where((F.col("group") != F.col("its_group")) & window)
        pairs = pairs.select(F.greatest("set", "pivot").alias("a"), F.least("set", "pivot").alias("b")).distinct()
        links = groups.toDF("a", "b").union(_distances(pairs, sketches, texts).where(linked).select("a", "b"))
        region = store(labelled.join(chosen.select("shingle", "set"), ["shingle", "set"], "left_anti").select("shingle", "set", "place", "size", "rim", "distance"), "regions")

    grouped = members.join(groups.toDF("set", "root"), "set", "left").withColumn("group", F.coalesce("root", "set"))
    grouped = store(grouped, "grouped-sets")
    smallest = store(grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1"), "smallest-ids")
    return grouped.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


ship_with_tasks(__name__)
