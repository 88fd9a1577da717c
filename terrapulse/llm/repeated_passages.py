"""Removes passages of 50 words or more that an earlier document already has.

A window is 50 consecutive words of one document. Every word that lies in a window which
also occurs in a document with a smaller ``doc_id`` goes. Windows start at every word, so
moving them one by one would multiply the corpus. Instead:

- A window's minimiser is the smallest hash among its runs of 12 words. Equal windows have
  equal minimisers, and neighbouring windows mostly share theirs.
- First only minimisers travel. Those of a single text can't belong to a repeat and drop out.
- For the others, neighbouring windows with a common minimiser travel together as one packed
  string of words to the minimiser's bucket, where sorting finds each window's first document.
- Minimisers of very many texts (a licence, a footer) would make a bucket that grows with the
  corpus. Their windows are aggregated by content instead, which combines before the shuffle.

Documents with equal words are settled at once: all but the first lose every window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.texts import map_texts, raw, store, window_hashes, word_hashes

WINDOW = 50
SEED_WORDS = 12
# Packed strings sorted together in one step of a task.
SORT_ROWS = 20_000
# A bucket that exceeds one step is settled by aggregation.
FULL_BUCKET = SORT_ROWS
NOTHING = hashlib.sha256(b"").hexdigest()


def minimiser_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first and last window for each run of windows that share it."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    seeds = window_hashes(word_hashes(words), SEED_WORDS)
    at = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW - SEED_WORDS + 1).argmin(1)
    at = at + np.arange(len(at))
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return seeds[at[first]].view(np.int64), first, np.append(first[1:], len(at)) - 1


def text_key(words: list[bytes]) -> int:
    return int.from_bytes(hashlib.sha256(b" ".join(words)).digest()[:8], "little", signed=True)


def _runs(batch: pa.RecordBatch) -> dict:
    found = [(i, t, *minimiser_runs(w)) for i, t, w in ((i, text_key(w), w) for i, w in zip(batch["doc_id"].to_pylist(), (t.split() for t in raw(batch["text"]))))]
    times = [len(f[2]) for f in found]
    join = lambda k: np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)])
    repeat = lambda k: [x for f, n in zip(found, times) for x in [f[k]] * n]
    return {"minimiser": join(2), "text_key": repeat(1), "doc_id": repeat(0), "first": join(3), "last": join(4)}


def _removed(keys: np.ndarray, docs: np.ndarray, texts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows (text, first, last) that an earlier document has; ``keys`` are equal for equal windows."""
    order = np.lexsort((docs, keys))
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])) if len(order) else np.zeros(0, np.int64)
    least = np.repeat(docs[order][starts], np.diff(np.append(starts, len(order))))
    gone = order[docs[order] > least]
    gone = gone[np.lexsort((places[gone], texts[gone]))]
    t, p = texts[gone], places[gone]
    new = np.flatnonzero(np.append(True, (t[1:] != t[:-1]) | (p[1:] != p[:-1] + 1))) if len(gone) else np.zeros(0, np.int64)
    return t[new], p[new], p[np.append(new[1:], len(gone)) - 1] if len(gone) else p


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Content hash, document, text and place of every window in packed strings."""
    packed = [p.split(b" ") for p in batch["words"].to_pylist()]
    sizes = np.array([len(p) for p in packed], np.int64)
    hashes = window_hashes(word_hashes([w for p in packed for w in p]), WINDOW)
    counts = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + within], batch["doc_id"].to_numpy()[row], batch["text_key"].to_numpy()[row], batch["first"].to_numpy()[row] + within


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles whole buckets; rows come sorted by minimiser."""
    def settle(rows: pa.Table) -> pa.RecordBatch:
        found = _removed(*_windows(rows.combine_chunks().to_batches()[0]))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["text_key", "first", "last"])

    held: list[pa.RecordBatch] = []
    for batch in (b.slice(at, SORT_ROWS) for b in batches for at in range(0, b.num_rows, SORT_ROWS)):
        held.append(batch)
        if sum(b.num_rows for b in held) >= SORT_ROWS:
            rows = pa.Table.from_batches(held)
            minimisers = rows["minimiser"].to_numpy()
            whole = int(np.searchsorted(minimisers, minimisers[-1]))  # the last bucket may go on
            if whole:
                yield settle(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield settle(pa.Table.from_batches(held))


def _aggregate(packed: DataFrame) -> DataFrame:
    """The same runs for full buckets, with each window's first document found by aggregation."""
    def run(batch: pa.RecordBatch) -> dict:
        found = _windows(batch)
        return dict(zip(("window", "doc_id", "text_key", "place"), (found[0].view(np.int64), *found[1:])))

    windows = map_texts(packed, run, "window long, doc_id long, text_key long, place long")
    least = store(windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").drop("most"), "first-documents")
    gone = windows.join(least, "window").where("doc_id > least")
    return gone.select("text_key", F.col("place").alias("first"), F.col("place").alias("last"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, of the kept words joined by one space.

    Windows are judged on the input, not on what is left. NULL texts have no words and lose
    none, nor do texts under 50 words. Rows with equal ``doc_id`` take nothing from each
    other; a NULL ``doc_id`` is never earlier or later than another. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")

    def summary(batch: pa.RecordBatch) -> dict:
        split = [t.split() for t in raw(batch["text"])]
        return {"doc_id": batch["doc_id"], "text_key": list(map(text_key, split)), "n_words": list(map(len, split)), "sha256": [hashlib.sha256(b" ".join(w)).hexdigest() for w in split]}

    whole = store(map_texts(docs, summary, "doc_id long, text_key long, n_words long, sha256 string"), "whole-texts")
    runs = map_texts(docs.where("doc_id is not null"), _runs, "minimiser long, text_key long, doc_id long, first int, last int")
    runs = store(runs, "minimisers")
    common = runs.groupBy("minimiser").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"), F.count("*").alias("n")).where("low <> high")
    common = store(common.select("minimiser", (F.col("n") > FULL_BUCKET).alias("full")), "common-minimisers")
    # Of equal texts only the first takes part.
    runs = runs.join(common, "minimiser").groupBy("text_key", "minimiser", "first", "last", "full").agg(F.min("doc_id").alias("doc_id"))
    wanted = store(runs.groupBy("text_key", "doc_id").agg(F.collect_list(F.struct("minimiser", "first", "last", "full")).alias("runs")), "common-runs")

    def pack(batch: pa.RecordBatch) -> dict:
        out: dict = {n: [] for n in ("minimiser", "text_key", "doc_id", "first", "full", "words")}
        for doc_id, key, text, found in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), raw(batch["text"]), batch["runs"].to_pylist()):
            words = text.split()
            for r in found:
                for name, x in zip(out, (r["minimiser"], key, doc_id, r["first"], r["full"], b" ".join(words[r["first"] : r["last"] + WINDOW]))):
                    out[name].append(x)
        return out

    texts = docs.join(wanted, "doc_id")

    def own(batch: pa.RecordBatch) -> dict:
        """Leaves out rows that share an id, but not the text, with one that takes part."""
        keep = pa.array([text_key(t.split()) == k for t, k in zip(raw(batch["text"]), batch["text_key"].to_pylist())])
        return {n: batch[n].filter(keep) for n in ("text_key", "doc_id", "text", "runs")}

    runs_type = "array<struct<minimiser: long, first: int, last: int, full: boolean>>"
    texts = store(map_texts(texts, own, f"text_key long, doc_id long, text string, runs {runs_type}").dropDuplicates(["text_key"]), "texts-with-common-runs")
    packed = map_texts(texts, pack, "minimiser long, text_key long, doc_id long, first long, full boolean, words binary")
    sorted_buckets = packed.where("not full").repartition("minimiser").sortWithinPartitions("minimiser")
    gone = sorted_buckets.mapInArrow(_sort_buckets, "text_key long, first long, last long").union(_aggregate(packed.where("full")))
    gone = gone.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("gone"))

    def cut(batch: pa.RecordBatch) -> dict:
        removed, kept = [], []
        for text, gone in zip(raw(batch["text"]), batch["gone"].to_pylist()):
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            for r in gone:
                edges[r["first"]] += 1
                edges[r["last"] + WINDOW] -= 1
            keep = np.cumsum(edges[:-1]) == 0
            removed.append(int((~keep).sum()))
            kept.append(hashlib.sha256(b" ".join([w for w, k in zip(words, keep.tolist()) if k])).hexdigest())
        return {"text_key": batch["text_key"], "n_removed": removed, "kept_sha256": kept}

    cuts = store(map_texts(texts.select("text_key", "text").join(gone, "text_key"), cut, "text_key long, n_removed long, kept_sha256 string"), "cut-texts")
    copies = whole.groupBy("sha256").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("latest")).where("original < latest").drop("latest")
    result = whole.join(store(copies, "copied-texts"), "sha256", "left").join(cuts, "text_key", "left")
    is_copy = (F.col("doc_id") > F.col("original")) & (F.col("n_words") >= WINDOW)
    return result.select(
        "doc_id", "n_words",
        F.when(is_copy, F.col("n_words")).when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(is_copy, NOTHING).when(F.col("doc_id").isNull(), F.col("sha256")).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )


ship_with_tasks(__name__)
