"""Rare spellings grouped under the common word that they differ from by one letter.

Comparing all words with each other grows with the square of the vocabulary. Instead every
possible edit of a word is generated, as a hash only, and looked up in Bloom filters of the
vocabulary, one for each word length. What passes is joined with the vocabulary itself, which
removes the filters' false positives. So only likely neighbours are ever shuffled.

A word's hash is a polynomial over its letters. Leaving out or replacing a letter changes it
by one term, so an edit costs the same in a short word and in one of a million letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.texts import map_texts, mix, raw, store

# Runs of Latin letters (up to U+00FF) in UTF-8, after ASCII capitals became small letters.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)

BASE = 0x9E3779B97F4A7C15
UNBASE = np.uint64(pow(BASE, -1, 1 << 64))

# Longer words share the last filter.
LONGEST = 63
# A filter has one block of 64 bits for so many words. All filters together have at most 2 to the
# power 24 blocks (128 MB); larger vocabularies let more false positives through to the join.
WORDS_IN_BLOCK = 4
MOST_BLOCKS = 1 << 24
# Letters whose replacements are looked up together, and words that one task looks up.
STEP = 1 << 14
TASK_WORDS = 50_000


def count_words(docs: DataFrame, least_length: int = 7, least_n: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for words long and frequent enough.

    Words are runs of the letters a to z and U+00C0 to U+00FF; only A to Z are lower-cased.
    NULL and empty texts have none.
    """
    def run(batch: pa.RecordBatch) -> dict:
        found: Counter = Counter()
        for text in raw(batch["text"]):
            found.update(WORD.findall(text.lower()))
        words = {w.decode(): n for w, n in found.items() if len(w) >= least_length}
        return {"word": list(words), "n": list(words.values())}

    counted = map_texts(docs.select("text"), run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.length("word") >= least_length) & (F.col("n") >= least_n))


class Letters:
    """The letters of several words in a row, with each one's term of its word's hash."""

    def __init__(self, words: list[str]):
        self.code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(sizes) - sizes
        self.size, self.word = sizes, np.repeat(np.arange(len(words)), sizes)
        powers = np.cumprod(np.append(np.uint64(1), np.full(max(sizes, default=1), BASE, np.uint64)))
        self.power = powers[np.arange(len(self.code)) - first[self.word]]
        self.term = self.code * self.power
        sums = np.append(np.uint64(0), np.cumsum(self.term))
        self.before = sums[:-1] - sums[first][self.word]
        self.hashes = sums[first + sizes] - sums[first]

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word, length and hash of each text with one letter less, or with one replaced by a later one.

        Every pair of neighbours is met once, from its longer word or its smaller letter.
        """
        whole = self.hashes[self.word]
        # Of equal letters in a row only the first: leaving out any of them gives the same text.
        first = np.flatnonzero(np.diff(self.code, prepend=0).astype(bool) | np.diff(self.word, prepend=-1).astype(bool))
        word, before = self.word[first], self.before[first]
        yield word, self.size[word] - 1, before + (whole[first] - before - self.term[first]) * UNBASE
        for at in range(0, len(self.code), STEP):
            part = slice(at, at + STEP)
            letter, other = np.nonzero(LETTERS > self.code[part, None])
            letter += at
            word = self.word[letter]
            yield word, self.size[word], whole[letter] + (LETTERS[other] - self.code[letter]) * self.power[letter]


class Filters:
    """Where the blocks of each word length begin, and the blocks."""

    def __init__(self, words: dict[int, int]):
        scale = min(1.0, MOST_BLOCKS / (sum(words.values()) / WORDS_IN_BLOCK + LONGEST + 1))
        self.blocks = np.array([1 + int(words.get(i, 0) / WORDS_IN_BLOCK * scale) for i in range(LONGEST + 1)], np.uint64)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(int(self.blocks.sum()), np.uint64)

    def places(self, size: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, and its four bits there."""
        shard, mixed = np.minimum(size, LONGEST), mix(hashes)
        bits = np.zeros(len(mixed), np.uint64)
        for i in range(4):
            bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
        return self.first[shard] + (mixed >> np.uint64(24)) % self.blocks[shard], bits

    def may_hold(self, size: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        block, bits = self.places(size, hashes)
        return self.bits[block] & bits == bits


def build_filters(words: DataFrame) -> Filters:
    """Filters of ``word``, from bits that the executors put together."""
    sizes = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("size")).count()
    filters = Filters(dict(map(tuple, sizes.collect())))  # at most one row for each length
    empty = Filters({})
    empty.blocks, empty.first = filters.blocks, filters.first

    def run(batch: pa.RecordBatch) -> dict:
        letters = Letters(batch["word"].to_pylist())
        block, bits = empty.places(letters.size, letters.hashes)
        return {"block": block.astype(np.int64), "bits": bits.view(np.int64)}

    held = map_texts(words.select("word"), run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.bits[held["block"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return filters


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for words of ``words`` that differ by one inserted, deleted or replaced letter."""
    def hashed(batch: pa.RecordBatch) -> dict:
        return {"word": batch["word"], "n": batch["n"], "hash": Letters(batch["word"].to_pylist()).hashes.view(np.int64)}

    words = store(map_texts(words, hashed, "word string, n long, hash long"), "hashed-words")
    filters = build_filters(words)
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def likely(batch: pa.RecordBatch) -> dict:
        letters, found = Letters(batch["word"].to_pylist()), []
        for word, size, hashes in letters.edits():
            passed = shared.value.may_hold(size, hashes)
            found.append((letters.hashes[word[passed]], hashes[passed]))
        return {name: np.concatenate(part).view(np.int64) for name, part in zip(("hash", "near_hash"), zip(*found))}

    dealt = words.select("word").repartition(int(filters.blocks.sum()) * WORDS_IN_BLOCK // TASK_WORDS + 1)
    pairs = map_texts(dealt, likely, "hash long, near_hash long")
    pairs = pairs.join(words.toDF("near", "near_n", "near_hash"), "near_hash").join(words, "hash")
    pairs = store(pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word``, its ``form`` and ``root``, its count ``n``, the number ``n_near`` of its neighbours, and ``form_n``.

    ``words`` has distinct words and their counts. A word's form is its most frequent neighbour
    (of several the first in code-point order) if that is at least ``times`` as frequent, else
    NULL. Its root is the last word that forms lead to, or the word itself.
    """
    words = store(words.select("word", "n").where("word <> ''"), "words")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = words.join(near, "word", "left").withColumn("follows", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    found = store(found.select("word", F.when(F.col("follows"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("follows"), F.col("form_n")).alias("form_n")), "word-forms")
    # Each turn doubles the way that a word has come. Counts grow along it, so it ends.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.join(roots.toDF("root", "next"), "root", "left")
        if onward.where("next is not null").isEmpty():
            break
        roots = store(onward.select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_with_tasks(__name__)
