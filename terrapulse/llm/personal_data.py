"""Personal data: fixed formats, and identifiers found by the company they keep.

E-mail addresses, IP addresses, card numbers and phone numbers have formats of their
own. Other identifiers (customer numbers, account names) don't, but people introduce them
with the same words. So what the formats find serves as seeds: the two words before
them become patterns, every place where a pattern occurs is looked up, and patterns and
the instances that follow them score each other in turns. A pattern is trusted if most of
what follows it is known or likely to be personal; identifiers after trusted patterns are
reported as kind ``other``.

Patterns are a table, and joins apply them, so their number has no bound. They are told
apart by 64-bit hashes of their two words.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.texts import free_name, map_texts, store, window_hashes, word_hashes

KINDS = ("email", "ip", "card", "phone", "other")
# An e-mail address is such a domain and the run of these characters before it.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
# Starting only where a run of digits starts keeps long runs from being tried at every digit.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# May be an identifier if a digit is in it or follows in its word: at least five letters, digits or joining marks.
IDENTIFIER = re.compile(r"(?<![\w@#./+-])[\w@#./+-]{4,}\w")

# A word in which a formatted span or an identifier may start.
MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

# A pattern needs so many different seeds.
LEAST_SEEDS = 3
LEAST_TRUST = 0.6
TURNS = 3
# The sieve for word pairs has at most 2 to this power slots (8 MB). More patterns let more pairs through to the join.
SIEVE_BITS = 26
# So many patterns are looked up by their words; more take the sieve.
LOOKED_UP = 10_000

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address, leftmost first; none reaches into the one before."""
    free = 0
    for domain in DOMAIN.finditer(text):
        start = free + len(text[free : domain.start()].rstrip(ADDRESS_CHARACTERS))
        free = domain.start() + 1
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()


def is_ip_part(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def formatted(text: str) -> list[Span]:
    """Spans of the four fixed formats, by start, then kind."""
    found: list[Span] = []
    if "@" in text:
        found += [(*span, "email") for span in addresses(text)]
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(map(is_ip_part, m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def marked(text: str, base: list[Span]) -> Iterator[tuple[int, Span | None, Span | None]]:
    """Start of each word with a digit or @, the first span of ``base`` that starts in it, and its identifier.

    Identifiers that overlap a span of ``base`` are left out.
    """
    at, covered = 0, 0
    for m in MARKED.finditer(text):
        here = at
        while at < len(base) and base[at][0] < m.end():
            at += 1
        hit = IDENTIFIER.search(m[0])
        hit = hit and DIGIT.search(m[0], hit.start()) and hit
        identifier = (m.start() + hit.start(), m.start() + hit.end(), "other") if hit else None
        if hit and (identifier[0] < covered or any(identifier[0] < e and identifier[1] > s for s, e, _ in base[here:at])):
            identifier = None
        yield m.start(), base[here] if here < at else None, identifier
        covered = max([covered, *(e for _, e, _ in base[here:at])])


def words_before(text: str, at: int) -> tuple[str, str] | None:
    """The two words before ``at``, lower-cased, if there are two."""
    size = 64
    while len(words := text[max(0, at - size) : at].split()) < 3 and size < at:
        size *= 4  # the first word may be cut
    return (words[-2].lower(), words[-1].lower()) if len(words) > 1 else None


def pair_hashes(pairs: list[tuple[str, str]]) -> np.ndarray:
    return window_hashes(word_hashes([w for pair in pairs for w in pair]), 2)[::2].view(np.int64)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch["text"].to_pylist()]


def telling_texts(batch: pa.RecordBatch) -> list[str]:
    """Texts with a digit or @; the others, which can't have personal data, are left empty."""
    telling = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
    return [text if tells else "" for text, tells in zip(batch["text"].to_pylist(), telling)]


def _instances(batch: pa.RecordBatch) -> dict:
    """What follows word pairs: a whole formatted span, else an identifier."""
    seen: Counter = Counter()
    for text in telling_texts(batch):
        for at, span, identifier in marked(text, formatted(text)):
            found = span or identifier
            if found and (before := words_before(text, at)):
                seen[(*before, text[found[0] : found[1]].lower(), span is not None)] += 1
    columns = list(zip(*seen)) if seen else [[]] * 4
    return dict(zip(("first", "second", "instance", "seed"), columns)) | {"pattern": pair_hashes([k[:2] for k in seen]), "n": list(seen.values())}


def _sieve(patterns: DataFrame) -> np.ndarray:
    """A bit for each slot, set where a pattern falls into it; the number of slots is a power of two."""
    slots = 1 << min(SIEVE_BITS, (64 * patterns.count()).bit_length())
    slot = F.col("pattern").bitwiseAND(F.lit(slots - 1))
    bits = patterns.select(F.shiftright(slot, 6).alias("place"), F.expr("shiftleft(1L, cast(pattern & 63 as int))").alias("bit"))
    bits = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    sieve = np.zeros(max(1, slots // 64), np.int64)
    sieve[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return sieve.view(np.uint64)


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern`` and ``total``, how often its two words stand together."""
    some = patterns.select("first", "second").limit(LOOKED_UP + 1).collect()
    count = _known_pairs({(r["first"], r["second"]) for r in some}) if len(some) <= LOOKED_UP else _sieved_pairs(_sieve(patterns))
    counted = map_texts(docs.select("text"), count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("total"))
    return counted.join(patterns, "pattern", "left_semi")


def _known_pairs(known: set[tuple[str, str]]) -> Callable[[pa.RecordBatch], dict]:
    seconds = {second for _, second in known}

    def run(batch: pa.RecordBatch) -> dict:
        """Counts of the known pairs."""
        seen: Counter = Counter()
        for text in _texts(batch):
            words = text.lower().split()
            if not seconds.isdisjoint(words):
                seen.update(filter(known.__contains__, pairwise(words)))
        return {"pattern": pair_hashes(list(seen)), "n": list(seen.values())}

    return run


def _sieved_pairs(sieve: np.ndarray) -> Callable[[pa.RecordBatch], dict]:
    def run(batch: pa.RecordBatch) -> dict:
        """Counts of all pairs that fall into a pattern's slot."""
        passed = [np.zeros(0, np.uint64)]
        for text in _texts(batch):
            pairs = window_hashes(word_hashes(text.lower().split()), 2)
            place = (pairs >> np.uint64(6)) & np.uint64(len(sieve) - 1)
            passed.append(pairs[(sieve[place] >> (pairs & np.uint64(63))) & np.uint64(1) == 1])
        found, n = np.unique(np.concatenate(passed), return_counts=True)
        return {"pattern": found.view(np.int64), "n": n}

    return run


def learn_patterns(docs: DataFrame) -> DataFrame:
    """Trusted patterns of a corpus: ``first`` and ``second``, two lower-cased words, and ``pattern``, their hash."""
    pattern = ["pattern", "first", "second"]
    schema = "pattern long, first string, second string, instance string, seed boolean, n long"
    found = map_texts(docs.select("text"), _instances, schema).groupBy(*pattern, "instance", "seed").agg(F.sum("n").alias("n"))
    found = store(found, "introduced-instances")
    frequent = found.where("seed").groupBy(*pattern).count().where(F.col("count") >= LEAST_SEEDS)
    frequent = store(frequent.select(*pattern), "frequent-patterns")
    if frequent.isEmpty():
        return frequent

    known = found.where("seed").select("instance").distinct().withColumn("known", F.lit(1.0))
    edges = found.drop("seed").join(_occurrences(docs, frequent), "pattern").join(known, "instance", "left")
    edges = store(edges.withColumn("score", F.coalesce("known", F.lit(0.0))), "pattern-instances")
    patterns = None
    for _ in range(TURNS):
        trust = F.sum(F.col("n") * F.col("score")) / F.max("total")
        patterns = store(edges.groupBy(*pattern).agg(trust.alias("trust")), "pattern-trust")
        likely = edges.where("known is null").select("pattern", "instance").join(patterns, "pattern")
        likely = likely.groupBy("instance").agg((1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))).alias("likely"))
        edges = store(edges.drop("score").join(likely, "instance", "left").withColumn("score", F.coalesce("known", "likely", F.lit(0.0))).drop("likely"), "pattern-instances")
    return patterns.where(F.col("trust") >= LEAST_TRUST).select(*pattern)


def with_introduced(docs: DataFrame, patterns: DataFrame, column: str = "introduced_places") -> DataFrame:
    """Adds ``column``: start and end of each identifier right after a pattern; NULL without any."""
    def places(batch: pa.RecordBatch) -> dict:
        rows, pairs = [], []
        for key, text in zip(batch["text_key"].to_pylist(), telling_texts(batch)):
            for at, _, identifier in marked(text, formatted(text)):
                if identifier and (before := words_before(text, at)):
                    rows.append((key, *identifier[:2]))
                    pairs.append(before)
        return dict(zip(("text_key", "start", "end"), zip(*rows) if rows else [[]] * 3)) | {"pattern": pair_hashes(pairs)}

    key = F.sha2("text", 256)
    found = map_texts(docs.select("text", key.alias("text_key")), places, "text_key string, start int, end int, pattern long")
    found = found.join(patterns.select("pattern"), "pattern", "left_semi").groupBy("text_key")
    # Equal texts have the same places.
    found = store(found.agg(F.collect_set(F.array("start", "end")).alias(column)), "introduced-places")
    found_key = free_name(docs, "introduced_key")
    return docs.join(found.withColumnRenamed("text_key", found_key), key == F.col(found_key), "left").drop(found_key)


def all_spans(text: str, introduced: Iterable | None) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed formats, and all spans in order, with those at the places ``introduced``."""
    base = formatted(text)
    other = [] if introduced is None else [(int(start), int(end), "other") for start, end in introduced]
    return base, sorted(base + other, key=lambda s: (s[0], KINDS.index(s[2])))


def find(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per document: counts by format, a digest of the format spans, and all spans.

    A span is ``kind:start:end`` in code points, end exclusive; spans are joined by commas.
    NULL and empty texts have none. Repeated rows stay; other columns are left out.
    """
    def written(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def run(batch: pa.RecordBatch) -> dict:
        found = [all_spans(t, places) for t, places in zip(telling_texts(batch), batch["introduced_places"].to_pylist())]
        counts = [Counter(s[2] for s in base) for base, _ in found]
        return {"doc_id": batch["doc_id"]} | {f"n_{k}": [c[k] for c in counts] for k in KINDS[:4]} | {
            "base_sha256": [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found],
            "spans": [written(spans) for _, spans in found],
        }

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_texts(with_introduced(docs.select("doc_id", "text"), patterns), run, schema)


def mask(text: str, spans: list[Span]) -> str:
    """Each span, or run of overlapping spans, replaced by its first kind in angle brackets."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """All columns of ``docs``, with personal data in ``text`` masked; NULL stays NULL."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series, introduced: pd.Series) -> pd.Series:
        return pd.Series([t and mask(t, all_spans(t, places)[1]) for t, places in zip(texts, introduced)], dtype="object")

    places = free_name(docs, "introduced_places")
    return with_introduced(docs, patterns, places).withColumn("text", masked("text", places)).select(*docs.columns)


ship_with_tasks(__name__)
