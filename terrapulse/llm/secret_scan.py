"""Secrets in texts, found by rules through a trigram index.

Most rules can only match where certain letters stand: an AWS key needs ``aki`` and ``kia``
(the index ignores case). Each rule's regular expression is therefore turned into a Boolean
query over trigrams: some clause must hold, and a clause holds where all its trigrams occur.
An inverted index lists the texts of each trigram that a rule asks for; intersecting its
postings leaves few candidates, and only those are searched. A rule that can match without
any fixed trigram searches every text.

Texts are told apart by a digest, so equal texts are searched and stored once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as parts
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.llm.texts import store

# Fixed letters before an open part of a pattern are followed in up to so many spellings.
MOST_SPELLINGS = 64


@dataclass(frozen=True)
class Rule:
    """A match counts if its ``group`` (0: all of it) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", least=16),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Public formats of further credentials.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{1,128}@"),
)
RULES = BASE_RULES + MORE_RULES

Clauses = set[frozenset[str]]


def trigram_query(pattern: str) -> Clauses:
    """Sets of lower-case trigrams; a text with a match has all trigrams of at least one set.

    An empty set among them means that a match needs no fixed trigram; it is then the only one.
    """
    return _needed(_parser.parse(pattern))


def _needed(items) -> Clauses:
    clauses, runs = {frozenset()}, {""}

    def end_runs() -> Clauses:
        return _both(clauses, {frozenset(r[i : i + 3] for i in range(len(r) - 2)) for r in runs})

    for kind, value in items:
        spelled = _spellings(kind, value)
        if spelled and len(runs) * len(spelled) <= MOST_SPELLINGS:
            runs = {a + b for a, b in product(runs, spelled)}
            continue
        clauses, runs = end_runs(), {""}
        if kind is parts.SUBPATTERN:
            clauses = _both(clauses, _needed(value[3]))
        elif kind is parts.BRANCH:
            clauses = _both(clauses, set().union(*map(_needed, value[1])))
        elif kind in (parts.MAX_REPEAT, parts.MIN_REPEAT) and value[0]:
            clauses = _both(clauses, _needed(value[2]))
    return end_runs()


def _both(a: Clauses, b: Clauses) -> Clauses:
    """Both queries hold; clauses that ask for more than another one are left out."""
    joined = {x | y for x, y in product(a, b)}
    return {x for x in joined if not any(y < x for y in joined)}


def _spellings(kind, value) -> set[str] | None:
    """All texts that a part of a pattern can match, lower-cased, if they are few and fixed."""
    if kind is parts.LITERAL:
        return {chr(value).lower()}
    if kind is parts.AT:
        return {""}
    if kind is parts.IN and all(k is parts.LITERAL for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind is parts.BRANCH:
        found = [_sequence(items) for items in value[1]]
        return None if None in found else set().union(*found)
    if kind is parts.SUBPATTERN:
        return _sequence(value[3])
    if kind is parts.MAX_REPEAT and value[:2] == (0, 1):
        found = _sequence(value[2])
        return found and found | {""}
    return None


def _sequence(items) -> set[str] | None:
    runs = {""}
    for kind, value in items:
        spelled = _spellings(kind, value)
        if not spelled or len(runs) * len(spelled) > MOST_SPELLINGS:
            return None
        runs = {a + b for a, b in product(runs, spelled)}
    return runs


def text_key() -> Column:
    return F.unhex(F.md5("text"))


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: ``trigram`` and ``text_key`` for each of ``trigrams`` that a text has, in any case."""
    wanted = F.array(*map(F.lit, trigrams))
    # The outer step folds a text once for all trigrams.
    found = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))[0]
    return docs.select(text_key().alias("text_key"), F.explode(found).alias("trigram"))


def candidates(index: DataFrame, rules: dict[str, Clauses]) -> DataFrame:
    """``text_key`` and ``kinds``, the rules whose trigram query holds for the text."""
    rows = [(t, kind, i, len(clause)) for kind, clauses in rules.items() for i, clause in enumerate(clauses) for t in clause]
    asked = index.sparkSession.createDataFrame(rows, "trigram string, kind string, clause int, needed int")
    # A few rows for each rule.
    met = index.join(F.broadcast(asked), "trigram").groupBy("text_key", "kind", "clause").agg(F.count_distinct("trigram").alias("met"), F.max("needed").alias("needed"))
    return met.where("met = needed").groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def _matches(rule: Rule) -> Column:
    """For each match the lengths of the text before it, of the match and of the part that counts."""
    lengths = [F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(g)), F.length) for g in (0, rule.group)]
    between = F.transform(F.split("text", rule.pattern, -1), F.length)
    return F.arrays_zip(between.alias("skipped"), lengths[0].alias("length"), lengths[1].alias("counted"))


def find_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``text_key``, ``kind`` (its place in ``rules``), ``start`` and ``end`` of each secret of each distinct text."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if frozenset() not in clauses}
    docs = docs.select("text").where("text <> ''")
    if indexed:
        index = store(build_index(docs, sorted(set().union(*(c for q in indexed.values() for c in q)))), "trigram-index")
        chosen = store(candidates(index, indexed), "trigram-candidates")
        docs = docs.withColumn("text_key", text_key()).join(chosen, "text_key", "left")
    else:
        docs = docs.select("text", text_key().alias("text_key"), F.lit(None).cast("array<string>").alias("kinds"))

    def searched(rule: Rule) -> Column:
        return F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.rlike("text", F.lit(rule.pattern))

    found = F.array(*[F.struct(F.lit(i).alias("kind"), F.when(searched(r), _matches(r)).alias("matches")) for i, r in enumerate(rules)])
    found = docs.select("text_key", F.explode(F.filter(found, lambda f: F.size(f["matches"]) > 1)).alias("found"))
    found = found.select("text_key", "found.kind", F.posexplode("found.matches").alias("place", "match")).where("match.length is not null")
    found = found.select("text_key", "kind", "place", "match.*").distinct()
    so_far = Window.partitionBy("text_key", "kind").orderBy("place")
    found = found.withColumn("end", F.sum(F.col("skipped") + F.col("length")).over(so_far))
    least = F.array(*[F.lit(r.least) for r in rules])
    return found.where(F.col("counted") >= least[F.col("kind")]).select("text_key", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def scan(docs: DataFrame, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Per document: counts by base rule, a digest of their spans, and the spans of all rules.

    A span is ``kind:start:end`` in code points, end exclusive; spans are joined by commas, by
    start, then in the order of the rules. NULL and empty texts have none. Repeated rows stay;
    other columns are left out.
    """
    rules = BASE_RULES + more
    names = F.array(*[F.lit(r.kind) for r in rules])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    counts = {f"n_{r.kind}": F.count_if(F.col("kind") == i) for i, r in enumerate(BASE_RULES)}
    # Gathers one text's secrets.
    spans = F.array_sort(F.collect_list(F.struct("start", "kind", "end")))
    found = find_spans(docs, rules).groupBy("text_key").agg(*[c.alias(n) for n, c in counts.items()], spans.alias("found"))
    base = written(F.filter("found", lambda s: s["kind"] < len(BASE_RULES)))
    found = store(found.select("text_key", *counts, base.alias("base"), written(F.col("found")).alias("spans")), "secrets")
    docs = docs.select("doc_id", text_key().alias("text_key")).join(found, "text_key", "left")
    return docs.select(
        "doc_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counts],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )
