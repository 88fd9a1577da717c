"""Secrets found through the trigram index, against a plain search of every text."""

from __future__ import annotations

import hashlib
import re

from terrapulse.llm import secret_scan

# All credentials here are made up for the test.
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", " ", "plain words about a secretary and her tokens",
    "Password = hunter2hunter2, then token: abc", "token: secret: abcdefghij", "api_key='0123456789' API-KEY=0123456789 APIKEY:0123456789",
    "token==abcdefgh", "passwd  :  \"a/b+c=d.e\"", f"x{KEY} and AKIASHORT {KEY}", "é🙂 secret=ünicode secret=abcdefgh🙂 İ toKen=12345678",
    "0123456789abcdef" * 2, "g" + "0123456789abcdef" * 3 + "g" + "ab" * 15, f"password={'ab' * 20}", f"password={KEY}\ntoken={KEY}",
    "secret=abcdefgh " * 3000, "a" * 200_000 + " token = 12345678", "token" + " " * 100_000 + "= 12345678",
    "https://me:pw@example.org ghp_" + "zQ" * 20,
]


def plain(text: str | None) -> tuple:
    found = []
    for m in re.finditer(secret_scan.BASE_RULES[0].pattern, text or "", re.ASCII):
        found += [(m.start(), 0, m.end(), "assign")] * (len(m[2]) >= 8)
    for number, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        found += [(m.start(), number, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
    digest = hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found)).encode()).hexdigest()
    return *(sum(f[1] == n for f in found) for n in range(3)), digest


def test_secrets_equal_a_plain_search(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x", 1), (4, "another text", "x", 1), (None, TEXTS[6], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, kind int")
    got = secret_scan.scan(docs).collect()
    key = lambda r: (r[0] is None, r[0], r[1:])
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(((i, *plain(t)) for i, t, *_ in rows), key=key)
    spans = {r.doc_id: r.spans for r in got}
    assert spans[len(TEXTS) - 1] == "url_login:5:14,github:26:70" and spans[0] == spans[3] == ""
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_only_texts_with_all_trigrams_of_a_clause_are_candidates(spark):
    docs = spark.createDataFrame([(t,) for t in ("TOKEN", "tok ken", "an oken tok", "token", "token")], "text string")
    clauses = secret_scan.trigram_query("tok(en|yo)s?")
    assert clauses == {frozenset({"tok", "oke", "ken"}), frozenset({"tok", "oky", "kyo"})}
    index = secret_scan.build_index(docs, sorted(set().union(*clauses)))
    found = secret_scan.candidates(index, {"place": clauses})
    want = docs.where("text ilike '%token%' or text = 'an oken tok'").select(secret_scan.text_key().alias("text_key")).distinct()
    assert {bytes(r.text_key) for r in found.collect()} == {bytes(r.text_key) for r in want.collect()}


def test_queries_of_patterns_without_fixed_letters():
    assert secret_scan.trigram_query("[a-z]+") == secret_scan.trigram_query("abc|de") == secret_scan.trigram_query("(abc)?") == {frozenset()}
    assert secret_scan.trigram_query("(?:abc[0-9]+)+x") == {frozenset({"abc"})}
