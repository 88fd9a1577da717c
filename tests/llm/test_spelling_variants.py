"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from terrapulse.llm import spelling_variants
from terrapulse.llm.spelling_variants import LETTERS, Filters, Letters


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def plain(words: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {w: min(x, key=lambda y: (-words[y], y)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if words[f] >= times * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    r = random.Random(8)
    # Few letters make many neighbours; the long words share one filter; counts lead over several forms.
    words = {"".join(r.choices("abé", k=r.randint(4, 7))): r.choice([2, 3, 30, 30, 400, 9000]) for _ in range(400)}
    words |= {"z" * 80: 5000, "z" * 81: 50, "z" * 79 + "a": 2, "ÿ" + "z" * 79: 2, "q" * 3_000: 3, "q" * 2_999: 40, "alone": 7}
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 3, "x"), ("", 9, "x")], "word string, n long, near string")
    want = plain(words)
    assert {w[2] for w in want} - {w[1] for w in want} and any(w[1] and w[1] != w[2] for w in want)
    for most in (spelling_variants.MOST_BLOCKS, 1):  # with one block for each length nearly everything passes
        monkeypatch.setattr(spelling_variants, "MOST_BLOCKS", most)
        assert Counter(map(tuple, spelling_variants.variants(table).collect())) == Counter(want)
    assert spelling_variants.variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    long = "Straße " * 20_000
    data = [(1, "Tokyo Éclairs éclairs\nÉCLAIRS", 0), (2, None, 0), (2, "", 0), (3, long + "éclairs", 0), (3, "éclairs tokyo", 0), (4, "a" * 100_000 + "1" + "a" * 100_000, 0)]
    counts = spelling_variants.count_words(spark.createDataFrame(data, "doc_id long, text string, n int"), least_length=6)
    assert {tuple(r) for r in counts.collect()} == {("éclairs", 3), ("Éclairs", 2), ("straße", 20_000), ("a" * 100_000, 2)}


def test_hashes_of_edits():
    words = ["abc", "zz", "é"]
    letters = Letters(words)
    found = {(int(w), int(s), int(h)) for w, s, h in ((w, s, h) for part in letters.edits() for w, s, h in zip(*part))}
    texts = [(i, w[:p] + w[p + 1 :]) for i, w in enumerate(words) for p in range(len(w))]
    texts += [(i, w[:p] + chr(c) + w[p + 1 :]) for i, w in enumerate(words) for p in range(len(w)) for c in LETTERS if c > ord(w[p])]
    assert found == {(i, len(t), int(Letters([t]).hashes[0])) for i, t in texts}


def test_filters_hold_all_their_words():
    words = [f"w{chr(97 + i % 26)}{'x' * (i % 90)}{'abcdefghij'[i % 10]}" for i in range(5000)]
    letters = Letters(words)
    filters = Filters(Counter(min(len(w), spelling_variants.LONGEST) for w in words))
    np.bitwise_or.at(filters.bits, *filters.places(letters.size, letters.hashes))
    assert filters.may_hold(letters.size, letters.hashes).all()
