"""Text operators against plain versions of themselves, on small made-up rows with odd cases."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrapulse.llm import divergence, jaccard_join, personal_data, repeated_passages, source_mix, token_store, toxicity, trie_bpe, unigram_counts, vector_tree

WORDS = [f"w{i}" for i in range(4000)]


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: prose, near and exact copies, shared passages, blanks and unusual characters."""
    r = random.Random(3)
    prose = lambda n: " ".join(r.choices(WORDS, k=n))
    out, passage = [], prose(60)
    for i in range(60):
        out.append(prose(r.choice([3, 40, 120, 300])))
    for i in range(0, 24, 3):
        words = out[i].split()
        words[len(words) // 2] = "Changed"
        out += [" ".join(words), out[i], f"{prose(30)} {passage}\n{prose(20)}"]
    out += [None, "", "  \n ", "a b c d", "A b C d", "the the the the the the", "Σίσυφος don't I'LL ½ 中文 <|endoftext|>x 🙂 İ", "x" * 3000]
    return [(i * 3, t) for i, t in enumerate(out)] + [(3, out[1])]


@pytest.fixture(scope="session")
def docs(spark, rows):
    # Extra columns carry names that the operators use themselves.
    langs = ["en", "fr", None, "xx"]
    data = [(i, t, langs[i % 4], f"s{i % 5}" if i % 7 else None, -1, "x") for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, size long, words string").repartition(5)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)


def split(text):
    return (text or "").encode().split()


def test_passages_equal_a_plain_search(docs, nothing, rows, monkeypatch):
    first: dict = {}
    for i, t in rows:
        w = split(t)
        for a in range(len(w) - 49):
            k = tuple(w[a : a + 50])
            first[k] = min(i, first.get(k, i))
    want = collections.Counter()
    for i, t in rows:
        w = split(t)
        gone = {p for a in range(len(w) - 49) if first[tuple(w[a : a + 50])] < i for p in range(a, a + 50)}
        want[i, len(w), len(gone), hashlib.sha256(b" ".join(x for p, x in enumerate(w) if p not in gone)).hexdigest()] += 1
    assert any(k[2] for k in want)
    for full in (repeated_passages.FULL_BUCKET, 1):  # sorted buckets, then aggregated ones
        monkeypatch.setattr(repeated_passages, "FULL_BUCKET", full)
        assert collections.Counter(map(tuple, repeated_passages.remove_repeats(docs).collect())) == want
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_groups_equal_all_pairs(docs, nothing, rows):
    sets = {}
    for i, t in rows:
        w = split((t or "").lower())
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = jaccard_join.near_duplicates(docs).collect()
    assert len(got) == len(rows) and len(set(group.values())) < len(group)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_parities_never_exceed_the_difference():
    r = np.random.default_rng(1)
    for n, m, both in ((10, 12, 5), (300, 310, 290), (5, 900, 3), (0, 4, 0)):
        x = r.integers(0, 1 << 62, n + m, dtype=np.uint64)
        a, b = np.unique(x[:n]), np.unique(np.concatenate([x[:both], x[n : n + m - both]]))
        assert jaccard_join.least_difference(jaccard_join.parities(a), jaccard_join.parities(b)) <= len(np.setxor1d(a, b))
        few = [jaccard_join.parities(x, 64 * jaccard_join.CARRIED) for x in (a, b)]
        assert jaccard_join.least_difference(*few) <= len(np.setxor1d(a, b))


def test_encoding_equals_the_library(docs, nothing, rows, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    want = {i: own.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    got = trie_bpe.encode_and_decode(docs, path, keep=("ids", "decoded")).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == want
    assert all(r.decoded == own.decode(want[r.doc_id], skip_special_tokens=False) for r in got)
    assert trie_bpe.encode_and_decode(nothing, path).count() == 0


def test_token_store_round_trip(spark, docs, nothing, rows, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    token_store.write_store(docs, path, 2, f"{tmp_path}/store")
    start, want = 0, []
    for i, t in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*own.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    stored = token_store.checksums(token_store.read_store(spark, f"{tmp_path}/store"))
    assert sorted(map(tuple, stored.collect())) == want
    some = token_store.checksums(token_store.read_store(spark, f"{tmp_path}/store", [9, 12, 10_000]))
    assert sorted(map(tuple, some.collect())) == [w for w in want if w[0] in (9, 12)]
    token_store.write_store(nothing, path, 2, f"{tmp_path}/empty")
    assert token_store.read_store(spark, f"{tmp_path}/empty").count() == 0


def test_unigram_counts_equal_the_library(docs, rows, tokenizers_dir):
    from tokenizers import models

    pieces = unigram_counts.zipf_pieces(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    own = models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False)
    plain = {i: t for i, t in rows if (t or "").isascii()}
    got = {r.doc_id: r.n_tokens for r in unigram_counts.token_counts(docs, pieces).collect()}
    assert {i: got[i] for i in plain} == {i: sum(len(own.tokenize(unigram_counts.SPACE + w.decode())) for w in split(t)) for i, t in plain.items()}


def test_mix_reaches_targets(docs, nothing):
    taken = source_mix.take(docs, source_mix.mix_plan(docs, [3, 1, 2], 1.5, 2.0)).toPandas()
    taken["words"] = taken.mix_size * taken.mix_copies
    by_source = taken.groupby("source", dropna=False).agg(words=("words", "sum"), target=("mix_target", "max"), own=("mix_source_size", "max"))
    assert abs(by_source.target.sum() - 1.5 * taken.mix_size.sum()) < 1e-6
    assert ((by_source.words - by_source.target).abs() <= 300).all() and (by_source.target <= 2 * by_source.own + 1e-6).all()
    assert taken.mix_copies.max() <= 2 and (taken["size"] == -1).all()
    again = source_mix.take(docs.repartition(2), source_mix.mix_plan(docs.repartition(3), [3, 1, 2], 1.5, 2.0))
    assert again.agg(F.sum(F.col("doc_id") * F.col("mix_copies"))).first()[0] == (taken.doc_id * taken.mix_copies).sum()
    assert source_mix.take(nothing, source_mix.mix_plan(nothing, [1], 1.5, 2.0)).count() == 0


def test_measured_texts_are_not_read_again(docs):
    mix = ([3, 1, 2], 1.5, 2.0)
    columns = ["doc_id", "source", "mix_size", "mix_target", "mix_copies"]
    want = source_mix.take(docs, source_mix.mix_plan(docs, *mix)).select(columns)
    sized = source_mix.measure(docs).drop("text").localCheckpoint()
    got = source_mix.take(sized, source_mix.mix_plan(sized, *mix, measured=True), measured=True)
    assert "mix_draw" not in got.columns
    own = docs.withColumn("mix_draw", F.lit("own"))  # stays as it is
    assert {r.mix_draw for r in source_mix.take(own, source_mix.mix_plan(own, *mix)).collect()} == {"own"}
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.collect()))


def test_toxic_words_are_learnt_from_positives_alone(spark):
    # Invented insults mark the toxic texts.
    r = random.Random(5)
    data = [(i, " ".join(r.choices(WORDS[:300], k=40) + (["blarg", "Snork!"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(1500)] + [(5000, None, None), (5001, "", 0)]
    docs = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 1000").drop("toxic"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    scored = toxicity.score(docs, model).where("doc_id >= 1000").toPandas()
    assert ((scored.toxicity >= 0.5) == (scored.toxic == 1)).mean() > 0.97
    assert toxicity.train(docs.limit(0), docs.limit(0)).scores([b"x"])[0] < 0.01


def test_text_counts_equal_a_plain_count(docs, nothing, rows):
    want = {}
    for i, t in rows:
        w, seen = split(t), collections.defaultdict(list)
        for a in range(len(w) - 2):
            seen[tuple(w[a : a + 3])].append(a)
        lines = [line for line in (t or "").split("\n") if line.encode().split()]
        repeated = {p for v in seen.values() if len(v) > 1 for a in v for p in (a, a + 1, a + 2)}
        want[i] = (len(w), sum(len(x.decode()) for x in w), len(lines) - len(set(lines)), len(repeated))
    got = {r.doc_id: r for r in divergence.judge(docs).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for i, r in got.items()} == want
    assert all(r.base_failed and not r.kept for r in got.values() if r.n_words < 50)
    assert divergence.judge(nothing).count() == 0


def test_neighbours(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(3000, 16)) * r.uniform(0.5, 2, (3000, 1))
    x[100:140] = x[100]  # ties
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16)]
    got = vector_tree.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), 20, 10).toPandas()
    found = 0
    for q in range(0, 3000, 20):
        scores = (x * x[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        found += len(set(order) & set(got[got.query_id == q].vec_id))
    assert found >= 0.9 * 1500 and set(got.query_id) == set(range(0, 3000, 20))
    assert vector_tree.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), 20, 10).count() == 0


def pairs(patterns):
    return {tuple(r) for r in patterns.select("first", "second").collect()}


def test_personal_data(spark):
    # Made-up people and numbers.
    text = "mail a.b@c.de or +1 (414) 555-3519, card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.3"
    base, _ = personal_data.all_spans(text, set())
    assert [(k, text[s:e]) for s, e, k in base] == [("email", "a.b@c.de"), ("phone", "+1 (414) 555-3519"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.3")]
    data = [(i, f"reach me at u{i}@x.org today") for i in range(20)] + [(50, "reach me at account77x now"), (51, None), (52, "")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert pairs(patterns) == {("me", "at")}
    masked = {r.doc_id: r.text for r in personal_data.redact(docs, patterns).collect()}
    assert masked[50] == "reach me at <OTHER> now" and masked[1] == "reach me at <EMAIL> today" and masked[51] is None
    assert pairs(personal_data.learn_patterns(docs.limit(0))) == set()


def test_contexts_of_any_format_are_learnt(spark):
    # Made-up people and numbers: addresses without digits, phone and card numbers with spaces.
    names = ["anna", "bert", "cleo", "dora"]
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 009", "6011 0000 0000 0004"]
    texts = [f"please write to {n}@example.org today" for n in names] + [f"you can call +1 (414) 555-351{i} today" for i in range(4)] + [f"charge my card {c} today" for c in cards]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "please write to account77x now"])], "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert pairs(patterns) == {("write", "to"), ("can", "call"), ("my", "card")}
    assert personal_data.redact(docs, patterns).where("doc_id = 12").first().text == "please write to <OTHER> now"


def test_contexts_stay_learnt_in_large_tables(spark, monkeypatch):
    # Made-up addresses: 1,300 contexts with three each, so that none has a thousandth of all.
    monkeypatch.setattr(personal_data, "SIEVE_BITS", 8)  # far fewer slots than contexts
    data = [(i, f"contact{i // 3} via u{i}@example.org today") for i in range(3900)] + [(5000, "contact7 via account77x now"), (5001, "contact9999 via account88x now")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert pairs(patterns) == {(f"contact{i}", "via") for i in range(1300)}
    masked = {r.doc_id: r.text for r in personal_data.redact(docs, patterns).where("doc_id >= 5000").collect()}
    assert masked == {5000: "contact7 via <OTHER> now", 5001: "contact9999 via account88x now"}
    assert {r.doc_id: r.spans for r in personal_data.find(docs, patterns).where("doc_id >= 5000").collect()} == {5000: "other:13:23", 5001: ""}


def test_pattern_words_are_counted_alike_in_both_ways(spark, monkeypatch):
    # Made-up texts with odd spaces and letters whose lower case depends on what follows.
    texts = ["Call ME\u2003at call me AT me", "me\x1cat\nme\tat", "\u039f\u03a3 \u0130x \u039f\u03a3 me", "me me me", "at", "", None, None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    asked = [("me", "at"), ("me", "me"), ("\u039f\u03a3".lower(), "\u0130x".lower()), ("never", "there")]
    words = [(t or "").lower().split() for t in texts]
    count = {p: sum(q == p for w in words for q in zip(w, w[1:])) for p in asked}
    hashes = personal_data.pair_hashes(asked).tolist()
    patterns = spark.createDataFrame([(h, *p) for h, p in zip(hashes, asked)], "pattern long, first string, second string")
    for most in (len(asked), len(asked) - 1):
        monkeypatch.setattr(personal_data, "LOOKED_UP", most)
        got = {r.pattern: r.total for r in personal_data._occurrences(docs, patterns).collect()}
        assert got == {h: count[p] for h, p in zip(hashes, asked) if count[p]}


def test_texts_without_digit_or_at_sign_have_no_personal_data(spark):
    # Made-up texts.
    texts = [None, "", "plain words", "caf\u00e9 \u0663\u0664\u0665", "a@b.org", "host 10.0.0.3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    batch = pa.record_batch({"text": pa.array(texts)})
    assert personal_data.telling_texts(batch) == [""] * 4 + texts[4:]
    assert personal_data.telling_texts(batch.slice(3)) == ["", *texts[4:]]
    patterns = personal_data.learn_patterns(docs)
    assert {r.doc_id: r.text for r in personal_data.redact(docs, patterns).collect()} == dict(enumerate([*texts[:4], "<EMAIL>", "host <IP>"]))
    assert {r.doc_id: r.spans for r in personal_data.find(docs, patterns).collect()} == dict(enumerate(["", "", "", "", "email:0:7", "ip:5:13"]))


def test_repeated_queries_find_each_neighbour_once(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(100, 8))
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (20, x[50].tolist())]
    got = vector_tree.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), 20, 10).toPandas()
    for query, vectors in ((0, x[[0]]), (20, x[[20, 50]])):
        best = {i: max((np.array(v) * q).sum() for q in vectors) for i, v in data if i not in (0, 20)}
        mine = got[(got.query_id == query) & ~got.vec_id.isin([0, 20])]
        assert sorted(got[got.query_id == query]["rank"]) == list(range(1, 11))
        assert mine.vec_id.tolist() == sorted(best, key=lambda i: -best[i])[: len(mine)] and mine.vec_id.is_unique


def test_only_rows_that_may_be_neighbours_leave_a_block():
    r = np.random.default_rng(9)
    x, ids = r.normal(size=(500, 8)), np.arange(500) // 2  # each id twice
    x[40:80] = x[40]
    asked, least = [0, 20, 20], [1.5, 2.0, -np.inf]  # the second query has two vectors
    rows = pa.table({"id": ids, "vector": x.tolist()})
    queries = pa.table({"id": asked, "vector": x[[0, 40, 90]].tolist(), "least": least})
    got = vector_tree.likely_neighbours(queries, rows, 10).to_pylist()
    first = (x * x[0]).sum(1)
    want = [(first[i], ids[i]) for i in range(500) if ids[i] != 0 and first[i] >= 1.5]
    assert sorted((g["score"], g["vec_id"]) for g in got if g["query_id"] == 0) == sorted(want, key=lambda w: (w[0], -w[1]))[-10:]
    both = np.maximum((x * x[40]).sum(1), (x * x[90]).sum(1))
    want = sorted((-both[i], ids[i]) for i in range(500) if ids[i] != 20)[:10]
    mine = sorted((-g["score"], g["vec_id"]) for g in got if g["query_id"] == 20)
    assert mine[:10] == want and len(mine) <= 20
    assert vector_tree.likely_neighbours(queries.slice(0, 0), rows, 10).num_rows == vector_tree.likely_neighbours(queries, rows.slice(0, 0), 10).num_rows == 0


def test_small_tables_give_exact_neighbours(spark):
    r = np.random.default_rng(10)
    x = r.integers(-2, 3, size=(300, 6)).astype(float)  # many equal scores
    data = [(i % 280, v.tolist()) for i, v in enumerate(x)] + [(None, [0.01] * 6), (400, None), (420, [0.0] * 6), (440, [1.0, None] * 3)]
    got = vector_tree.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), 20, 15).collect()
    usable = [(i, np.array(v)) for i, v in data[:300] if any(v)]
    want = []
    for query in {i for i, _ in usable if i % 20 == 0}:
        asked = [v for i, v in usable if i == query]
        best = sorted((-max((v * q).sum() for q in asked), i) for i, v in usable if i != query)[:15]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_groups_of_texts_that_share_an_id(spark):
    r, data = random.Random(6), []
    for i in range(0, 60, 3):
        one, other = (" ".join(r.choices(WORDS, k=100)) for _ in range(2))
        data += [(i, one), (i, other), (i + 1, one + " more"), (i + 2, other + " more")]
    got = jaccard_join.near_duplicates(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert len(got) == len(data) and all(g.component_id == g.doc_id // 3 * 3 for g in got)
