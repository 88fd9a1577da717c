"""Encoding of texts piece by piece: equal to the library's, in bounded memory."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from terrapulse.llm import bpe_words, texts, token_store, trie_bpe

# Made up for the test: letters, marks, spaces and tokens that tokenizers treat in different ways.
PLAIN = [*"abcdestABÉéßÿ''' \n-.,!0129<|/w>×÷©", "'ll", "'RE", "the ", "</w>"]
UNUSUAL = [*PLAIN, *"\t\x0b\x1c\x1f\x85\xa0²ªºİıſΣσςЯ漢🙂’…́\xad\x7f", "<|endoftext|>", "<|endo"]


@pytest.fixture(scope="module")
def spec():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("make", [bpe_words.library_encoder, trie_bpe.trie_encoder])
def test_ids_equal_the_library_while_pieces_are_forgotten(spec, monkeypatch, make):
    monkeypatch.setattr(bpe_words, "KNOWN_PARTS", 300)
    coder, random_ = make(spec), random.Random(4)
    for letters in [PLAIN, UNUSUAL] * 20:
        texts = ["".join(random_.choices(letters, k=random_.randint(0, 60))) for _ in range(40)]
        own = coder.words.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert coder.encode([t.encode() for t in texts]) == [np.array(e.ids, "<u4").tobytes() for e in own]


def test_memory_of_pieces_stays_bounded(spec, monkeypatch):
    monkeypatch.setattr(bpe_words, "KNOWN_PARTS", 100)
    coder, letters = bpe_words.library_encoder(spec), "abcdefghij"
    for i in range(100):
        coder.encode([" ".join("".join(letters[int(d)] for d in str(n)) for n in range(50 * i, 50 * i + 50)).encode()])
    assert len(coder.known) + len(coder.earlier) <= 2 * (100 + 50)


def test_memory_of_token_pairs_stays_bounded(spec, monkeypatch):
    monkeypatch.setattr(trie_bpe, "KNOWN_PAIRS", 50)
    coder, random_ = trie_bpe.trie_encoder(spec), random.Random(5)
    pairs = coder.encode_pieces.__self__.beside
    for _ in range(200):
        coder.encode(["".join(random_.choices("abcdefghij", k=8)).encode()])
    assert len(pairs) < 150


def test_a_task_frees_what_another_operator_kept(spark):
    def held(batch) -> dict:
        memory = texts._process_memory()[0]
        found = "left over" in memory
        memory["left over"] = "made up for the test, as if an earlier task had kept it"
        texts.kept("own", list)
        return {"left": [found], "own": ["own" in memory]}

    rows = texts.map_texts(spark.range(0, 3 * texts.STEP_ROWS, 1, 1), held, "left boolean, own boolean").collect()
    assert len(rows) >= 3 and all(r.own for r in rows) and not any(r.left for r in rows[1:])


def test_checksums_need_no_python_step(spark):
    stored = spark.createDataFrame([(1, 0, 1, bytearray(b"\x02\0\0\0"))], "doc_id long, start long, n_tokens long, ids binary")
    assert "Python" not in (plan := token_store.checksums(stored)._jdf.queryExecution().toString()) and "MapInArrow" not in plan
