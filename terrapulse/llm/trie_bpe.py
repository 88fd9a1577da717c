"""BPE encoding over a trie of distinct words, and decoding.

A word's BPE encoding is known from the last token of each of its prefixes: the
encoding of a prefix is the encoding of what stands before its last token, plus that
token. Which token is last depends only on the prefix, so words that share a prefix
share these states. Walking the words in sorted order is a depth-first walk of their
trie: the stack of states is cut back to the shared prefix and extended from there.

Two tokens stand side by side in an encoding exactly if no merge across their border
would have come first, which follows from undoing both tokens' merges in turn.
"""

from __future__ import annotations

import hashlib
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.bpe_words import TextEncoder, WordPieces
from terrapulse.llm.texts import kept, map_texts, raw

NEVER = 1 << 60
# After so many pairs of neighbouring tokens, a process forgets which of them fit.
KNOWN_PAIRS = 100_000
# Texts that are cut into words at a time.
CALL_TEXTS = 250


class TrieBpe:
    """Encodes sets of words by the merges of a BPE model with word-end marks."""

    def __init__(self, model: dict):
        self.ids = {t: i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        self.end = model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b, r) for r, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.ids), default=1)
        self.beside: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}

    def _apart(self, left: str, right: str, until: int = NEVER) -> bool:
        """No merge joins the two across their border before rank ``until``."""
        left_ends = right_ends = until  # when a larger token takes it in
        while True:
            r = self.rank.get((left, right), NEVER)
            if r < left_ends and r <= right_ends:  # of equal merges the one further left comes first
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if not a and not b:
                return True
            if a and (not b or a[2] > b[2]):
                left, left_ends = a[1], a[2]
            else:
                right, right_ends = b[0], b[2]

    def _stands(self, token: str) -> bool:
        """The token's own letters encode to just this token."""
        if token not in self.whole:
            made = self.parts.get(token)
            self.whole[token] = not made or (self._stands(made[0]) and self._stands(made[1]) and self._apart(*made))
        return self.whole[token]

    def _last(self, word: str, size: int, states: list, end: str) -> tuple[str, int]:
        """Last token of the first ``size`` letters and where it starts."""
        vocabulary, whole, beside = self.ids, self.whole, self.beside
        for start in range(max(0, size - self.longest), size):
            token = word[start:size] + end
            if token in vocabulary and (whole[token] if token in whole else self._stands(token)):
                if not start:
                    return token, 0
                pair = states[start][0], token
                fits = beside.get(pair)
                if fits is None:
                    fits = beside[pair] = self._apart(*pair)
                if fits:
                    return token, start
        raise ValueError(f"no token for {word[size - 1]!r}")

    def encode(self, words: set[str]) -> dict[str, bytes]:
        if len(self.beside) > KNOWN_PAIRS:
            self.beside.clear()
        out, states, before, ids_of, last = {}, [("", 0)], "", self.ids, self._last
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del states[shared + 1 :]
            for size in range(len(states), len(word)):
                states.append(last(word, size, states, ""))
            token, start = last(word, len(word), states, self.end)
            ids = [ids_of[token]]
            while start:
                token, start = states[start]
                ids.append(ids_of[token])
            out[word] = b"".join(ids[::-1])
            before = word
        return out


def trie_encoder(spec: str) -> TextEncoder:
    words = WordPieces(spec)
    return TextEncoder(words, TrieBpe(words.model).encode)


class Decoder:
    """Tokens of a file without a decoder, joined by single spaces; unknown ids are left out."""

    def __init__(self, words: WordPieces):
        if words.tokenizer.decoder is not None:
            raise ValueError("only tokenizers without a decoder are supported")
        self.tokens = {i: t.encode() for t, i in words.tokenizer.get_vocab(with_added_tokens=True).items()}

    def decode(self, ids: bytes) -> bytes:
        found = np.frombuffer(ids, "<u4").tolist()
        try:
            return b" ".join(map(self.tokens.__getitem__, found))
        except KeyError:
            return b" ".join([self.tokens[i] for i in found if i in self.tokens])


def encode_and_decode(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``n_tokens``, and SHA-256 of its ids and of the decoded text.

    ``keep`` may add ``ids`` (binary, unsigned 32-bit little-endian) and the ``decoded`` text. NULL texts count as empty and have no tokens. Rows are handled one by
    one: repeated rows and ids stay, other columns are left out.
    """
    spec = open(tokenizer_file, encoding="utf-8").read()
    name = hashlib.sha256(spec.encode()).hexdigest()

    def run(batch) -> dict:
        coder = kept(f"trie {name}", lambda: trie_encoder(spec))
        decoder = kept(f"decoder {name}", lambda: Decoder(coder.words))
        texts = raw(batch["text"])
        ids = [x for at in range(0, len(texts), CALL_TEXTS) for x in coder.encode(texts[at : at + CALL_TEXTS])]
        out = [decoder.decode(x) for x in ids]
        return {
            "doc_id": batch["doc_id"], "n_tokens": [len(x) // 4 for x in ids],
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids], "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in out],
            "ids": ids, "decoded": out,
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs.select("doc_id", "text"), run, schema + ", ids binary" * ("ids" in keep) + ", decoded string" * ("decoded" in keep))


ship_with_tasks(__name__)
