"""Splits text into the pieces that a lower-casing word BPE tokenizer encodes one by one.

Such a tokenizer (a ``tokenizers`` JSON file with word-end marks) never merges across
white space, so a text's ids are its words' ids in a row, and each distinct piece needs
encoding once. The library's own normalizer and splitter handle unusual words; plain
Latin ones, nearly all of them, take a short cut with the same result.
"""

from __future__ import annotations

import json
import re
from array import array
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from terrapulse.functions import ship_with_tasks

# The splitting rule for which the short cut holds.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
PLAIN_SPLIT = re.compile(r"[a-zß-öø-ÿ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
# After so many new parts of texts, a process forgets those it has not met since the last time.
KNOWN_PARTS = 200_000
# Pieces that one call of the library encodes.
CALL_PIECES = 1000


class WordPieces:
    """``cut(text)``: its parts; ``pieces(part)``: the strings to encode, in byte-level letters, or ids of added tokens."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = model["model"]
        steps = (model["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        kinds = [s["type"] for s in (model["normalizer"] or {}).get("normalizers", [])]
        self.short_cut = steps[0].get("pattern") == {"Regex": SPLIT} and kinds == ["NFC", "Replace", "Lowercase"]
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        by_length = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile("(" + "|".join(map(re.escape, by_length)) + ")") if by_length else None
        # Byte-level letters: printable Latin-1 bytes stand for themselves, the others for characters from U+0100 on.
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in set(own)]
        self.letters = {b: b for b in own} | {b: 256 + i for i, b in enumerate(rest)}

    def cut(self, text: bytes) -> list[str | bytes]:
        """Parts that are encoded alone: pieces (strings) by the short cut, and whole words (bytes) where it doesn't hold."""
        if not self.short_cut:
            return text.split()
        if self._plain(whole := text.decode()):
            return PLAIN_SPLIT.findall(whole.lower())
        words = text.split()
        unusual = {w for w in set(words) if not self._plain(w.decode())}
        out: list[str | bytes] = []
        for whole_words, run in groupby(words, unusual.__contains__):
            out += run if whole_words else PLAIN_SPLIT.findall(b" ".join(run).decode().lower())
        return out

    def _plain(self, text: str) -> bool:
        return bool(PLAIN.fullmatch(text)) and not (self.split_added and self.split_added.search(text))

    def pieces(self, part: str | bytes) -> list[str | int]:
        if isinstance(part, str):
            return [part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)]
        text = part.decode()
        if not self.split_added:
            return self._split(text)
        out: list[str | int] = []
        for own in self.split_added.split(text):
            out += [self.added[own]] if own in self.added else self._split(own)
        return out

    def _split(self, text: str) -> list[str]:
        whole = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole)]


class TextEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers, each distinct part encoded once.

    ``encode_pieces`` gets distinct strings and returns the id bytes of each.
    """

    def __init__(self, words: WordPieces, encode_pieces):
        self.words, self.encode_pieces = words, encode_pieces
        self.known: dict[str | bytes, bytes] = {}
        self.earlier: dict[str | bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        cut = [self.words.cut(t) for t in texts]
        if len(self.known) > KNOWN_PARTS:
            self.earlier, self.known = self.known, {}
        unknown = set().union(*cut) - self.known.keys()
        again = unknown & self.earlier.keys()
        self.known.update(zip(again, map(self.earlier.pop, again)))
        new = {part: self.words.pieces(part) for part in unknown - again}
        ids = self.encode_pieces({p for found in new.values() for p in found if isinstance(p, str)})
        for part, found in new.items():
            self.known[part] = ids[found[0]] if len(found) == 1 and found[0] in ids else b"".join([ids[p] if p in ids else p.to_bytes(4, "little") for p in found])
        of = self.known.__getitem__
        return [b"".join(map(of, parts)) for parts in cut]


def library_encoder(spec: str) -> TextEncoder:
    """Pieces are encoded by the library's own BPE model, many in one call.

    The word-end mark on each piece's last token tells where the next one starts.
    """
    words = WordPieces(spec)
    model, mark = words.tokenizer.model, words.model.get("end_of_word_suffix")
    together = Tokenizer(model)
    together.pre_tokenizer = WhitespaceSplit()
    last = np.zeros(max(words.model["vocab"].values(), default=0) + 1, bool)
    last[[i for t, i in words.model["vocab"].items() if mark and t.endswith(mark)]] = True

    def encode(pieces: set[str]) -> dict[str, bytes]:
        out, every = {}, list(pieces)
        for at in range(0, len(every), CALL_PIECES):
            some = every[at : at + CALL_PIECES]
            ids = np.array(together.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(last[ids]) + 4).tolist()
            if len(ends) == len(some):
                found = ids.tobytes()
                out.update(zip(some, [found[a:b] for a, b in zip([0, *ends], ends)]))
            else:  # no marks, or a piece that holds one itself
                out.update((p, array("I", [t.id for t in model.tokenize(p)]).tobytes()) for p in some)
        return out

    return TextEncoder(words, encode)


ship_with_tasks(__name__)
