"""Token counts under a unigram language model, shared over a trie of distinct words.

A unigram tokenizer splits a word where the summed log-probabilities of its pieces are
highest. The best score of a prefix does not depend on what follows, so words that share
a prefix share its scores: the distinct words are walked in sorted order, a depth-first
walk of their trie, and only letters beyond the shared prefix are scored.

Published BPE vocabularies hold an order of merges, not probabilities. ``zipf_pieces``
turns the order into log-probabilities by Zipf's law; any other mapping of pieces to
log-probabilities works as well.
"""

from __future__ import annotations

import math
from os.path import commonprefix

from pyspark.sql import DataFrame

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.texts import kept, map_texts, raw

SPACE = "▁"  # stands for the white space before a word
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 1_000_000


def zipf_pieces(model_file: str) -> dict[str, float]:
    """Log-probabilities for the ordinary pieces of a SentencePiece model, falling with their position."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ordinary = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (r + 2) for r in range(len(ordinary))))
    return {model.id_to_piece(i): -math.log(r + 2) - total for r, i in enumerate(sorted(ordinary, key=lambda i: -model.get_score(i)))}


class UnigramCounter:
    """Numbers of tokens of words; a letter outside the vocabulary costs a token for each of its bytes."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[bytes, int] = {}

    def count_words(self, words: set[str]) -> dict[str, int]:
        pieces, longest, out, before = self.pieces, self.longest, {}, ""
        scores, counts = [0.0], [0]  # of each prefix of the word at hand
        for word in sorted(words):
            keep = len(commonprefix((before, word))) + 1
            del scores[keep:], counts[keep:]
            for size in range(keep, len(word) + 1):
                best, tokens = -math.inf, 0
                for start in range(max(0, size - longest), size):
                    own = pieces.get(word[start:size])
                    if own is not None and scores[start] + own > best:
                        best, tokens = scores[start] + own, counts[start] + 1
                if word[size - 1] not in pieces and scores[size - 1] + self.unknown > best:
                    best, tokens = scores[size - 1] + self.unknown, counts[size - 1] + len(word[size - 1].encode())
                scores.append(best)
                counts.append(tokens)
            out[word] = counts[-1]
            before = word
        return out

    def count(self, texts: list[bytes]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        split = [t.split() for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = {SPACE + w.decode(): w for w in set().union(*split) - self.known.keys()}
        self.known |= {new[w]: n for w, n in self.count_words(set(new)).items()}
        of = self.known.__getitem__
        return [len(words) for words in split], [sum(map(of, words)) for words in split]


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Per document ``n_words`` and ``n_tokens``; NULL texts count as empty and have none.

    Repeated rows stay; other columns are left out. ``pieces`` is a vocabulary, so its size is bounded.
    """
    name = f"unigram {hash(frozenset(pieces.items()))}"

    def run(batch) -> dict:
        words, tokens = kept(name, lambda: UnigramCounter(pieces)).count(raw(batch["text"]))
        return {"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, n_words long, n_tokens long")


ship_with_tasks(__name__)
