"""Toxicity scores from confirmed toxic examples and unlabelled text.

Moderators confirm some toxic documents; everything else is unlabelled, not clean. The
classifier therefore minimises a risk that treats unlabelled text as a mixture: from its
loss as "clean" it takes away what the toxic share in it, known as the class prior,
contributes. That difference can't be negative in truth, so training steps back where it
becomes so (non-negative positive-unlabelled learning).

Features are the words of a text and their first letters, hashed; case, punctuation and
repetition do not matter.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions import ship_with_tasks
from terrapulse.llm.texts import map_texts, raw

BITS = 20
PREFIX = 4
# Training rows: at most about so many confirmed examples and unlabelled texts, chosen by a hash of doc_id.
MOST_TOXIC = 5_000
MOST_UNLABELLED = 15_000
# A feature counts if it occurs in so many training texts, and if its shares of the toxic and of the
# unlabelled ones lie so many standard errors apart.
LEAST_TEXTS = 5
LEAST_ERRORS = 4.0
# ASCII capitals become small letters; ASCII characters that aren't letters or digits part words.
FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def features(text: bytes) -> np.ndarray:
    """Sorted distinct feature numbers of a text."""
    words = set(text.translate(FOLD).split())
    starts = {b"^" + w[:PREFIX] for w in words}
    found = np.fromiter(map(zlib.crc32, words | starts), np.uint32, len(words) + len(starts))
    return np.unique(found & np.uint32((1 << BITS) - 1))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> list[float]:
        margins = np.array([self.weights[features(t)].sum(dtype=np.float64) + self.bias for t in texts])
        return (1 / (1 + np.exp(-np.clip(margins, -30, 30)))).tolist()


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Trains on the feature numbers of confirmed toxic and of unlabelled texts; ``prior`` is the toxic share of the latter.

    Without examples of either kind, every text scores near 0.
    """
    weights = np.zeros(1 << BITS, np.float32)
    if not toxic or not unlabelled:
        return ToxicityModel(weights, -10.0)
    docs = toxic + unlabelled
    is_toxic = np.arange(len(docs)) < len(toxic)
    in_toxic, count = np.zeros(1 << BITS, np.int32), np.zeros(1 << BITS, np.int32)
    for found in toxic:
        in_toxic[found] += 1
    for found in docs:
        count[found] += 1
    share = count / len(docs)
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(unlabelled))) + 1e-12
    apart = np.abs(in_toxic / len(toxic) - (count - in_toxic) / len(unlabelled)) / error
    kept = np.flatnonzero((count >= LEAST_TEXTS) & (apart >= LEAST_ERRORS))
    at = np.full(1 << BITS, -1)
    at[kept] = np.arange(len(kept))
    columns = [c[c >= 0] for c in (at[found] for found in docs)]
    column, row = np.concatenate(columns), np.repeat(np.arange(len(docs)), list(map(len, columns)))
    w, bias = np.zeros(len(kept) + 1), np.zeros(len(docs))
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        bias[:] = w[-1]
        margin = bias + np.bincount(row, w[column], len(docs))
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        # Gradients by margin: toxic texts as toxic; unlabelled as clean, less the toxic share's part.
        as_toxic = np.where(is_toxic, prior * (p - 1) / len(toxic), 0)
        rest = np.where(is_toxic, -prior * p / len(toxic), p / len(unlabelled))
        slope = as_toxic + rest if clean_risk >= 0 else -rest
        gradient = np.append(np.bincount(column, slope[row], len(kept)), slope.sum()) + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[kept] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def _chosen(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, or all, chosen by a hash of their id."""
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, most / max(rows.count(), 1)))


def _features(docs: DataFrame, most: int) -> list[np.ndarray]:
    """Features of at most a tenth more than ``most`` texts; only they leave the tasks, not the texts."""
    found = map_texts(docs.select("text"), lambda b: {"found": [features(t).tobytes() for t in raw(b["text"])]}, "found binary")
    return [np.frombuffer(r[0], np.uint32) for r in found.limit(most + most // 10).collect()]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits a model to ``labels`` (``doc_id``, ``toxic``); rows with NULL in either are left out.

    The class prior is the toxic share of the labelled rows.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    docs = docs.select("doc_id", "text")
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    confirmed = labels.where("toxic = 1").select("doc_id").distinct()
    # At most a tenth more ids than MOST_TOXIC.
    confirmed = F.broadcast(_chosen(confirmed, MOST_TOXIC).limit(MOST_TOXIC + MOST_TOXIC // 10))
    toxic = _features(docs.join(confirmed, "doc_id", "left_semi"), MOST_TOXIC)
    return fit(toxic, _features(_chosen(docs, MOST_UNLABELLED), MOST_UNLABELLED), min(max(prior or 0.0, 1e-3), 0.5))


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and ``column``, from 0 to 1, which replaces one of that name. NULL and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(ToxicityModel(*shared.value).scores([(t or "").encode() for t in texts]), dtype="float64")

    return docs.withColumn(column, toxicity("text"))


ship_with_tasks(__name__)
