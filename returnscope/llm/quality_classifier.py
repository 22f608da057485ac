"""Score the quality of texts by a logistic regression over hashed n-grams.

Words are read as a stem, the signs at their end and their letter case, and
each of these, alone and in pairs of neighbours, is hashed to one of ``SLOTS``
features. A text's features are scaled to unit length, so its size does not
matter by itself. The weights are learned one text at a time by
follow-the-regularised-leader updates, which leave most of them at zero; a
score is the sparse dot product of features and weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.hashing import words_of
from returnscope.llm.worker_memory import remembered

SLOTS = 1 << 20
# About so many labelled texts are learned from, chosen by a hash of their id;
# one task sees them all. Everything else covers every row.
TRAINING_ROWS = 8_000
# The texts are gone through until there were so many updates, 50 times at most.
UPDATES = 16_000
# Step size, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02

REMEMBERED_WORDS = 250_000
PARTS = re.compile(rb"(.*?)([!-/:-@\[-`{-~]*)", re.DOTALL).fullmatch


def _parts(word: bytes) -> tuple[int, int, int]:
    """Hashes of the lower-case stem, the signs at the end and the case."""
    stem, signs = PARTS(word).groups()
    text = stem.decode(errors="ignore")
    case = b"upper" if len(text) > 1 and text.isupper() else b"title" if text[:1].isupper() \
        else b"lower"
    return tuple(xxhash.xxh32_intdigest(p, seed)
                 for seed, p in enumerate((text.lower().encode(), signs, case)))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; none if it has no word."""
    words, known = words_of(text), remembered("word parts", dict)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    for word in set(words):
        if word not in known:
            known[word] = _parts(word)
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    parts = np.array([known[w] for w in words], np.uint64)
    pairs = parts[:-1] * np.uint64(0x9E3779B1) + parts[1:] + np.uint64(11)
    pairs[parts[:-1] == parts[1:]] = 7      # a repeat is the same feature for all words
    pairs += np.arange(3, dtype=np.uint64)
    hashed = np.concatenate([parts.ravel(), pairs.ravel()]) * np.uint64(0x9E3779B97F4A7C15)
    found, counts = np.unique(hashed >> np.uint64(44), return_counts=True)
    return found.astype(np.int32), (
        counts / np.sqrt((counts.astype(float) ** 2).sum())).astype(np.float32)


class Leader:
    """Follow-the-regularised-leader updates of a logistic regression."""

    def __init__(self, slots: int = SLOTS):
        self.z = np.zeros(slots + 1)
        self.n = np.zeros(slots + 1)        # the last slot is the intercept

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0,
                        (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        at, values = np.append(at, len(self.z) - 1), np.append(values, 1.0)
        weights = self.weights(at)
        slope = (logistic(weights @ values) - label) * values
        before = self.n[at]
        self.n[at] = before + slope ** 2
        self.z[at] += slope - (np.sqrt(self.n[at]) - np.sqrt(before)) / ALPHA * weights


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``label`` 0 or 1; others
    and null ones are passed over). Without labels every score is 0.5."""
    labels = labels.where("label IN (0, 1)").select("doc_id", "label").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        examples = [(*features(text), label) for _, label, text in texts]
        leader, order = Leader(), np.random.default_rng(0)
        for _ in range(min(50, -(-UPDATES // max(1, len(examples))))):
            for i in order.permutation(len(examples)):
                leader.learn(*examples[i])
        weights = leader.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])],
                                         names=["slot", "weight"])

    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "doc_id"))      # about ``rows`` rows of two numbers
    found = (texts.select(F.xxhash64("doc_id"), "label", "text").repartition(1)
             .mapInArrow(learn, "slot long, weight double").toPandas())
    weights = np.zeros(SLOTS + 1)
    weights[found["slot"].to_numpy(np.int64)] = found["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (``doc_id`` if none are named) and ``score`` (0 to
    1) of every row; texts without a word get the intercept's score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    # Only texts go to the Python workers and only scores come back.
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        own, found = shared.value, []
        for text in texts:
            at, values = features(text.as_py())
            found.append(logistic(own[at] @ values + own[-1]))
        return pa.array(found, pa.float64())

    names = [c for c in keep or ["doc_id"] if c != "score"]
    return docs.select(*names, scores("text").alias("score"))
