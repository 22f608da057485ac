"""Name the language of texts by a conditional random field over their words.

Each word has features (affixes, inner letter triples and the word itself as
a lexicon entry) whose hashed weights score every language, and a learned
table scores the change from one word's language to the next one's. The
forward-backward algorithm gives each word's probability of each language in
its context, also where a text switches between languages; a text's language
is the one with the largest share of its words.

The weights are learned by gradient steps on sequences of ``SPAN`` words that
are put together from passages of several texts, so that they hold switches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.hashing import words_of
from returnscope.llm.worker_memory import remembered

SLOTS = 1 << 18
# About so many texts are learned from, chosen by a hash of their id.
TRAINING_ROWS = 6_000
SPAN, PASSAGE = 60, 20
SEQUENCES, BATCH, RATE, DECAY = 12_000, 50, 0.3, 1e-4
REMEMBERED_WORDS = 700_000
# Words of a padded block that forward-backward works on at once.
BLOCK_WORDS = 400_000
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"
UNKNOWN = "und"
# Longer words are cut: text without blanks has whole paragraphs as words.
WORD_CHARS = 40


def parts_of(text: str | None) -> list[bytes]:
    """Words of a text, long ones in consecutive parts."""
    words = words_of(text)
    if max(map(len, words), default=0) <= WORD_CHARS:
        return words
    return [part for word in words for part in (
        [word] if len(word) <= WORD_CHARS else _cut(word.decode()))]


def _cut(word: str) -> list[bytes]:
    return [word[i:i + WORD_CHARS].encode() for i in range(0, len(word), WORD_CHARS)]


def word_features(word: bytes) -> list[int]:
    """Slots of a word's features; none if it has no letter."""
    text = word.strip(SIGNS).decode(errors="ignore").lower()
    if not any(map(str.isalpha, text)):
        return []
    marked = f"<{text}>"
    parts = {marked, *(marked[i:i + 3] for i in range(len(marked) - 2))}
    parts |= {f"^{text[:n]}" for n in (1, 2, 4)} | {f"{text[-n:]}$" for n in (1, 2, 4)}
    return [zlib.crc32(p.encode()) % SLOTS for p in parts]


def marginals(scores: np.ndarray, change: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over a block of sequences (words x sequences x
    languages) of the given sizes: each word's probabilities, and the summed
    probabilities of each change."""
    steps, rows, count = scores.shape
    table = np.exp(change)
    local = np.exp(scores - scores.max(2, keepdims=True))
    live = np.arange(steps)[:, None] < sizes
    local[~live] = 1.0
    forward = np.empty_like(local)
    forward[0] = local[0] / local[0].sum(1, keepdims=True)
    for t in range(1, steps):
        step = forward[t - 1] @ table * local[t]
        forward[t] = step / step.sum(1, keepdims=True)
    changes = np.zeros((count, count))
    after = np.ones((rows, count))
    out = np.empty_like(local)
    for t in range(steps - 1, -1, -1):
        both = forward[t] * after
        out[t] = both / both.sum(1, keepdims=True)
        if t:
            ahead = after * local[t]
            pair = forward[t - 1].T @ (ahead * (live[t] / np.einsum(
                "ri,ij,rj->r", forward[t - 1], table, ahead))[:, None])
            changes += pair * table
            before = ahead @ table.T
            before /= before.sum(1, keepdims=True)
            after = np.where(live[t][:, None], before, 1.0)
    out[~live] = 0
    return out, changes


def learn(texts: list[list[bytes]], labels: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and change table from texts of one language each."""
    rng = np.random.default_rng(0)
    weights, change = np.zeros((SLOTS, count)), np.zeros((count, count))
    squares, change_squares = np.full((SLOTS, count), 1e-8), np.full((count, count), 1e-8)
    known: dict[bytes, list[int]] = {}
    texts_of = [np.flatnonzero(labels == i) for i in range(count)]
    for _ in range(SEQUENCES // BATCH):
        gold = np.repeat(rng.integers(0, count, (SPAN // PASSAGE, BATCH)), PASSAGE, 0)
        # Half of the sequences stay in one language.
        gold[:, :BATCH // 2] = gold[0, :BATCH // 2]
        slots, owners = [], []
        for s in range(BATCH):
            for start in range(0, SPAN, PASSAGE):
                text = texts[rng.choice(texts_of[gold[start, s]])]
                at = rng.integers(0, max(1, len(text) - PASSAGE + 1))
                for i in range(PASSAGE):
                    word = text[(at + i) % len(text)]
                    if word not in known:
                        known[word] = word_features(word)
                    slots += known[word]
                    owners += [(start + i) * BATCH + s] * len(known[word])
        slots, owners = np.array(slots), np.array(owners)
        scores = np.zeros((SPAN * BATCH, count))
        np.add.at(scores, owners, weights[slots])
        found, changes = marginals(scores.reshape(SPAN, BATCH, count), change,
                                   np.full(BATCH, SPAN))
        slope = found.reshape(-1, count)
        slope[np.arange(len(slope)), gold.ravel()] -= 1
        np.subtract.at(changes, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        touched, inverse = np.unique(slots, return_inverse=True)
        total = np.zeros((len(touched), count))
        np.add.at(total, inverse, slope[owners] / BATCH)
        total += DECAY * weights[touched]
        squares[touched] += total ** 2
        weights[touched] -= RATE * total / np.sqrt(squares[touched])
        changes = changes / BATCH + DECAY * change
        change_squares += changes ** 2
        change -= RATE * changes / np.sqrt(change_squares)
    return weights, change


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, feature weights and change table learned from ``text`` and
    ``lang`` of ``docs``; rows without either are passed over."""
    usable = docs.where("lang IS NOT NULL AND text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").select(
        "doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return [], np.zeros((SLOTS, 0)), np.zeros((0, 0))
    # Equally many of each language, as far as there are.
    share = F.create_map(*[F.lit(x) for n in names for x in (
        n, int(min(1.0, rows / len(names) / counts[n]) * (1 << 30)))])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        present = sorted({lang for _, lang, _ in read})
        if not present:
            return
        labels = np.array([present.index(lang) for _, lang, _ in read])
        weights, change = learn([parts_of(text) for *_, text in read], labels, len(present))
        yield pa.RecordBatch.from_arrays(
            [pa.array([present], pa.list_(pa.string())),
             pa.array([weights.astype("<f4").tobytes()]), pa.array([change.tobytes()])],
            names=["names", "weights", "change"])

    model = (chosen.select(F.xxhash64("doc_id"), "lang", "text").repartition(1)
             .mapInArrow(run, "names array<string>, weights binary, change binary").collect())
    if not model:
        return [], np.zeros((SLOTS, 0)), np.zeros((0, 0))
    names, size = list(model[0]["names"]), len(model[0]["names"])
    return (names, np.frombuffer(model[0]["weights"], "<f4").reshape(SLOTS, size),
            np.frombuffer(model[0]["change"]).reshape(size, size))


class Reader:
    """Language shares of texts; scores of words are remembered."""

    def __init__(self, weights: np.ndarray, change: np.ndarray):
        self._weights, self._change = weights, change
        self._known: dict[bytes, int] = {}
        self._scores = np.zeros((0, weights.shape[1]), np.float32)

    def _learn(self, words: set[bytes]) -> None:
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._scores = {}, self._scores[:0]
        new = [w for w in words if w not in self._known]
        slots = [word_features(w) for w in new]
        scores = np.zeros((len(new), self._weights.shape[1]), np.float32)
        sizes = np.array([len(s) for s in slots], np.int64)
        some = np.flatnonzero(sizes)
        if len(some):
            flat = self._weights[np.fromiter((x for s in slots for x in s), np.int64, sizes.sum())]
            scores[some] = np.add.reduceat(flat, (np.cumsum(sizes) - sizes)[some])
        scores[sizes == 0] = np.nan         # marks words without a letter
        self._known.update(zip(new, range(len(self._scores), len(self._scores) + len(new))))
        self._scores = np.concatenate([self._scores, scores])

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Mean word probabilities per text; zeros for texts without a letter."""
        words = [parts_of(t) for t in texts]
        self._learn({w for text in words for w in text})
        rows = []
        for text in words:
            own = self._scores[np.fromiter(map(self._known.__getitem__, text), np.int64, len(text))]
            rows.append(own[~np.isnan(own[:, 0])])
        out = np.zeros((len(texts), self._weights.shape[1]))
        order = sorted((i for i, r in enumerate(rows) if len(r)), key=lambda i: len(rows[i]))
        while order:
            take = max(1, min(len(order), BLOCK_WORDS // len(rows[order[-1]])))
            block, order = order[-take:], order[:-take]
            sizes = np.array([len(rows[i]) for i in block])
            scores = np.zeros((sizes.max(), take, out.shape[1]))
            for j, i in enumerate(block):
                scores[:sizes[j], j] = rows[i]
            found, _ = marginals(scores, self._change, sizes)
            out[block] = found.sum(0) / sizes[:, None]
        return out


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` per row: the language with the largest
    share of the text's words, and that share. Null texts and texts without a
    letter give ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, change = shared.value
        key = "languages", zlib.crc32(np.ascontiguousarray(weights)) if names else 0
        reader = remembered(key, lambda: Reader(weights, change))
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                if names:
                    shares = reader.shares(batch.column(1).to_pylist())
                    best, score = shares.argmax(1), shares.max(1)
                else:
                    best = score = np.zeros(len(batch))
                found = [names[b] if s > 0 else UNKNOWN for b, s in zip(best, score)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found), pa.array(np.minimum(score, 1.0))],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
