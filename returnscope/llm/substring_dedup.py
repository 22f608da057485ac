"""Remove passages that an earlier document already has.

A window of ``WINDOW`` consecutive words is repeated if the same words also
start somewhere in a document with a smaller id; every word that a repeated
window covers is removed.

Hashing all windows of all texts would shuffle a row per word. Instead, runs
of ``ANCHOR`` words are hashed only where the position modulo ``PERIOD`` lies
in a difference cover. Any two positions can be moved by the same distance
below ``PERIOD`` so that both lie in the cover, so two equal windows always
have an anchor in common. Around shared anchors the match is then extended:
only there whole windows are hashed and held against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.hashing import run_hashes, word_hashes, words_of
from returnscope.llm.packed_text import packed_texts, passing, unpacked
from returnscope.llm.stored import in_filter, key_filter, stored

WINDOW = 50
PERIOD = 31
# Every number below PERIOD is a difference of two of these, modulo PERIOD.
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR = WINDOW - PERIOD + 1

PLACES = "hash long, doc_id long, place long"


# Word positions take the lower bits of a place, the text's tag the upper ones.
PLACE_BITS = 31


def _tag(hashes: np.ndarray) -> int:
    """A mark of the whole text, put above the word positions of its rows, so
    that different texts under one id are not mixed up."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) >> 32 << PLACE_BITS


def _batch(ids: list, hashes: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
    doc_ids = np.repeat(np.array(ids, np.int64), [len(h) for h in hashes])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(doc_ids),
         pa.array(np.concatenate(places).astype(np.int64))], names=["hash", "doc_id", "place"])


def _anchors(docs: DataFrame, wanted=None) -> DataFrame:
    """Hashes of the anchors of every text that has a window; with a filter
    ``wanted`` only those that pass it."""
    cover = np.array(COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                ids, found, places = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                batch = whole.slice(start, 1000)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    hashes = word_hashes(words_of(text.as_py()))
                    if len(hashes) < WINDOW:
                        continue
                    at = (np.arange(0, len(hashes), PERIOD)[:, None] + cover).ravel()
                    at = at[at <= len(hashes) - ANCHOR]
                    own = run_hashes(hashes, ANCHOR)[at]
                    if wanted is None:
                        own, first = np.unique(own, return_index=True)
                        at = at[first]
                    else:
                        some = in_filter(wanted.value, own.view(np.int64))
                        own, at = own[some], at[some]
                    ids.append(doc_id)
                    found.append(own)
                    places.append(at + _tag(hashes))
                yield _batch(ids, found[1:] or found, places[1:] or places) if ids else \
                    _batch([0], found, places)

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, PLACES)


def _windows(near: DataFrame) -> DataFrame:
    """Hashes of all windows that hold one of the anchors in ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unpacked(batch.column("packed"), batch.column("size"))
            for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), texts,
                                            batch.column("places")):
                hashes = word_hashes(words_of(text))
                at = _own(places, _tag(hashes))
                if not len(at) or len(hashes) < WINDOW:
                    continue
                found = run_hashes(hashes, WINDOW)
                starts = np.flatnonzero(_covered(at - (PERIOD - 1), PERIOD, len(found)))
                yield _batch([doc_id], [found[starts]], [starts + _tag(hashes)])

    return near.mapInArrow(run, PLACES)


def _own(places: pa.Scalar, tag: int) -> np.ndarray:
    """Word positions among ``places`` that belong to the text with ``tag``."""
    if not places.is_valid:
        return np.zeros(0, np.int64)
    at = places.values.to_numpy(zero_copy_only=False)
    return at[at >> PLACE_BITS << PLACE_BITS == tag] - tag


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``length`` from a start."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(starts + length, 0, size), -1)
    return np.cumsum(change[:size]) > 0


def _shared(places: DataFrame) -> DataFrame:
    """Hashes found in more than one document, with the smallest id."""
    return (places.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
            .where("low < high").select("hash", "low"))


def _by_document(places: DataFrame) -> DataFrame:
    """A document's places in one row; there are at most as many as words."""
    return places.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, only_changed: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, text_hash`` per row of ``docs``, or
    only of those that lose words.

    ``kept`` holds the words that stay, joined by single spaces, and
    ``text_hash`` is ``xxhash64`` of the text as it was. Null, empty
    and blank texts have no words and give an empty text. Rows without an id
    are kept whole. Rows repeated under one id count as one document: they
    take nothing from each other and lose the same words.
    """
    repeated = _anchors(docs).groupBy("hash").count().where("count > 1").select("hash")
    anchors = stored(_anchors(docs, key_filter(repeated)))
    near = stored(_by_document(anchors.join(_shared(anchors), "hash")))
    texts = packed_texts(docs, key_filter(near.select("doc_id")))
    windows = stored(_windows(texts.join(near, "doc_id")))
    places = stored(_by_document(windows.join(_shared(windows), "hash").where("doc_id > low")))
    changed = key_filter(places.select("doc_id"))

    def cut(text: str | None, places: pa.Scalar | None) -> tuple[int, int, str, int]:
        words, n = words_of(text), 0
        total = len(words)
        if places is not None and places.is_valid:
            gone = _covered(_own(places, _tag(word_hashes(words))), WINDOW, total)
            n = int(gone.sum())
            words = [w for w, x in zip(words, gone.tolist()) if not x]
        # Spark's seed is 42.
        text_hash = xxhash.xxh64_intdigest((text or "").encode(), 42)
        return total, n, b" ".join(words).decode(), text_hash

    def rows(ids: pa.Array, found: list[tuple[int, int, str, int]]) -> pa.RecordBatch:
        n_words, n_removed, kept, hashes = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.string()), pa.array(np.array(hashes, np.uint64).view(np.int64))],
            names=["doc_id", "n_words", "n_removed", "kept", "text_hash"])

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unpacked(batch.column("packed"), batch.column("size"))
            yield rows(batch.column("doc_id"), list(map(cut, texts, batch.column("places"))))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~passing(changed.value, batch.column(0))))
            yield rows(batch.column(0), [cut(t.as_py(), None) for t in batch.column(1)])

    schema = "doc_id long, n_words long, n_removed long, kept string, text_hash long"
    joined = packed_texts(docs, changed).join(places, "doc_id", "inner" if only_changed else "left")
    out = joined.mapInArrow(shortened, schema)
    return out.where("n_removed > 0") if only_changed else out.unionByName(
        docs.select("doc_id", "text").mapInArrow(whole, schema))
