"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks.

Texts are split by a pattern, and the bytes of each match are merged pair by
pair, lowest rank first and leftmost first within a rank. The next pair comes
from a rank queue: one bucket of positions per merge rank, and a bitmap of
two levels over the ranks in which find-first-set gives the lowest rank in
use. Positions that a merge has outdated stay in their bucket and are skipped
when they come up. A match of n bytes so costs about n steps, however long.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from returnscope.llm.worker_memory import remembered

# The split pattern that belongs to the rank files; \s is written out because
# the separators U+001C to U+001F are no white space here.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Chunks of text remembered per Python worker with their ids.
REMEMBERED_CHUNKS = 800_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._low = [0] * ((max(ranks.values()) >> 8) + 1)
        self._split = regex.compile(PATTERN).findall
        self._matches: dict[str, bytes] = {}
        self._chunks: dict[str, bytes | None] = {}

    def merge(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        rank_of, low = self._ranks.get, self._low
        if (whole := rank_of(data)) is not None:
            return [whole]
        n = len(data)
        after = list(range(1, n + 2))       # start of the part to the right
        before = list(range(-1, n))         # start of the part to the left
        # Rank of each part joined with the next one; entries of the queue
        # that no longer agree with it are outdated.
        joined = [rank_of(data[i:i + 2], -1) for i in range(n - 1)]
        joined += [-1, -1]
        # The queue: positions per rank, the ranks in use as bits of ``low``
        # (256 ranks a word) and the words in use as bits of ``top``.
        buckets: dict[int, list[int]] = {}
        top = 0
        for i, rank in enumerate(joined):
            if rank in buckets:
                buckets[rank].append(i)
            elif rank >= 0:
                buckets[rank] = [i]
                low[rank >> 8] |= 1 << (rank & 255)
                top |= 1 << (rank >> 8)
        while top:
            word = (top & -top).bit_length() - 1
            bits = low[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                low[word] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if joined[i] != rank:
                continue
            middle = after[i]
            after[i] = right = after[middle]
            before[right] = i
            joined[middle] = -1
            pairs = [(i, after[right])] if right < n else []
            if before[i] >= 0:
                pairs.append((before[i], right))
            joined[i] = -1
            for j, stop in pairs:
                joined[j] = new = rank_of(data[j:stop], -1)
                if new in buckets:
                    heappush(buckets[new], j)
                elif new >= 0:
                    buckets[new] = [j]
                    low[new >> 8] |= 1 << (new & 255)
                    top |= 1 << (new >> 8)
        ids, i = [], 0
        while i < n:
            ids.append(self._ranks[data[i:after[i]]])
            i = after[i]
        return ids

    def _ids(self, text: str) -> bytes:
        known, out = self._matches, []
        for match in self._split(text):
            ids = known.get(match)
            if ids is None:
                ids = np.array(self.merge(match.encode()), "<i4").tobytes()
                if len(match) <= 100:
                    known[match] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers.

        No match goes on from other characters into white space, so a text
        can be cut before any single space and each chunk be looked up whole.
        A chunk that is empty or ends in white space runs into the next one;
        a text with such chunks is split as a whole.
        """
        if len(self._chunks) > REMEMBERED_CHUNKS or len(self._matches) > REMEMBERED_CHUNKS:
            self._chunks.clear()
            self._matches.clear()
        known, out, first = self._chunks, [], True
        for chunk in text.split(" "):
            if first:
                first = False
                if not chunk or chunk[-1].isspace():
                    return self._ids(text)
                out.append(self._ids(chunk))
                continue
            try:
                ids = known[chunk]
            except KeyError:
                ids = None if not chunk or chunk[-1].isspace() else self._ids(" " + chunk)
                if len(chunk) <= 100:
                    known[chunk] = ids
            if ids is None:
                return self._ids(text)
            out.append(ids)
        return b"".join(out)


def _worker_coder(data: bytes) -> ByteBpe:
    """One coder per Python worker, kept between tasks."""
    return remembered(("byte bpe", hash(data)), lambda: ByteBpe(read_ranks(data)))


def _ranks_file(df: DataFrame, ranks_file: str | None):
    with open(ranks_file or default_ranks(), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


# Rows handled at a time, so that a batch of long texts needs little memory.
STEP = 500


def encode(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document, one row per
    row; null and empty texts have no ids. Strings that name special tokens
    are ordinary text."""
    data = _ranks_file(docs, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_coder(data.value)
        for whole in batches:
            for start in range(0, whole.num_rows, STEP):
                batch = whole.slice(start, STEP)
                parts = [coder.encode(t.as_py() or "") for t in batch.column(1)]
                offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])])
                ids = pa.array(np.frombuffer(b"".join(parts), "<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)],
                    names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(coded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for.

    Null ids give null bytes; an id outside the vocabulary is an error."""
    data = _ranks_file(coded, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(data.value)
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.binary())
        for whole in batches:
            for start in range(0, whole.num_rows, STEP):
                batch = whole.slice(start, STEP)
                ids = batch.column(1)
                taken = vocabulary.take(ids.flatten())
                if taken.null_count:
                    raise ValueError("an id is not in the vocabulary")
                ends = np.frombuffer(taken.buffers()[1], "<i4", len(taken) + 1) if len(taken) \
                    else np.zeros(1, "<i4")
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                cuts = ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
                text = (taken.buffers()[2] if len(taken) else None) or pa.py_buffer(b"")
                decoded = pa.Array.from_buffers(
                    pa.binary(), len(batch),
                    [pa.array(ids.is_valid()).buffers()[1] if ids.null_count else None,
                     pa.py_buffer(np.ascontiguousarray(cuts, "<i4")), text])
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded],
                                                 names=["doc_id", "ids", "decoded"])

    return coded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, ids array<int>, decoded binary")
