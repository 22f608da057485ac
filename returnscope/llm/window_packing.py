"""Pack tokenised documents into windows with hardly any padding.

Minimum bin slack: the next window takes the longest piece that is left and
those other ones that come closest to filling it. They are found by dynamic
programming over sums of lengths, a bitset of ``capacity`` bits per step, and
read off backwards as a number of pieces per length. Documents stay whole as
long as lengths add up; only what cannot fill a window exactly is cut.

Every task packs the documents it reads, so nothing is shuffled. It holds the
tokens of about ``HELD_TOKENS`` at a time; what does not fill a window goes on
to the next ones. The last tokens of a task, fewer than ``capacity``, go to
short windows whose lengths are powers of two and need no padding either.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from returnscope.llm.worker_memory import remembered

CAPACITY = 1024
END_OF_DOCUMENT = 0
HELD_TOKENS = 4_000_000
# Chunks of text remembered per Python worker, each with its token ids, and the
# longest one (about 120 MB).
REMEMBERED_CHUNKS = 500_000
LONGEST_CHUNK = 60
STEP = 500

# White space as the tokenizer knows it, with the characters up to the next
# one. It never joins such a chunk with the white space that follows.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+").findall
# A word of Latin letters, perhaps with a line break before or signs after it.
# The tokenizer splits these off, so such words can be merged many at once, which
# is several times as fast.
PLAIN_CHUNK = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch

PLACED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

# A document's number in the task, the tokens before the piece, its length.
Piece = tuple[int, int, int]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteTokenizer:
    """Token ids of texts; those of chunks looked up before are remembered."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        from returnscope.llm.word_merges import WordMerges

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = WordMerges(self._tokenizer, definition)
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}

    def _part(self, text: str) -> bytes:
        """The ids of signs, a line break or a chunk of another kind."""
        ids = self._parts.get(text)
        if ids is None:
            ids = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            if len(text) <= 3 and len(self._parts) < REMEMBERED_CHUNKS:
                self._parts[text] = ids
        return ids

    def _merged(self, chunks: set[str]) -> dict[str, bytes]:
        """The ids of each chunk."""
        plain = [found for found in map(PLAIN_CHUNK, chunks) if found]
        out = {}
        for found, ids in zip(plain, self._merges.ids([found[2] for found in plain])):
            line, _, signs = found.groups()
            if line or signs:
                ids = self._part(line) + ids + self._part(signs)
            out[found[0]] = ids
        if len(plain) < len(chunks):
            out.update((chunk, self._part(chunk)) for chunk in chunks if chunk not in out)
        return out

    def ids(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit numbers."""
        chunks = CHUNKS(text)
        found = list(map(self._known.get, chunks))
        if None in found:
            new = self._merged({chunk for chunk, ids in zip(chunks, found) if ids is None})
            found = [new[chunk] if ids is None else ids for chunk, ids in zip(chunks, found)]
            if len(self._known) > REMEMBERED_CHUNKS:
                self._known.clear()
            self._known.update((c, ids) for c, ids in new.items() if len(c) <= LONGEST_CHUNK)
        return b"".join(found)


def fullest(lengths: list[int], counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window best, the longest included.

    ``lengths`` are the different ones in ascending order, ``counts`` says how
    many there are of each."""
    longest = lengths[-1]
    room = capacity - longest
    sums, within = 1, (1 << (room + 1)) - 1
    steps = []
    for length in reversed(lengths):
        left = min(counts[length] - (length == longest), room // length)
        part = 1
        while left > 0 and not sums >> room & 1:
            part = min(part, left)
            steps.append((length, part, sums))
            sums |= sums << length * part & within
            left -= part
            part *= 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    chosen = {longest: 1}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


def fill_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of ``pieces`` and the rest, fewer than ``capacity`` tokens."""
    windows, by_length = [], {}
    for piece in pieces:
        by_length.setdefault(piece[2], []).append(piece)
    windows += [[piece] for piece in by_length.pop(capacity, [])]
    lengths = sorted(by_length)
    left = sum(length * len(own) for length, own in by_length.items())

    def take(length: int) -> Piece:
        own = by_length[length]
        piece = own.pop()
        if not own:
            del by_length[length]
            lengths.remove(length)
        return piece

    while left >= capacity:
        counts = {length: len(own) for length, own in by_length.items()}
        chosen = fullest(lengths, counts, capacity)
        gap = capacity - sum(length * n for length, n in chosen.items())
        # The same choice serves as long as there are pieces for it.
        times = 1 if gap else min(counts[length] // n for length, n in chosen.items())
        for _ in range(times):
            window = [take(length) for length, n in chosen.items() for _ in range(n)]
            if gap:
                # All that is left is longer than the gap, or it would be in it.
                doc, start, length = take(lengths[-1])
                window.append((doc, start, gap))
                rest = (doc, start + gap, length - gap)
                if rest[2] not in by_length:
                    insort(lengths, rest[2])
                by_length.setdefault(rest[2], []).append(rest)
            windows.append(window)
        left -= times * capacity
    return windows, [piece for length in lengths for piece in by_length[length]]


def short_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows for a rest, each as long as a power of two."""
    windows, waiting = [], pieces[::-1]
    left = sum(length for _, _, length in pieces)
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        windows.append([])
        while room:
            doc, start, length = waiting.pop()
            if length > room:
                waiting.append((doc, start + room, length - room))
                length = room
            windows[-1].append((doc, start, length))
            room -= length
    return windows


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``.

    ``start`` is the number of the document's tokens before the piece,
    ``ids_crc32`` the checksum of its ids as little-endian 32-bit numbers. A
    document ends with ``end_id``, so null and empty texts are one token long.
    Repeated rows are packed each for itself, under the same ``doc_id``; other
    columns are not read. An empty table gives no rows. ``capacity`` is a power
    of two.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = remembered(("byte tokenizer", hash(definition.value)),
                               lambda: ByteTokenizer(definition.value))
        sequence = TaskContext.get().partitionId() << 32
        ids: dict[int, tuple[int | None, bytes]] = {}
        waiting: list[Piece] = []
        held = number = 0

        def placed(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for at in range(0, len(windows), 5_000):
                rows = []
                for window in windows[at:at + 5_000]:
                    offset = 0
                    for doc, start, length in window:
                        doc_id, own = ids[doc]
                        crc = zlib.crc32(own[4 * start:4 * (start + length)])
                        rows.append((doc_id, start, length, crc, len(own) // 4, sequence, offset))
                        offset += length
                    sequence += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    names=[field.split()[0] for field in PLACED.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    own = tokenizer.ids(text.as_py() or "") + end
                    size = len(own) // 4
                    ids[number] = doc_id, own
                    waiting += [(number, start, min(capacity, size - start))
                                for start in range(0, size, capacity)]
                    number += 1
                    held += size
                if held >= HELD_TOKENS:
                    windows, waiting = fill_windows(waiting, capacity)
                    yield from placed(windows)
                    ids = {doc: ids[doc] for doc, _, _ in waiting}
                    held = 0
        windows, waiting = fill_windows(waiting, capacity)
        yield from placed(windows + short_windows(waiting))

    return docs.select("doc_id", "text").mapInArrow(run, PLACED)
