"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most ``capacity`` tokens and every piece
is placed by the sum-of-squares rule: among the open sequences it fits into,
it goes where the sum of squared counts of open sequences per remaining gap
becomes smallest, which keeps all gap sizes in supply. Pieces are placed
largest first and a new sequence is opened only when no open one fits.

Spark deals the pieces evenly to groups of about ``group_rows`` rows and each
group is packed by itself, so work and memory per task stay the same at any
size; a group leaves at most a few unfilled sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.stored import stored
from returnscope.llm.worker_memory import remembered

CAPACITY = 4096
END_OF_DOCUMENT = 1
GROUP_ROWS = 50_000
# Words remembered per Python worker, each with its token ids, and the longest
# one in bytes (about 50 MB). Scripts without blanks have words of any length.
REMEMBERED_WORDS = 250_000
LONGEST_WORD = 60
# Bytes of token ids that a worker hands on at a time.
HELD_BYTES = 4_000_000

# Words of Latin letters, perhaps with signs after them. The tokenizer's
# normalisation only lower-cases them and it splits off the signs, so they can
# be merged many at once, which is several times as fast.
PLAIN_WORD = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins across spaces.

    The ids of blank-separated words are remembered, so most words of a text
    cost one lookup.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        from returnscope.llm.word_merges import WordMerges

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._merges = WordMerges(self._tokenizer, definition)
        self._signs = {"": b""}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _sign(self, signs: str) -> bytes:
        ids = self._signs.get(signs)
        if ids is None:
            ids = self._encode([signs])[0]
            if len(signs) <= 3:
                self._signs[signs] = ids
        return ids

    def _merged(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each word."""
        plain, letters, signs, other = [], [], [], []
        for word, text in zip(words, b"\n".join(words).decode().lower().split("\n")):
            if parts := PLAIN_WORD(text):
                start, end = parts.groups()
                plain.append(word)
                letters.append(start)
                signs.append(self._sign(end) if end else b"")
            else:
                other.append(word)
        out = dict(zip(plain, map(bytes.__add__, self._merges.ids(letters), signs)))
        for start in range(0, len(other), 10_000):
            part = other[start:start + 10_000]
            out.update(zip(part, self._encode([w.decode() for w in part])))
        return out

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        # bytes.split() parts at ASCII white space only, and the tokenizer
        # lower-cases, so lower-casing ASCII letters first changes no id.
        words = text.encode().lower().split()
        found = list(map(self._known.get, words))
        if None in found:
            new = self._merged({word for word, ids in zip(words, found) if ids is None})
            found = [new[word] if ids is None else ids for word, ids in zip(words, found)]
            if len(self._known) > REMEMBERED_WORDS:
                # Those met first are the most frequent ones, by and large.
                self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
            self._known.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST_WORD)
        return b"".join(found)


def _worker_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return remembered(("tokenizer", hash(definition)), lambda: WordTokenizer(definition))


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: ``piece`` counts from 0,
    ``start`` is the number of the document's tokens before the piece and
    ``ids`` holds little-endian unsigned 32-bit numbers. Each document ends
    with ``end_id``, so null and empty texts give one piece of length 1.
    Repeated rows give repeated pieces.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > HELD_BYTES:
                    yield _pieces_batch(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), types)],
        names=["doc_id", "piece", "start", "length", "ids"])


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing of one group: the sequence number and the offset
    in it of each length. Lengths lie between 1 and ``capacity``; equal ones
    are taken in the given order."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1)          # open sequences per gap
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        open_now = count[size:capacity]
        # Half the change of the sum of squares when a gap g becomes g - size;
        # a sequence that is filled up leaves the count altogether.
        change = np.where(open_now > 0, count[:capacity - size] - open_now + 1, np.inf)
        if len(change) and open_now[0] > 0:
            change[0] = 0.5 - open_now[0]
        best = int(change.argmin()) if len(change) else 0
        if not len(change) or change[best] == np.inf:
            number, gap, made = made, capacity, made + 1
        else:
            gap = size + best
            number = members[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            members[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to rows with a ``length``.

    All other columns are kept, but for existing ones of these two names; they
    pass through the shuffle, so callers drop wide ones first. The pieces of a
    sequence follow each other without a gap from offset 0. An empty table
    gives an empty result; a length outside 1..``capacity`` is an error.
    """
    rows = stored(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-rows.count() // group_rows))
    at = rows.columns.index("length")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        group = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if group is None or not group.num_rows:
            return
        lengths = group.column(at).to_numpy().astype(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"piece lengths must lie between 1 and {capacity}")
        sequence, offset = place(lengths, capacity)
        first = TaskContext.get().partitionId() << 32
        out = group.append_column("sequence_id", pa.array(sequence + first))
        yield from out.append_column("offset", pa.array(offset)).to_batches()

    return rows.repartition(groups).mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
