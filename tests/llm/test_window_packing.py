import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnscope.llm import window_packing
from returnscope.llm.window_packing import fill_windows, fullest, short_windows


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(window_packing.default_tokenizer())
    whole.encode_special_tokens = True
    with open(window_packing.default_tokenizer(), encoding="utf-8") as f:
        return whole, window_packing.ByteTokenizer(f.read())


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab's!?.,À×ÿé 1²\n\t\r\x1c\x1f\x85\xa0 　​日é😀<|>"), max_size=30))
def test_chunk_by_chunk_equals_the_whole_text(tokenizers, text):
    whole, by_chunk = tokenizers
    assert np.frombuffer(by_chunk.ids(text), "<u4").tolist() == \
        whole.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 3), min_size=1, max_size=5))
def test_choice_comes_closest_to_filling_the_window(counts):
    lengths = sorted(counts)
    chosen = fullest(lengths, counts, 16)
    assert chosen[lengths[-1]] >= 1 and all(n <= counts[length] for length, n in chosen.items())
    sums = (sum(map(int.__mul__, lengths, numbers)) for numbers in product(
        *(range(length == lengths[-1], counts[length] + 1) for length in lengths)))
    assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 16)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 200), max_size=40))
def test_windows_hold_every_token_once(sizes):
    pieces = [(doc, start, min(64, size - start)) for doc, size in enumerate(sizes)
              for start in range(0, size, 64)]
    windows, rest = fill_windows(pieces, 64)
    assert all(sum(length for _, _, length in window) == 64 for window in windows)
    short = short_windows(rest)
    lengths = [sum(length for _, _, length in window) for window in short]
    assert len(set(lengths)) == len(lengths) and all(n < 64 and n & (n - 1) == 0 for n in lengths)
    tokens = sorted((doc, at) for window in windows + short for doc, start, length in window
                    for at in range(start, start + length))
    assert tokens == [(doc, at) for doc, size in enumerate(sizes) for at in range(size)]


def test_documents_are_packed_whole_where_lengths_add_up():
    pieces = [(doc, 0, length) for doc, length in enumerate([40, 24, 30, 20, 14, 64, 10, 54])]
    windows, rest = fill_windows(pieces, 64)
    assert sorted(p for w in windows for p in w) == pieces and rest == []


def test_places_of_odd_documents(spark, tokenizers):
    whole, _ = tokenizers
    long = "Returned goods, item 4711!\n\n" * 3000
    texts = [(1, "a b c"), (2, None), (3, ""), (4, long), (4, long), (4, "other text"),
             (None, "no id"), (5, "x" * 20_000), (6, "<|endoftext|>")]
    docs = spark.createDataFrame([(i, t, "own", 9) for i, t in texts],
                                 "doc_id long, text string, start string, length int").coalesce(2)
    rows = window_packing.pack_documents(docs).collect()
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0
    ids = [(i, np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4"))
           for i, t in texts]
    assert sum(r.length for r in rows) == sum(len(own) for _, own in ids)
    for r in rows:
        assert any(i == r.doc_id and len(own) == r.doc_tokens and r.ids_crc32 == zlib.crc32(
            own[r.start:r.start + r.length].tobytes()) for i, own in ids)
    assert window_packing.pack_documents(docs.limit(0)).collect() == []
