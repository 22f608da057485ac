import os
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnscope.llm import packing

SCHEMA = "doc_id long, text string, piece string"


@pytest.fixture(scope="module")
def whole():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        return packing.WordTokenizer(f.read())


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab É é ßÿçÅ é µİΣσ.,'s-1²½\n\t\x1c\x85  日_😀<|>"), max_size=40))
def test_word_by_word_equals_the_whole_text(whole, by_word, text):
    assert np.frombuffer(by_word.ids(text), "<u4").tolist() == whole(text)


def test_special_token_names_are_text(whole, by_word):
    ids = np.frombuffer(by_word.ids("x <|endoftext|> y"), "<u4").tolist()
    assert ids == whole("x <|endoftext|> y") and max(ids) < 49406


# Made-up texts of words that never come again: short ones, and long ones as in
# scripts without blanks.
@pytest.mark.parametrize("texts, most_mb", [
    ([" ".join(f"{i:x}q{n:x}" for i in range(7_000)) for n in range(60)], 55),
    ([" ".join(f"{n}x{i}" * 1_000 for i in range(10)) for n in range(100, 130)], 3),
], ids=["short", "long"])
def test_remembered_words_take_little_memory(texts, most_mb):
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    tracemalloc.start()
    try:
        for text in texts:
            tokenizer.ids(text)
        assert tracemalloc.get_traced_memory()[0] < most_mb * 1_000_000
    finally:
        tracemalloc.stop()


def test_words_are_the_same_after_some_were_forgotten(whole, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 4)
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    for text in ["one two, three", "four five six", "one six seven " + "long" * 40, "two long one"] * 2:
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == whole(text)


def test_pieces_and_sequences(spark, whole):
    texts = [None, "", "One, two.", "One, two.", "word " * 25, "a b c d e f g h"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = packing.pack_documents(docs, capacity=10).collect()
    for doc_id, text in enumerate(texts):
        ids = whole(text or "") + [1]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 10))
        for r in own:
            part = ids[r.start:r.start + 10]
            assert r.length == len(part)
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 10
    assert len(filled) == -(-sum(r.length for r in rows) // 10)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=200))
def test_placement_is_gapless_and_dense(lengths):
    sizes = np.array(lengths, np.int64)
    sequence, offset = packing.place(sizes, 50)
    ends = {}
    for s, o, n in sorted(zip(sequence, offset, sizes)):
        assert o == ends.get(s, 0)
        ends[s] = o + n
    assert all(e <= 50 for e in ends.values())
    # At most one sequence can stay half empty: its contents would fit elsewhere.
    assert sum(e <= 25 for e in ends.values()) <= 1


def test_many_lengths_need_hardly_more_than_the_bound():
    sizes = np.random.default_rng(5).integers(1, 4097, 5000)
    sequence, _ = packing.place(sizes)
    assert sequence.max() + 1 <= 1.03 * sizes.sum() / 4096


def test_folder_of_tokenizers_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
