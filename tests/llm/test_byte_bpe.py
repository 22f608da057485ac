import base64

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from returnscope.llm import byte_bpe

LIBRARY_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                   r"|\s+(?!\S)|\s+")


@pytest.fixture(scope="module")
def ranks():
    with open(byte_bpe.default_ranks(), "rb") as f:
        return byte_bpe.read_ranks(f.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=LIBRARY_PATTERN, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


@pytest.fixture(scope="module")
def coder(ranks):
    return byte_bpe.ByteBpe(ranks)


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("abthe  c\n\t\x1c\x85é日1²'s!_-.😀 ​ "), max_size=60))
def test_same_ids_as_the_library(coder, library, text):
    assert np.frombuffer(coder.encode(text), "<i4").tolist() == library(text)


@pytest.mark.parametrize("text", ["a" * 20_000, "abab" * 5_000, "é" * 5_000, " " * 3_000])
def test_very_long_matches(coder, library, text):
    assert np.frombuffer(coder.encode(text), "<i4").tolist() == library(text)


def test_round_trip_on_spark(spark, library):
    texts = [None, "", " ", "Ça va?\n\nÇa va. ", "Ça va?\n\nÇa va. ", "x" * 5000 + " end"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids int")
    rows = byte_bpe.decode(byte_bpe.encode(docs)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0))).count() == 0


def test_rank_file_lines():
    lines = base64.b64encode(b"ab") + b" 7\n\n" + base64.b64encode(b"\x00") + b" 0\n"
    assert byte_bpe.read_ranks(lines) == {b"ab": 7, b"\x00": 0}
