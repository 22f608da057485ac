"""Words merged together have the ids that the tokenizer gives each of them."""

import json
import time

import pytest
from tokenizers import Tokenizer

from returnscope.llm import packing, window_packing
from returnscope.llm.word_merges import WordMerges


@pytest.fixture(scope="module", params=[packing.default_tokenizer, window_packing.default_tokenizer])
def definition(request):
    with open(request.param(), encoding="utf-8") as f:
        return f.read()


# Made-up words: known whole, in parts and not at all.
WORDS = ["the", "a", "straße", "éaiçàÿ", "zzzqxj", "x" * 700, "internationalisation", "the"]


def test_ids_of_words(definition):
    tokenizer = Tokenizer.from_str(definition)
    want = [tokenizer.encode(w, add_special_tokens=False).ids for w in WORDS]
    got = WordMerges(tokenizer, definition).ids(WORDS)
    assert [memoryview(ids).cast("I").tolist() for ids in got] == want
    assert WordMerges(tokenizer, definition).ids([]) == []


def test_tokens_numbered_in_another_order(definition):
    changed = json.loads(definition)
    vocab = changed["model"]["vocab"]
    last = len(vocab) - 1
    changed["model"]["vocab"] = {t: last - i for t, i in vocab.items()}
    changed["added_tokens"] = []
    changed["post_processor"] = None
    text = json.dumps(changed)
    tokenizer = Tokenizer.from_str(text)
    got = WordMerges(tokenizer, text).ids(WORDS)
    assert [memoryview(ids).cast("I").tolist() for ids in got] == [
        tokenizer.encode(w, add_special_tokens=False).ids for w in WORDS]


def test_new_words_cost_less_than_one_call_each(definition):
    tokenizer = Tokenizer.from_str(definition)
    merges = WordMerges(tokenizer, definition)
    letters = "abcdefghij"
    words = [f"{a}{b}{c}{d}ation" for a in letters for b in letters for c in letters for d in letters]

    def seconds(work) -> float:
        took = []
        for _ in range(3):
            began = time.process_time()
            work()
            took.append(time.process_time() - began)
        return min(took)

    assert seconds(lambda: merges.ids(words)) < seconds(
        lambda: [[t.id for t in tokenizer.model.tokenize(w)] for w in words])
