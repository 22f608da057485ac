"""Token ids of many words in one call, by the merges of a byte-level tokenizer.

Calling a tokenizer for single words costs several times what the merging does.
So the words go to the BPE coder as lines of one text and their ids are cut apart
again. That coder joins neighbours by the rank of what they give, whereas the
tokenizer looks up the pair. Both do the same if tokens are numbered in the order
of the merges and each is the encoding of its own text; otherwise the
tokenizer's model is asked for each word.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE

_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Byte-level vocabularies spell each byte as a printable character.
SPELLING = {byte: chr(byte) for byte in _PRINTED} | {
    byte: chr(256 + i) for i, byte in enumerate(sorted({*range(256)} - {*_PRINTED}))}


class WordMerges:
    def __init__(self, tokenizer: Tokenizer, definition: str):
        model = json.loads(definition)["model"]
        self._model, self._coder = tokenizer.model, None
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if not self._in_order(model["vocab"], merges, suffix):
            return
        # A line's end is part of its last token where words have a suffix.
        byte_of = {char: byte for byte, char in SPELLING.items()}
        ranks = {bytes(map(byte_of.__getitem__, token.removesuffix(suffix)))
                 + (b"\n" if suffix and token.endswith(suffix) else b""): number
                 for token, number in model["vocab"].items()}
        self._coder = tiktoken.Encoding("words", pat_str=r"[^\n]+\n" if suffix else r"[^\n]+|\n",
                                        mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(ranks.values()) + 1, bool)
        self._ends[[n for token, n in ranks.items() if token.endswith(b"\n")]] = True
        self._kept = 1 if suffix else 0     # ids of a line's end that belong to the word

    def _in_order(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str) -> bool:
        first = len(vocab) - len(merges)
        inner = BPE(vocab, merges).tokenize if suffix else self._model.tokenize
        for number, pair in enumerate(merges, first):
            token = "".join(pair)
            if suffix and token.endswith(suffix):
                found = self._model.tokenize(token.removesuffix(suffix))
            else:
                found = inner(token)
            if vocab.get(token) != number or [t.id for t in found] != [number]:
                return False
        return True

    def ids(self, words: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each word. Words are not empty and
        have no line breaks, and the tokenizer would not split them."""
        if not words:
            return []
        if self._coder is None:
            spelled = ("".join(map(SPELLING.__getitem__, word.encode())) for word in words)
            return [np.array([t.id for t in self._model.tokenize(s)], "<u4").tobytes()
                    for s in spelled]
        found = self._coder.encode_to_numpy("\n".join([*words, ""]))
        ends = np.flatnonzero(self._ends[found])
        starts = np.append(0, ends[:-1] + 1) * 4
        data = found.astype("<u4", copy=False).tobytes()
        return [data[a:b] for a, b in zip(starts.tolist(), ((ends + self._kept) * 4).tolist())]
