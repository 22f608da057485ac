"""64-bit hashes of words and of runs of words, computed a document at a time."""

from __future__ import annotations

import numpy as np
import xxhash

from returnscope.llm.worker_memory import remembered

# Words remembered per Python worker, each with its hash (about 45 MB).
REMEMBERED_WORDS = 250_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SECOND = np.uint64(0xBF58476D1CE4E5B9)
# Bytes whose words are hashed at a time.
BLOCK = 1 << 17


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space (space and U+0009 to U+000D)."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    known = remembered("word hashes", dict)
    try:
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    except KeyError:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.update((w, xxhash.xxh3_64_intdigest(w)) for w in set(words) if w not in known)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * SECOND
    return x ^ (x >> np.uint64(29))


def _scattered(numbers: np.ndarray) -> np.ndarray:
    """A fixed odd 64-bit number for each number."""
    return _mix(_mix((numbers.astype(np.uint64) + np.uint64(1)) * FACTOR) * FACTOR) | np.uint64(1)


# Per byte: 0 for ASCII white space, which ends words; upper-case letters count as lower-case.
_VALUES = _scattered(np.frombuffer(bytes(range(256)).lower(), np.uint8))
_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_PLACES = _scattered(np.arange(256, 4352))


def lower_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, ASCII letters lower-cased, and where
    each text's words begin and the last one's end.

    A word's hash is the sum of its bytes' numbers, each times one for its place."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    hashes, begins, start = [], [], 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        while _VALUES[data[end - 1]]:       # up to the end of a word
            end += 1
        values = _VALUES[data[start:end]]
        inside = values != 0
        at = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if len(at):
            values = values[at[0]:]
            place = np.arange(len(values)) - np.repeat(at - at[0], np.diff(np.append(at, end - start)))
            most = int(place.max())
            places = _PLACES if most < len(_PLACES) else _scattered(np.arange(256, most + 257))
            hashes.append(_mix(np.add.reduceat(values * places[place], at - at[0])))
            begins.append(at + start)
        start = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), first)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, in order.

    Runs are put together from runs of half the length, so the work per word
    grows with the logarithm of ``length`` only. Fewer words give no run.
    """
    if len(hashes) < length:
        return hashes[:0]
    done, out = 0, None
    power, size = hashes, 1
    while True:
        if length & size:
            out = power if out is None else _join(out, power[done:])
            done += size
        if done == length:
            return _mix(out[:len(hashes) - length + 1] + np.uint64(length))
        power, size = _join(power, power[size:]), 2 * size


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = min(len(left), len(right))
    return _mix(left[:n] * FACTOR + right[:n])
