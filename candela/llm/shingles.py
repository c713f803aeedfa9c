"""Five-word shingle sets of texts as arrays of 64-bit keys, computed for a whole batch at once.

A text's words are the runs of characters other than ASCII white space, with
A-Z lower-cased. Its set holds one key per distinct run of five words; a text
of one to four words has its whole sequence as its only shingle, and a text
without words has the empty set. Keys are 64-bit hashes of the words' UTF-8
bytes, the same in every process.
"""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5
_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: One random 64-bit value per byte, equal for a capital and its small letter.
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_keys(data: np.ndarray, separator: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in the bytes ``data``; ``separator`` flags the bytes between words."""
    between = separator[data]
    edge = np.flatnonzero(np.diff(between, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    # Within a word, byte k counts with the k-th power of an odd constant, so order matters.
    longest = int((ends - starts).max())
    powers = np.full(longest, _ODD, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    owner = np.repeat(starts, np.diff(np.append(starts, len(data))))
    place = np.minimum(np.arange(starts[0], len(data)) - owner, longest - 1)
    value = _BYTE[data]
    value[between] = 0
    value[starts[0] :] *= powers[place]
    return starts, mix(np.add.reduceat(value, starts) + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle keys of each text, in the order of ``texts``."""
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    starts, words = word_keys(data)
    last = np.searchsorted(starts, ends)
    first = np.concatenate([[0], last[:-1]]).astype(np.int64)
    runs = words
    if len(words) >= WORDS_PER_SHINGLE:
        runs = words[: len(words) - WORDS_PER_SHINGLE + 1].copy()
        for k in range(1, WORDS_PER_SHINGLE):
            runs = mix(runs) + words[k : k + len(runs)]
        runs = mix(runs)
    sets = []
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        if b - a >= WORDS_PER_SHINGLE:
            s = np.sort(runs[a : b - WORDS_PER_SHINGLE + 1])
            sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            h = np.uint64(b - a)
            for w in words[a:b]:
                h = mix(np.array([h], np.uint64) + w)[0]
            sets.append(np.array([h], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
