"""How the operators cut a text into words, and 64-bit fingerprints of words and word shingles.

Case folding touches only A-Z, and words are cut on the UTF-8 bytes, so the result does not depend on a
Unicode version. Null counts as the empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

#: Bytes that belong to an alphanumeric word stay, all others become a space: 0-9, a-z and everything beyond ASCII.
ALPHANUMERIC = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Words that one task remembers the fingerprint of before it starts over.
REMEMBERED = 500_000
#: Bytes of text whose shingles are computed together, unless one text alone has more.
TOGETHER = 1 << 18


def alphanumeric_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(ALPHANUMERIC).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, punctuation included."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """Word to 64-bit fingerprint; fills itself and starts over when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: What each byte adds to its word's fingerprint: capitals as much as small letters, white space nothing.
TERMS = mix(np.arange(1, 257, dtype=np.uint64))
TERMS[65:91] = TERMS[97:123]
TERMS[[*range(9, 14), 32]] = 0


def word_prints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts, prints`` of the words between white space in ``data``: a sum over bytes, each weighted by its place in the word."""
    terms = TERMS[data]
    inside = terms != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside])[:-1])
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weights = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64) << np.uint64(8))
    return starts, mix(np.add.reduceat(terms[starts[0] :] * weights[place], starts - starts[0]))


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every ``size`` consecutive words, in order."""
    n = max(0, len(words) - size + 1) if size else 0
    x = mix(words[:n] + np.uint64(size))
    for k in range(1, size):
        x = mix(x * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n])
    return x


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct fingerprints of ``size`` consecutive words, cut at white space.

    Fewer words give one shingle, none give none.
    """

    def sets(part: list[bytes]) -> Iterator[np.ndarray]:
        starts, words = word_prints(np.frombuffer(b"".join(t + b" " for t in part), np.uint8))
        windows, first = _windows(words, size), 0
        for end in np.searchsorted(starts, np.cumsum([len(t) + 1 for t in part])).tolist():
            own = end - first
            yield _distinct(windows[first : end - size + 1] if own >= size else _windows(words[first:end], own))
            first = end

    part, held = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(part[-1])
        if held >= TOGETHER:
            yield from sets(part)
            part, held = [], 0
    if part:
        yield from sets(part)
