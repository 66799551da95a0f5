"""Words of a batch of texts as arrays, for passes that look at every word of a corpus.

Texts are handled as UTF-8 bytes. A word is a run of ASCII letters, digits and
bytes above 127; letters A-Z count as a-z. Words are hashed with a polynomial
over their bytes, and word sequences with a second one over the word hashes,
so equal sequences always have equal hashes. Unequal ones may collide; callers
confirm matches on the bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_WORD = np.zeros(256, bool)
for first, last in (("0", "9"), ("A", "Z"), ("a", "z"), ("\x80", "\xff")):
    IS_WORD[ord(first) : ord(last) + 1] = True

#: Word bytes as they count, all others as blanks.
SPACED = np.where(IS_WORD, LOWER, ord(" ")).astype(np.uint8).tobytes()


def plain_words(text: str | None) -> list[bytes]:
    """The words of one text, in order."""
    return text.encode().translate(SPACED).split() if text else []


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of ``n_texts`` texts: lower-case bytes, byte range, text number and hash of each word."""

    n_texts: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def sequence_hash(self, first: np.ndarray | slice, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each position in ``first`` on."""
        power = powers(WORD_BASE, n)
        if isinstance(first, slice):
            return sum((self.hash[j : len(self.hash) - n + 1 + j] * power[j] for j in range(n)), np.uint64(0))
        return sum((self.hash[first + j] * power[j] for j in range(n)), np.uint64(0))

    def phrase(self, first: int, n: int) -> bytes:
        """``n`` words from ``first`` on, with one blank between them."""
        return b" ".join(self.data[self.start[i] : self.end[i]].tobytes() for i in range(first, first + n))


def words_of(texts: pa.Array) -> Words:
    """The words of all ``texts``; a NULL text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    borders = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    low, high = (int(borders[0]), int(borders[-1])) if len(texts) else (0, 0)
    borders = borders - low
    raw = np.frombuffer(texts.buffers()[2], np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
    inside = IS_WORD[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = borders[:-1][np.diff(borders) > 0]
    opens[first] = inside[first]
    closes = np.zeros(len(raw), bool)
    closes[:-1] = inside[:-1] & (~inside[1:] | opens[1:])
    closes[-1:] = inside[-1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    data = LOWER[raw]
    text = np.searchsorted(borders, start, side="right") - 1
    if not len(start):
        return Words(len(texts), data, start, end, text, np.zeros(0, np.uint64))
    length = end - start
    place = np.flatnonzero(inside)
    at = place - np.repeat(start, length)
    terms = (data[place].astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, int(length.max()))[at]
    hashes = np.add.reduceat(terms, np.cumsum(length) - length)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * WORD_BASE
    return Words(len(texts), data, start, end, text, hashes ^ (hashes >> np.uint64(32)))


def slices(texts: pa.Array, most_bytes: int = 1 << 21):
    """``texts`` in slices of about ``most_bytes``; a longer text is a slice of its own."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
    begin = 0
    while begin < len(texts):
        done = int(sizes[begin - 1]) if begin else 0
        stop = max(begin + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield texts.slice(begin, stop - begin)
        begin = stop
