"""Vectorised word and shingle hashing over Arrow text columns.

A word is a maximal run of bytes other than space and the control characters
9 to 13, or other than punctuation too; A-Z count as a-z. All bytes of a batch are hashed at once, so no Python
code runs per word. Hashes have 64 bits; two different words, or shingles, of a
corpus are taken as equal with a probability of about n * n / 2**65.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_STEP = 1 << 16
#: Bytes hashed at a time; bounds the working memory of a task to some ten times this.
CHUNK_BYTES = 4 << 20
_TEXTS = 4096  # so that a text's position in a chunk has 12 bits


def _codes(folded: bool) -> np.ndarray:
    codes = np.random.default_rng(20_240_613).integers(1, 1 << 63, 256, dtype=np.uint64)
    if folded:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: A random number for each byte, for span_hashes(); FOLDED has the same for A-Z as for a-z.
EXACT, FOLDED = _codes(False), _codes(True)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes between words, for hash_words(): white space alone, or punctuation and control characters too.
SPACES, MARKS = _SPACE, np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)
_UP_FAR, _DOWN_FAR = (_powers(pow(b, _STEP, 1 << 64), 1 << 15) for b in (_BASE, _INVERSE))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads them evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts: hashes, byte spans in `data`, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # one more than there are texts
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of(self) -> np.ndarray:
        """The text, by position, that each word is in."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


def text_slices(texts: pa.Array, most: int = CHUNK_BYTES):
    """(first, end) of runs of up to 4,096 texts with at most `most` bytes, or one longer text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        end = min(end, first + _TEXTS)
        yield first, end
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins (one more than there are texts); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal spans wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    for at in range(0, n, _STEP):  # sum of code * base ** position up to each byte
        part = data[at:at + _STEP]
        np.cumsum(codes[part] * (_UP[:len(part)] * _UP_FAR[at // _STEP]), out=sums[at + 1:at + 1 + len(part)])
        sums[at + 1:at + 1 + len(part)] += sums[at]
    down = _DOWN[starts % _STEP] * _DOWN_FAR[starts // _STEP]
    return mixed((sums[ends] - sums[starts]) * down)


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin and end: Chinese, Japanese, Thai, Lao, Khmer, Burmese."""
    at = np.flatnonzero(data >= 0xE0)
    lead, then = data[at], data[np.minimum(at + 1, len(data) - 1)]
    three = ((lead >= 0xE3) & (lead <= 0xE9)) | ((lead == 0xE0) & (then >= 0xB8) & (then <= 0xBB))
    three |= (lead == 0xE1) & (((then >= 0x80) & (then <= 0x81)) | (then == 0x9E) | (then == 0x9F))
    four = (lead == 0xF0) & (then >= 0xA0) & (then <= 0xB3)
    return np.unique(np.concatenate([at[three], at[three] + 3, at[four], at[four] + 4]))


def hash_words(texts: pa.Array, between: np.ndarray = SPACES, characters: bool = False) -> Words:
    """Every word of the texts; null and empty texts have none.

    With `characters` each character of a script without spaces is a word.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = np.append(offsets, _unspaced(data)) if characters else offsets
    cut = cut[(cut > 0) & (cut < n)]  # a word ends where its text ends
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(span_hashes(data, starts, ends, FOLDED), starts, ends,
                 np.searchsorted(starts, offsets), data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 4,096 texts as 52-bit hashes, ordered by text, and each text's first one.

    A text with fewer than `size` words has its whole sequence as its only shingle; one
    without words has none.
    """
    counts, n_texts = words.counts, len(words.firsts) - 1
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(n_texts + 1, np.int64)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        rolled[:n - k] += words.hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    text = words.text_of()
    whole = np.arange(n) + size <= words.firsts[1:][text]
    hashes, text = mixed(rolled[whole]), text[whole]
    if len(short := np.flatnonzero((counts > 0) & (counts < size))):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] += words.hashes[words.firsts[short[has]] + k] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        extra = mixed(extra ^ counts[short].astype(np.uint64))
        hashes, text = np.concatenate([hashes, extra]), np.concatenate([text, short])
    # One sort of plain numbers: the text in the upper 12 bits, 52 bits of the hash below.
    keys = np.sort((text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys & np.uint64((1 << 52) - 1), np.searchsorted(keys >> np.uint64(52), np.arange(n_texts + 1))
