"""Counts over the bytes and words of texts, from which sizes and quality features come."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewire.llm.words import text_bytes

#: Kinds of bytes that are counted. Bytes of characters beyond ASCII count as letters.
KINDS = ("lower", "upper", "digit", "space", "line", "stop", "comma", "exclaim", "bar", "sign", "quote", "bracket", "other")
_OF_KIND = {
    "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "space": b" \t\v\f\r", "line": b"\n", "stop": b".?",
    "comma": b",;:", "exclaim": b"!", "bar": b"|", "sign": b"#$%&*@^~=+<>\\/_", "quote": b"'\"`-", "bracket": b"()[]{}",
    "other": range(0x00, 0x09),
}
_KIND = np.zeros(256, np.uint8)
for _name, _bytes in _OF_KIND.items():
    _KIND[list(_bytes)] = KINDS.index(_name)
_SPACES = np.isin(_KIND, [KINDS.index("space"), KINDS.index("line")])


def byte_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(texts x KINDS) counts of bytes, and the words of each text: runs of other than space and 9 to 13."""
    data, offsets = text_bytes(texts)
    n, lengths = len(texts), np.diff(offsets)
    kind = _KIND[data]
    row = np.repeat(np.arange(n, dtype=np.int32) * len(KINDS), lengths)
    counts = np.bincount(row + kind, minlength=n * len(KINDS)).reshape(n, len(KINDS))
    word = ~_SPACES[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = offsets[:-1][lengths > 0]
    begins[first] = word[first]  # texts lie side by side
    before = np.append(0, np.cumsum(begins))
    return counts, before[offsets[1:]] - before[offsets[:-1]]


def letter_share(counts: np.ndarray) -> np.ndarray:
    """Letters and white space as a share of all bytes; 1 for an empty text."""
    good = counts[:, [KINDS.index(k) for k in ("lower", "upper", "space", "line")]].sum(1)
    return (good + 1) / (counts.sum(1) + 1)
