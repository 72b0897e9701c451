"""Byte-level BPE ids of Arrow text columns, with each distinct piece encoded once.

A byte-level BPE tokenizer first splits a text with a fixed pattern, then encodes
each part by itself. Cutting a text only where that pattern always splits
therefore leaves its ids as they are. Words repeat, so a worker encodes each
distinct piece once with the tokenizers library and looks the rest up.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewire.llm.words import EXACT, span_hashes, text_bytes

#: Pieces that a worker remembers; it starts afresh beyond that, with the same ids.
REMEMBERED = 400_000


def _kinds(**ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    """For each byte, the sum of the flags of the kinds that it is of."""
    table = np.zeros(256, np.uint8)
    for name, parts in ranges.items():
        for first, last in parts:
            table[first:last + 1] |= _FLAGS[name]
    return table


_FLAGS = {"printed": 1, "alnum": 2, "space": 4, "blank": 8, "solid": 16}
_PRINTED, _ALNUM, _SPACE, _BLANK, _SOLID = _FLAGS.values()
_KINDS = _kinds(
    printed=((0x21, 0x7E),), alnum=((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)), space=((9, 13), (32, 32)), blank=((32, 32),),
    # First bytes of characters that can't be white space (C2, E1, E2 and E3 can begin one).
    solid=((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4)))
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# Byte-level models name bytes by visible characters: those that Latin-1 shows by themselves,
# the others, in order, by the characters from U+0100 on.
_SHOWN = {b: 256 + k for k, b in enumerate(b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE))}


def _begins() -> np.ndarray:
    """By the kinds of two neighbours: 1 if a part begins at the second, 2 if at the first, 4 if after both before a solid one."""
    before, here = np.arange(1024) >> 5, np.arange(1024) & 31
    starts = ((before & _PRINTED) > 0) & ((here & _SPACE) > 0)
    starts |= ((before & _ALNUM) > 0) & ((here & _PRINTED) > 0) & ((here & _ALNUM) == 0)
    spaced = ((before & _BLANK) > 0) & ((here & _SOLID) > 0)
    ended = ((before & _PRINTED) > 0) & ((here & _SPACE) > 0) & ((here & _BLANK) == 0)
    return (starts + 2 * spaced + 4 * ended).astype(np.uint8)


_BEGINS = _begins()


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the tokenizer's pattern always begins a new part.

    These are: a space before a visible character; the first white space after
    one; a visible character after a lone tab or line end; and punctuation after
    a letter or digit. The pattern is the GPT-2 one, which never looks back.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    cut = np.zeros(n, bool)
    kinds = _KINDS[data]
    # Flags of a byte, shifted, beside those of the next one tell the first, second and third case apart.
    pair = _BEGINS[(kinds[:-1].astype(np.uint16) << 5) | kinds[1:]]
    cut[1:] = pair & 1
    cut[:-1] |= (pair & 2) > 0
    cut[2:] |= ((pair[:-1] & 4) > 0) & ((kinds[2:] & _SOLID) > 0)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Ids of texts under one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.firsts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        raw = data.tobytes()
        found: list = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        rest = []
        for k, piece in enumerate(found):
            if _WORD(piece):  # one part for sure, so the model alone will do
                found[k] = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(_SHOWN))]
            else:
                rest.append(k)
        for k, x in zip(rest, self.tokenizer.encode_batch_fast([found[k] for k in rest], add_special_tokens=False), strict=True):
            found[k] = x.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        firsts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum()))])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.firsts = np.concatenate([self.firsts, firsts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's begin (one more than there are texts).

        Texts that name a special token are encoded whole by the library, which gives it its own id.
        """
        whole = pc.fill_null(pc.match_substring_regex(texts, self.special), False).to_numpy(zero_copy_only=False) if self.special else np.zeros(0, bool)
        if not whole.any():
            return self._encode_pieces(texts)
        ids, begins = self._encode_pieces(pc.if_else(pa.array(whole), "", texts))
        parts = [np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.int32) if whole[k] else ids[begins[k]:begins[k + 1]]
                 for k in range(len(texts))]
        return np.concatenate(parts), np.append(0, np.cumsum([len(x) for x in parts]))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        distinct, first, piece = np.unique(span_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
            new = self.known[at] != distinct
        if len(self.known) + new.sum() > REMEMBERED:
            new[:] = True
        if new.any():
            self._learn(distinct[new], starts[first[new]], ends[first[new]], data)
        at = np.searchsorted(self.known, distinct)[piece]
        sizes = self.sizes[at]
        ends_at = np.cumsum(sizes)
        where = np.arange(ends_at[-1]) + np.repeat(self.firsts[at] - (ends_at - sizes), sizes)
        begins = np.append(0, ends_at)[np.searchsorted(starts, offsets)]
        return self.ids[where], begins


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file; a Python worker keeps it from task to task."""
    return Encoder(path)
