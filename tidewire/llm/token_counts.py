"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their borders than the whole text
has. Here each text is encoded once, and its tokens' spans are joined with the
sections' spans. A token that crosses a border counts for one section only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewire.llm.encoding import encoder
from tidewire.llm.words import text_bytes, text_slices

SCHEMA = "doc_id long, section int, start long, end long, n_tokens long"


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> np.ndarray:
    """How many bytes each id stands for; byte-level vocabularies show every byte as one character."""
    vocabulary = encoder(path).tokenizer.get_vocab(with_added_tokens=True)
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, at in vocabulary.items():
        sizes[at] = len(token)
    return sizes


def _counted(texts: pa.Array, tokenizer: str, crossing: str) -> tuple[np.ndarray, ...]:
    """Text, section, start, end (code points) and tokens of each section of the texts."""
    data, offsets = text_bytes(texts)
    ids, _ = encoder(tokenizer).encode(texts)
    ends = np.cumsum(_token_bytes(tokenizer)[ids])
    lines = np.flatnonzero(data == 0x0A) + 1
    begins = np.unique(np.concatenate([offsets[:-1], lines[lines < len(data)]]))
    begins = begins[(begins < len(data))]
    # Texts lie side by side, so all sections together are one row of borders.
    at = ends - 1 if crossing == "last" else np.append(0, ends)[:-1]
    tokens = np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(begins))
    text = np.searchsorted(offsets, begins, "right") - 1
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    start, end = points[begins], points[np.append(begins[1:], len(data))]
    empty = np.flatnonzero(np.diff(offsets) == 0)  # one section without tokens
    text = np.concatenate([text, empty])
    start, end = np.concatenate([start, points[offsets[empty]]]), np.concatenate([end, points[offsets[empty]]])
    order = np.argsort(text, kind="stable")
    text, tokens = text[order], np.concatenate([tokens, np.zeros(len(empty), np.int64)])[order]
    base = points[offsets[:-1]][text]
    section = np.arange(len(text)) - np.searchsorted(text, text)
    return text, section, start[order] - base, end[order] - base, tokens


def section_tokens(docs: DataFrame, tokenizer: str, crossing: str = "first") -> DataFrame:
    """Tokens of each line of every text (doc_id, text): doc_id, section, start, end, n_tokens.

    A line holds its line end; start and end are code points, and sections count from 0. A token
    that crosses a border counts for the line that has its first byte, or its last one with
    crossing="last". A null or empty text has one empty section. A document's counts add
    up to the tokens of its whole text.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing is first or last")

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, end in text_slices(batch.column(1)):
                text, section, start, stop, tokens = _counted(batch.column(1).slice(first, end - first), tokenizer, crossing)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(text)), pa.array(section.astype(np.int32)),
                     pa.array(start), pa.array(stop), pa.array(tokens)], ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(batches, SCHEMA)
