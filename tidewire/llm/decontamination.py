"""Passages of a benchmark found in documents by edit distance over words.

Windows of a text as long as an item are embedded by a random walk: at each step
the current word is written down, and a random bit that depends on step and word
says whether to go on to the next one. Walks that part at an edit soon meet
again, so texts at a small edit distance get sequences at a small Hamming distance.
Hashes of a few sampled places of these sequences, repeated with other walks, find
candidates; an exact edit distance decides.

Walks drift apart over long texts, so long items are searched by parts: if an item is
similar enough, so is one of its parts. The exact distance of the whole item decides then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.columns import with_text_columns
from tidewire.llm.words import MARKS, Words, hash_words, mixed, text_bytes, text_slices

#: Items with fewer words are found by exact match only.
LEAST_WORDS = 5
SIMILARITY = 0.8
WALKS, PLACES = 20, 2
#: Words of the shortest part of an item; items of up to twice as many are searched whole.
PART = 30
#: Benchmark text that is sent to the tasks at a time; a longer benchmark takes more passes.
BLOCK_BYTES = 4 << 20
_GROWTH = 1.15
_FILTER = 1 << 22
SCHEMA = "doc_id long, item_id long, start long, end long, edits int, item_words int"


def passage_words(texts: pa.Array) -> Words:
    """Runs of letters and digits; in scripts without spaces every character."""
    return hash_words(texts, MARKS, characters=True)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` words in a row."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = mixed(out + hashes[k:k + len(out)])
    return out


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A slot for each two neighbouring words."""
    return (mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(_FILTER)).astype(np.int64)


def walk_hashes(hashes: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """(WALKS x starts): a hash of the words at PLACES sampled steps of each walk over `hashes`, which ends in padding."""
    rng = np.random.default_rng(steps)
    places = np.array([rng.choice(steps, PLACES, replace=False) for _ in range(WALKS)])
    walks = np.arange(1, WALKS + 1, dtype=np.uint64)[:, None] << np.uint64(32)
    out = np.zeros((WALKS, len(starts)), np.uint64)
    at, last = np.repeat(starts[None], WALKS, 0), len(hashes) - 1
    for step in range(places.max() + 1):
        word = hashes[at]
        here = (places == step).any(1)
        out[here] = mixed(out[here] + word[here] + np.uint64(step + 1))
        at += (mixed(word ^ (walks + np.uint64(step))) >> np.uint64(63)).astype(np.int64)
        np.minimum(at, last, out=at)
    return out


def edits(item: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, allowed: int) -> tuple[np.ndarray, np.ndarray]:
    """Least edits (words put in, left out or changed) from the item to a passage at each start, and its length.

    A passage ends before `ends`. More than `allowed` edits may come out too high.
    """
    width = len(item) + allowed
    at = starts[:, None] + np.arange(width)
    window = np.where(at < ends[:, None], hashes[np.minimum(at, len(hashes) - 1)], 0)
    along = np.arange(width + 1)
    row = np.broadcast_to(along, (len(starts), width + 1)).copy()
    for k, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = k
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (window != word))
        row = np.minimum.accumulate(new - along, 1) + along
    row = np.where(starts[:, None] + along <= ends[:, None], row, width + len(item))
    length = row.argmin(1)
    return row[np.arange(len(row)), length], length


def closest(item: np.ndarray, hashes: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the passage of `hashes` with the least edits from the item."""
    along = np.arange(len(hashes) + 1)
    row = np.zeros(len(along), np.int64)
    for k, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(k, row[:-1] + (hashes != word)))
        row = np.minimum.accumulate(new - along) + along
    end = int(row.argmin())
    cost, length = edits(item[::-1], np.append(hashes[:end][::-1], np.uint64(0)), np.array([0]), np.array([end]), int(row[end]))
    return int(cost[0]), end - int(length[0]), end


class Passages:
    """Benchmark items (id, text) prepared for the search; items with the same words are searched once."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY):
        words = passage_words(pa.array([t for _, t in items], pa.large_string()))
        self.items: list[tuple[list[int], np.ndarray]] = []  # ids, words
        self.short: dict[int, dict[int, int]] = {}  # by number of words: hash and item
        known: dict[bytes, int] = {}
        for k, (name, _) in enumerate(items):
            own = words.hashes[words.firsts[k]:words.firsts[k + 1]]
            if not len(own):
                continue
            item = known.setdefault(own.tobytes(), len(self.items))
            if item == len(self.items):
                self.items.append(([], own))
                if len(own) < LEAST_WORDS:
                    self.short.setdefault(len(own), {})[int(_runs(own, len(own))[0])] = item
            self.items[item][0].append(name)
        self.tolerance = 1 - similarity
        self.parts: list[tuple[int, int, np.ndarray]] = []  # item, place of the part in it, words
        for k, (_, own) in enumerate(self.items):
            if len(own) < LEAST_WORDS:
                continue
            cuts = np.linspace(0, len(own), (len(own) // PART if len(own) > 2 * PART else 1) + 1).astype(int)
            self.parts += [(k, int(a), own[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.pairs = np.zeros(_FILTER, np.uint32)  # for each pair of words, a bit for each class of parts with it
        classes: dict[int, list[int]] = {}
        for k, (_, _, own) in enumerate(self.parts):
            classes.setdefault(int(np.log(len(own) / LEAST_WORDS) / np.log(_GROWTH)), []).append(k)
            self.pairs[_pairs(own)] |= self._bit(len(own))
        self.classes = []  # shortest part, longest passage, least pairs in it, steps of a walk, and for each walk sorted hashes with their parts
        for members in classes.values():
            sizes = [len(self.parts[k][2]) for k in members]
            steps = max(PLACES, int(1.7 * min(sizes)))
            padded = np.zeros(sum(sizes) + len(members) * steps, np.uint64)  # parts side by side, with padding between
            starts = np.cumsum([0] + [size + steps for size in sizes[:-1]])
            for start, k in zip(starts, members, strict=True):
                padded[start:start + len(self.parts[k][2])] = self.parts[k][2]
            tables = []
            for found in walk_hashes(padded, starts, steps):
                order = np.argsort(found, kind="stable")
                tables.append((found[order], np.array(members)[order]))
            needed = min(int((self.parts[k][2][1:] != self.parts[k][2][:-1]).sum()) - 2 * self.allowed(len(self.parts[k][2])) for k in members)
            self.classes.append((min(sizes), max(sizes) + self.allowed(max(sizes)), max(needed, 1), steps, tables))

    @staticmethod
    def _bit(size: int) -> np.uint32:
        return np.uint32(1 << int(np.log(size / LEAST_WORDS) / np.log(_GROWTH)) % 32)

    def allowed(self, size: int) -> int:
        return int(size * self.tolerance + 1e-9)

    def _windows(self, pairs: np.ndarray, least: int, most: int, needed: int) -> np.ndarray:
        """Starts of windows with enough pairs of words of the class: an edit breaks two pairs at most, so none is missed."""
        before = np.append(0, np.cumsum((pairs & self._bit(least)) > 0))
        return np.flatnonzero(before[np.minimum(np.arange(len(before)) + most, len(pairs))] - before >= needed)

    def _exact(self, words: Words, text: np.ndarray) -> Iterator[tuple[tuple[int, int], tuple[int, int, int]]]:
        """((text, item), (0, first word, end)) of the first place of each short item in each text."""
        for size, items in self.short.items():
            runs = _runs(words.hashes, size)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            at = at[text[at] == text[at + size - 1]]
            _, first = np.unique(np.column_stack([text[at].astype(np.uint64), runs[at]]), axis=0, return_index=True)
            for j in at[first]:
                yield (int(text[j]), items[int(runs[j])]), (0, int(j), int(j) + size)

    def find(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, end, edits): the closest passage for each text and item that are similar enough."""
        n = len(words.hashes)
        if not n or not self.items:
            return []
        seen = self.pairs[_pairs(words.hashes)] * (words.hashes[1:] != words.hashes[:-1])  # a word and itself are no pair
        padded, text = np.append(words.hashes, np.uint64(0)), words.text_of()
        best = dict(self._exact(words, text))
        around: dict[tuple[int, int], list[tuple[int, int]]] = {}  # where a long item may be, by text and item
        for least, most, needed, steps, tables in self.classes:
            starts = self._windows(seen, least, most, needed)
            if not len(starts):
                continue
            pairs = []
            for found, (known, members) in zip(walk_hashes(padded, starts, steps), tables, strict=True):
                low, high = np.searchsorted(known, found), np.searchsorted(known, found, "right")
                many = high - low
                which = np.repeat(np.arange(len(starts)), many)
                at = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + low[which]
                pairs.append(members[at] * (n + 1) + starts[which])
            part, start = np.divmod(np.unique(np.concatenate(pairs)), n + 1)
            for k in np.unique(part):
                item, place, own = self.parts[k]
                at = start[part == k]
                limit = self.allowed(len(own))
                cost, length = edits(own, padded, at, words.firsts[text[at] + 1], limit)
                for j in np.flatnonzero(cost <= limit):
                    key, size = (int(text[at[j]]), item), len(self.items[item][1])
                    if len(own) < size:
                        begin, most = int(at[j]) - place, self.allowed(size)
                        around.setdefault(key, []).append((begin - most, begin + size + 2 * most))
                        continue
                    new = (int(cost[j]), int(at[j]), int(at[j] + length[j]))
                    best[key] = min(best.get(key, new), new)
        for (t, item), spans in around.items():
            own, merged = self.items[item][1], []
            for begin, end in sorted(spans):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([begin, end])
            for begin, end in merged:
                begin = max(begin, int(words.firsts[t]))
                cost, first, last = closest(own, words.hashes[begin:min(end, int(words.firsts[t + 1]))])
                if cost <= self.allowed(len(own)):
                    new = (cost, begin + first, begin + last)
                    best[t, item] = min(best.get((t, item), new), new)
        return sorted((t, name, first, end, cost) for (t, item), (cost, first, end) in best.items() for name in self.items[item][0])

    def size_of(self) -> dict[int, int]:
        return {name: len(own) for names, own in self.items for name in names}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of up to BLOCK_BYTES; only one is in the driver's memory at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").orderBy("item_id").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of items (item_id, text) in documents (doc_id, text): one row for each document and item, the closest one.

    Words are runs of letters and digits, in any case, and single characters in scripts without spaces. A passage counts if the item becomes it with
    edits to at most 1 - similarity of its words. start and end are code points. Null and
    empty texts give no rows.
    """
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Passages(block, similarity))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names = SCHEMA.replace(",", "").split()[::2]
            sizes = shared.value.size_of()
            for batch in batches:
                for first, end in text_slices(batch.column(1)):
                    words = passage_words(batch.column(1).slice(first, end - first))
                    hits = shared.value.find(words)
                    if hits:
                        points = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
                        text, item, start, stop, cost = (np.array(x) for x in zip(*hits, strict=True))
                        base = points[text_bytes(batch.column(1).slice(first, end - first))[1]][text]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).slice(first, end - first).take(pa.array(text)), pa.array(item),
                             pa.array(points[words.starts[start]] - base), pa.array(points[words.ends[stop - 1]] - base),
                             pa.array(cost.astype(np.int32)), pa.array([sizes[k] for k in item], pa.int32())], names)

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, SCHEMA))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents, with all their columns, that hold no passage of the benchmark."""
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Passages(block, similarity))

        def leaks(texts: pa.Array, shared=shared) -> list:
            out = np.zeros(len(texts), bool)
            out[[hit[0] for hit in shared.value.find(passage_words(texts))]] = True
            return [out]

        docs = with_text_columns(docs, "_leaks boolean", leaks).filter(~F.col("_leaks")).drop("_leaks")
    return docs
