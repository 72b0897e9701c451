"""Spelling variants: words that differ by one letter from a far more frequent one.

One edit leaves at least one of two disjoint pairs of neighbouring letters (bigrams) of a word as it is.
Order a word's bigrams from rare to frequent: the first three are its prefix, and always hold two
disjoint ones, its pivots. Of two words one edit apart, the one whose prefix ends no later in this order
has a pivot in the prefix of the other. If the edit comes after the first pivot, that one has the same place from
the beginning and the same letters before it, else the second one has so from the end. Of what is left of the
word, all but one part is the same too. A join on these finds the candidates; the edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.storage import stored
from tidewire.llm.words import EXACT, FOLDED, mixed, span_hashes, text_bytes, text_slices

#: Letters and occurrences that a word needs at least.
LETTERS, OCCURRENCES = 7, 2
#: How many times as frequent as a word its form must be.
TIMES = 10
#: Parts of a word beside a pivot, of which one has the edit.
PARTS = 3
_LATIN = 0xC3  # the first of the two bytes of each letter from U+00C0 to U+00FF


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, where their runs of letters (A-Z, a-z, U+00C0 to U+00FF) begin and end, and the text of each."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ((data | 32) - np.uint8(97) < 26) | (data == _LATIN)
    inside[2:] |= np.append(data == _LATIN, False)[:-1] if len(data) else False
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]  # a run ends where its text ends
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return data, starts, ends, np.searchsorted(offsets, starts, "right") - 1


def letters_before(data: np.ndarray) -> np.ndarray:
    """How many letters, at most two bytes each, begin before each byte."""
    return np.append(0, np.cumsum((data & 0xC0) != 0x80))


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """(word, n): runs of letters in all texts, A-Z in lower case, with at least so many letters and occurrences."""
    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, end in text_slices(batch.column(0)):
                data, starts, ends, _ = letter_runs(batch.column(0).slice(first, end - first))
                before = letters_before(data)
                long = before[ends] - before[starts] >= letters
                starts, ends = starts[long], ends[long]
                _, at, n = np.unique(span_hashes(data, starts, ends, FOLDED), return_index=True, return_counts=True)
                folded = data | ((data - np.uint8(65) < 26) * np.uint8(32))
                raw = folded.tobytes()
                words = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= occurrences))


def _bigrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bigrams of some words (Latin-1 bytes) as numbers below 65,536, their places, and the word of each."""
    n = np.maximum(ends - starts - 1, 0)
    word = np.repeat(np.arange(len(n)), n)
    at = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + starts[word]
    return data[at].astype(np.int64) * 256 + data[at + 1], at, word


def _latin(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = words.to_pylist()
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.append(0, ends[:-1]), ends


def _ranks(words: DataFrame) -> np.ndarray:
    """The rank of each bigram, rare ones first. Letters have one byte, so there are 65,536 at most."""
    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 16, np.int64)
        for batch in found:
            seen += np.bincount(_bigrams(*_latin(batch.column(0)))[0], minlength=1 << 16)
        grams = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(seen[grams])], ["gram", "n"])

    rows = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(1 << 16, np.int64)
    seen[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    ranks = np.empty(1 << 16, np.int64)
    ranks[np.lexsort((np.arange(1 << 16), seen))] = np.arange(1 << 16)
    return ranks


def _pivots(places: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest two of each row's places, in ascending order, that are at least two apart.

    Dynamic programming from left to right: the best pair that ends at a place adds the best single one before it.
    """
    rows = np.arange(len(places))
    best, first, second = np.full(len(places), np.iinfo(np.int64).max), np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    for end in range(1, places.shape[1]):
        before = np.where(places[:, :end] + 2 <= places[:, end:end + 1], costs[:, :end], 1 << 40)
        with_it = before.min(1) + costs[:, end]
        better = with_it < best
        best, second = np.where(better, with_it, best), np.where(better, places[:, end], second)
        first = np.where(better, places[rows, before.argmin(1)], first)
    return first, second


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Keys for each word whose bigram at `at` stands before an edit; `size` is the length of the other word, or of this one where the other has a pivot.

    What follows the bigram is cut into PARTS. The edit is in one of them, so all letters before and after that one are the same.
    """
    rest = np.maximum(size - (at - starts) - 2, 0)
    common = mixed((at - starts).astype(np.uint64) * np.uint64(2 * PARTS) + size.astype(np.uint64) * np.uint64(0x51ED270B1235))
    keys = []
    for part in range(PARTS):
        cut, tail = rest * (PARTS - part) // PARTS, rest * (PARTS - part - 1) // PARTS  # letters from the end
        head = np.maximum(starts + size - 1 - cut, at + 2) if part else at + 2
        tail = np.maximum(ends - tail, at + 2)
        keys.append(mixed(common + np.uint64(part) + span_hashes(data, starts, head, EXACT) + np.uint64(3) * span_hashes(data, tail, ends, EXACT)))
    return keys


def _entries(words: DataFrame, ranks: np.ndarray, pivots: bool) -> DataFrame:
    """(key, last, word, n): keys of each word's pivots, or of its prefix; `last` is the rank at which its prefix ends."""
    def emit(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, end in text_slices(batch.column(0), 1 << 18):
                part = batch.slice(first, end - first)
                data, starts, ends = _latin(part.column(0))
                gram, at, word = _bigrams(data, starts, ends)
                rank = ranks[gram]
                order = np.lexsort((at, rank, word))
                three = order[np.searchsorted(word, np.arange(len(starts)))[:, None] + np.arange(3)]
                last = rank[three[:, 2]]
                whole = np.arange(len(starts))
                if pivots:
                    three.sort(1)
                    forward, backward = _pivots(at[three], rank[three])
                    owners, sides = (whole, whole), (forward, backward)
                else:
                    # Of the bigram at which the prefix ends, a partner's pivot is one of the first three, and an edit adds two at most.
                    within = np.empty(len(order), np.int64)
                    within[order] = np.arange(len(order)) - np.searchsorted(word, word)
                    own = (rank <= last[word]) & (within < 2 + 3 + 2)
                    owners, sides = (word[own], word[own]), (at[own], at[own])
                keys, rows = [], []
                for backwards, (owner, place) in enumerate(zip(owners, sides, strict=True)):
                    a, b, text = starts[owner], ends[owner], data
                    if backwards:
                        a, b, place, text = len(data) - b, len(data) - a, len(data) - 2 - place, data[::-1]
                    for more in (-1, 0, 1) if pivots else (0,):
                        keys += [x ^ np.uint64(backwards) for x in _keys(text, a, b, place, b - a + more)]
                        rows += [owner] * PARTS
                keys, rows = np.concatenate(keys), np.concatenate(rows)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(last[rows].astype(np.int32)), part.column(0).take(pa.array(rows)),
                                                  part.column(1).take(pa.array(rows))], ["key", "last", "word", "n"])

    return words.select("word", "n").mapInArrow(emit, "key long, last int, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for any two of the words (word, n) with an edit distance of one, each way round.

    Words have three bigrams or more, of letters up to U+00FF.
    """
    ranks = _ranks(words)
    a, b = _entries(words, ranks, True).alias("a"), _entries(words, ranks, False).alias("b")
    close = (F.col("a.key") == F.col("b.key")) & (F.col("a.last") <= F.col("b.last")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    one, other = F.struct("a.word", "a.n"), F.struct("b.word", "b.n")
    pairs = a.join(b, close).select(F.least(one, other).alias("one"), F.greatest(one, other).alias("other")).distinct()
    both = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
    return pairs.select(both.alias("p")).select("p.one.word", "p.one.n", F.col("p.other.word").alias("near"), F.col("p.other.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word that forms lead to. Each turn doubles the steps taken.

    Forms are ever more frequent, so no word leads back to itself.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if after.filter("moved").isEmpty():
            return after.select("word", "root")
        roots = after.select("word", "root")


def spelling_forms(words: DataFrame, times: int = TIMES) -> DataFrame:
    """word, form, root, n, n_near and form_n for each of the words (word, n), which are all different.

    `n_near` counts the words one edit away. The most frequent of them (ties: the first in code-point order) is the
    word's form if it is at least `times` as frequent, else null. `root` is where forms lead to in the end, or the word itself.
    """
    words = stored(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = stored(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"), F.first("n").alias("n"))
                  .select("word", "n_near", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best")))
    roots = _roots(near.filter("best is not null").select("word", "best.form"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.less")).alias("form_n")))
