"""Scores of texts under a language model over word classes.

The exchange algorithm deals words to classes so that the class of a word tells as much as possible about the next
one's: in each turn, words move to the class where that gains most. A text's probability is the product of the
transitions between its classes and of each word's share in its class, both smoothed.

A word that makes up COMMON of all words or more is dealt by itself. The others are dealt by their endings, so every word has a class, and there
are at most 1 / COMMON + ENDINGS + 1 units to deal, however large the corpus.
Counts of words cover the whole corpus: tasks look up those of at least KNOWN of all words, a join adds the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.labelled import held_out
from tidewire.llm.storage import stored
from tidewire.llm.words import FOLDED, Words, hash_words, mixed, text_slices

CLASSES, TURNS = 64, 8
COMMON, KNOWN = 2.0 ** -16, 2.0 ** -20
ENDINGS = 1024
#: Weight of the classes' overall shares in a transition.
SMOOTHING = 16.0
#: Words in one row of a stored text.
_PIECE = 4096


def _endings(words: Words) -> np.ndarray:
    """A number from 1 to ENDINGS for each word, by its last two bytes and whether it is long."""
    folded = words.data | ((words.data - np.uint8(65) < 26) * np.uint8(32))
    last, before = folded[words.ends - 1].astype(np.uint64), folded[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    long = (words.ends - words.starts > 8).astype(np.uint64)
    return 1 + (mixed(last + before * np.uint64(256) + long * np.uint64(65536)) % np.uint64(ENDINGS)).astype(np.int64)


def word_totals(docs: DataFrame) -> DataFrame:
    """(word, ending, n): how often each word, by its hash, occurs in all texts."""
    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, end in text_slices(batch.column(0)):
                words = hash_words(batch.column(0).slice(first, end - first))
                own, at, n = np.unique(words.hashes.view(np.int64), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(_endings(words)[at]), pa.array(n)], ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def _found(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand in a sorted table, and whether they do."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _units(words: Words, common: np.ndarray) -> np.ndarray:
    at, own = _found(common, words.hashes.view(np.int64))
    return np.where(own, at + ENDINGS + 1, _endings(words))


def _unit_rows(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """`units` of all texts, in pieces; a text begins and ends with 0, and a piece with the last unit before it."""
    def deal(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first, end in text_slices(batch.column(0)):
                words = hash_words(batch.column(0).slice(first, end - first))
                units = np.append(0, np.insert(_units(words, common), words.firsts[1:], 0))
                begins = words.firsts[:-1] + np.arange(len(words.firsts) - 1)
                cuts = np.unique(np.concatenate([begins, np.arange(0, len(units) - 1, _PIECE), [len(units) - 1]]))
                sizes = np.diff(cuts) + 1
                ends = np.append(0, np.cumsum(sizes))
                at = np.arange(ends[-1]) + np.repeat(cuts[:-1] - ends[:-1], sizes)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends.astype(np.int32), units[at].astype(np.int32))], ["units"])

    return docs.select("text").mapInArrow(deal, "units array<int>")


def _neighbours(rows: DataFrame, classes: np.ndarray) -> DataFrame:
    """(unit, counts): how often each class stands before a unit, how often after it, and the unit after itself."""
    size, width = len(classes), 2 * CLASSES + 1

    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * width, np.int32)
        for batch in found:
            if not batch.num_rows:
                continue
            flat = batch.column(0).flatten().to_numpy().astype(np.int64)
            inside = np.ones(len(flat), bool)
            inside[(np.asarray(batch.column(0).offsets) - batch.column(0).offsets[0].as_py())[:-1]] = False
            here = np.flatnonzero(inside)
            one, two = flat[here - 1], flat[here]
            for cells in (two * width + classes[one], one * width + CLASSES + classes[two], one[one == two] * width + 2 * CLASSES):
                own, n = np.unique(cells, return_counts=True)
                counts[own] += n.astype(np.int32)
        counts = counts.reshape(size, width)
        own = np.flatnonzero(counts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.FixedSizeListArray.from_arrays(counts[own].ravel(), width).cast(pa.list_(pa.int32()))], ["unit", "counts"])

    def add(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in found:
            counts = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, width)
            for unit, own in zip(batch.column(0).to_pylist(), counts, strict=True):
                total[unit] = total[unit] + own if unit in total else own
        flat = np.concatenate(list(total.values())) if total else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * width, flat)], ["unit", "counts"])

    return (rows.mapInArrow(count, "unit long, counts array<int>").repartition("unit")
            .mapInArrow(add, "unit long, counts array<long>"))


def _transitions(neighbours: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each class."""
    def add(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES), np.int64)
        for batch in found:
            counts = batch.column(1).flatten().to_numpy().reshape(-1, 2 * CLASSES + 1)
            np.add.at(total, classes[batch.column(0).to_numpy()], counts[:, CLASSES:2 * CLASSES])
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total.ravel()[own])], ["cell", "n"])

    rows = neighbours.mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES * CLASSES, np.int64)
    total[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return total.reshape(CLASSES, CLASSES)


def _weight(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def shared_information(transitions: np.ndarray) -> float:
    """What the classes add to the corpus' log likelihood."""
    return float(_weight(transitions).sum() - _weight(transitions.sum(0)).sum() - _weight(transitions.sum(1)).sum())


def best_class(transitions: np.ndarray, now: int, before: np.ndarray, after: np.ndarray, itself: int) -> int:
    """The class, other than 0, in which a unit of class `now` adds most; `before` and `after` count the classes beside it."""
    before, after = before.copy(), after.copy()
    before[now] -= itself
    after[now] -= itself
    rest = transitions.copy()  # without the unit
    rest[now] -= after
    rest[:, now] -= before
    rest[now, now] -= itself
    old, diagonal = _weight(rest), np.diagonal(rest)
    rows, columns = _weight(rest + after) - old, _weight(rest + before[:, None]) - old
    gain = rows.sum(1) - np.diagonal(rows) + columns.sum(0) - np.diagonal(columns)
    gain += _weight(diagonal + before + after + itself) - np.diagonal(old)
    for sums, more in ((rest.sum(1) + before, after.sum() + itself), (rest.sum(0) + after, before.sum() + itself)):
        gain -= _weight(sums + more) - _weight(sums)
    gain[0] = -np.inf
    best = int(gain.argmax())
    return best if gain[best] > gain[now] + 1e-6 else now


def _moves(neighbours: DataFrame, classes: np.ndarray, transitions: np.ndarray, turn: int) -> np.ndarray:
    """Classes after half of the units have moved to where they add most."""
    def choose(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            units = batch.column(0).to_numpy()
            counts = batch.column(1).flatten().to_numpy().reshape(-1, 2 * CLASSES + 1)
            own = np.flatnonzero((units > 0) & (mixed(units.astype(np.uint64)) % np.uint64(2) == turn % 2))
            best = [best_class(transitions, int(classes[units[k]]), counts[k, :CLASSES], counts[k, CLASSES:-1], int(counts[k, -1])) for k in own]
            yield pa.RecordBatch.from_arrays([pa.array(units[own]), pa.array(best, pa.int64())], ["unit", "best"])

    rows = neighbours.mapInArrow(choose, "unit long, best long").toArrow()
    moved = classes.copy()
    moved[rows["unit"].to_numpy()] = rows["best"].to_numpy()
    return moved


@dataclass(frozen=True)
class ClassModel:
    """What a task needs to score texts; all of it has a fixed greatest size."""

    common: np.ndarray  # words dealt by themselves, sorted
    classes: np.ndarray  # of each unit
    steps: np.ndarray  # log10 probability of a class (column) after another
    shares: np.ndarray  # log10 of what a word's count is divided by in each class
    known: np.ndarray  # words whose counts tasks look up, sorted
    counts: np.ndarray
    texts: int
    total: int
    distinct: int


def fit(docs: DataFrame, totals: DataFrame) -> ClassModel:
    """Deals the words of docs (text) to classes; `totals` is their word_totals(), stored."""
    n_texts = docs.count()
    sums = totals.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    total = (sums["n"] or 0) + n_texts
    known = totals.filter(F.col("n") >= KNOWN * total).select("word", "n").toArrow().sort_by("word")
    words, counts = known["word"].to_numpy(), known["n"].to_numpy()
    common = words[counts >= COMMON * total]
    rows = stored(_unit_rows(docs, common))
    classes = np.append(0, 1 + np.arange(ENDINGS + len(common)) % (CLASSES - 1))
    best = None
    for turn in range(TURNS + 1):
        neighbours = stored(_neighbours(rows, classes))
        transitions = _transitions(neighbours, classes)
        information = shared_information(transitions)
        if best is not None and information <= best[0]:
            break
        best = information, classes, transitions
        classes = _moves(neighbours, classes, transitions, turn)
    _, classes, transitions = best
    # Words and occurrences by class, with a place for words never seen.
    others = totals.filter(F.col("n") < COMMON * total).groupBy("ending").agg(F.count("*").alias("words")).toArrow()
    distinct = np.bincount(classes[ENDINGS + 1:], minlength=CLASSES) + 1
    np.add.at(distinct, classes[others["ending"].to_numpy()], others["words"].to_numpy())
    seen = transitions.sum(0)
    overall = (seen + 1) / (seen.sum() + CLASSES)
    steps = (transitions + SMOOTHING * overall) / (transitions.sum(1, keepdims=True) + SMOOTHING)
    return ClassModel(common, classes, np.log10(steps), np.log10(seen + distinct), words, counts, n_texts, total, sums["words"] + (n_texts > 0))


def _scored(docs: DataFrame, model: ClassModel) -> DataFrame:
    """`row`, doc_id, n_tokens, sums over words with known counts, and the other words with how often each occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in found:
            for first, end in text_slices(batch.column(1)):
                words, n = hash_words(batch.column(1).slice(first, end - first)), end - first
                text, after = words.text_of(), np.arange(len(words.hashes)) + 1
                own = m.classes[_units(words, m.common)]
                before = np.append(0, own[:-1]) if len(own) else own
                begins = words.firsts[:-1][words.counts > 0]
                before[begins] = 0
                steps = np.bincount(text, m.steps[before, own] - m.shares[own], n).astype(float)
                last = np.zeros(n, np.int64)
                last[words.counts > 0] = own[words.firsts[1:][words.counts > 0] - 1]
                steps += m.steps[last, 0] - m.shares[0]
                at, known = _found(m.known, words.hashes.view(np.int64))
                logs = np.bincount(text[known], np.log10(m.counts[at[known]] + 1), n) + np.log10(m.texts + 1)
                seen = np.bincount(text[known], minlength=n) + (m.texts > 0)
                rare = after[~known] - 1
                order = rare[np.lexsort((words.hashes[rare], text[rare]))]
                new = np.ones(len(order), bool)
                new[1:] = (text[order[1:]] != text[order[:-1]]) | (words.hashes[order[1:]] != words.hashes[order[:-1]])
                kept = order[new]
                times = np.diff(np.append(np.flatnonzero(new), len(order)))
                others = pa.StructArray.from_arrays([pa.array(words.hashes[kept].view(np.int64)), pa.array(times.astype(np.int32))], ["word", "times"])
                offsets = np.searchsorted(text[kept], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(n)), batch.column(0).slice(first, n), pa.array(words.counts + 1), pa.array(seen.astype(np.int64)),
                     pa.array(logs), pa.array(steps), pa.ListArray.from_arrays(offsets, others)], ["row", "doc_id", "n_tokens", "seen", "logs", "steps", "others"])
                row += n

    return docs.select("doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, seen long, logs double, steps double, others array<struct<word:long,times:int>>")


def class_scores(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Log10 probabilities of every text of docs (doc_id, text), learned from those outside the held-out fold.

    doc_id, held_out, n_tokens (words and an end), n_known (tokens that occur in the texts learned from), train_tokens (all of those),
    base_score (single words, add-one smoothing), score (the class model) and perplexity (of the score, by token). A null text is empty; repeated rows are all scored.
    """
    apart = held_out(F.col("doc_id"), folds, fold)
    lessons = docs.filter(~apart).select("text")
    totals = stored(word_totals(lessons))
    model = fit(lessons, totals)
    scored = stored(_scored(docs, model))
    rest = totals.filter(F.col("n") < KNOWN * model.total).select("word", "n")
    others = (scored.select("row", F.explode("others").alias("one")).select("row", "one.*").join(rest, "word")
              .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    score = logs + F.col("steps")
    return (scored.drop("others").join(others, "row", "left")
            .select("doc_id", apart.alias("held_out"), "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(model.total).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"), score.alias("score"),
                    F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity")))
