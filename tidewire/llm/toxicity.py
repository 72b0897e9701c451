"""Toxicity scores of whole texts from a recurrent network over overlapping windows of words.

A network (see recurrent.py) reads windows of words that overlap by half, and a text scores as its worst window.
It reads each word as a vector of its own, if the word is common enough to learn one, and as the vectors
of its characters, in runs of three with marks at the word's ends, so that words never seen before also count.
Both are learned with the network. Further inputs say how much the documents with the word, and with its
runs, lean to toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.columns import with_text_columns
from tidewire.llm.labelled import held_out, lessons
from tidewire.llm.recurrent import Network, Spelled, joined
from tidewire.llm.words import MARKS, Words, hash_words, mixed, text_slices

WINDOW, STEP = 48, 24
WORD_SLOTS, RUN_SLOTS = 1 << 20, 1 << 17
#: Learned vectors for runs of characters, and the labelled documents that a word needs for a vector of its own.
RUN_VECTORS, COMMON = 1 << 13, 10
#: Labelled documents of each class that the model is fitted on, at most.
EXAMPLES = 1_500
ROUNDS = 2
#: Every so many labelled texts of a class, one is kept from the network, to turn its values into scores by.
ASIDE = 5
_INPUTS = 4
#: Windows that the network reads at once, and bytes of text that fitting looks at together.
_AT_ONCE, _LESSON_BYTES = 1_024, 1 << 18


def _runs(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all runs of three characters of some words, and where each word's begin."""
    starts, sizes = words.starts[which], (words.ends - words.starts)[which]
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(starts - firsts, sizes)
    middle = words.data[at].astype(np.uint64)
    middle[(middle >= 0x41) & (middle <= 0x5A)] += np.uint64(0x20)
    before, after = np.append(0, middle[:-1]).astype(np.uint64), np.append(middle[1:], 0).astype(np.uint64)
    before[firsts], after[firsts + sizes - 1] = 1, 2  # marks of a word's ends
    return (mixed((before << np.uint64(16)) | (middle << np.uint64(8)) | after) % np.uint64(RUN_SLOTS)).astype(np.int64), firsts


def _lean(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """From -1 to 1: how far the toxic documents with a feature exceed what chance gives."""
    expected = (toxic + clean).astype(np.float32) * np.float32(n_toxic / max(n_toxic + n_clean, 1))
    lean = toxic.astype(np.float32) - expected
    lean /= 6 * np.sqrt(expected + 1)
    return np.tanh(lean, out=lean)


@dataclass
class Leanings:
    """Tables by slot for words and for runs of characters; `own` has the row of each word's learned vector, or 0."""

    words: np.ndarray
    runs: np.ndarray
    own: np.ndarray

    def spelled(self, words: Words, which: np.ndarray) -> Spelled:
        runs, firsts = _runs(words, which)
        return Spelled(self.own[(words.hashes[which] % np.uint64(WORD_SLOTS)).astype(np.int64)], runs % RUN_VECTORS, firsts)

    def inputs(self, words: Words, network: Network | None = None) -> np.ndarray:
        """(inputs x words + 1), with the network's learned vectors if it is given; the last column is for steps without a word."""
        distinct, which, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        out = np.zeros((_INPUTS, len(distinct) + 1), np.float32)
        if len(distinct):
            runs, firsts = _runs(words, which)
            found = self.runs[runs]
            sizes = np.diff(np.append(firsts, len(runs)))
            out[0, :-1] = self.words[(distinct % np.uint64(WORD_SLOTS)).astype(np.int64)]
            out[1, :-1] = np.add.reduceat(found, firsts) / sizes
            out[2, :-1] = np.maximum.reduceat(found, firsts)
            out[3, :-1] = 1
        if network:
            out = np.concatenate([out, np.pad(network.vectors(self.spelled(words, which)), ((0, 0), (0, 1)))])
        return out[:, np.append(place, len(distinct))]


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word (in its text) of windows that cover all words; the last one ends with the text."""
    many = np.maximum(np.ceil((counts - WINDOW) / STEP).astype(np.int64) + 1, 1)
    many[counts == 0] = 0
    text = np.repeat(np.arange(len(counts)), many)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STEP
    return text, np.minimum(first, np.maximum(counts[text] - WINDOW, 0))


def _sequences(words: Words, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the words of each step of some windows (time, windows), and whether the text has the step."""
    at = (words.firsts[text] + first) + np.arange(WINDOW)[:, None]
    real = at < words.firsts[text + 1]
    return np.where(real, at, len(words.hashes)), real


@dataclass
class ToxicityModel:
    """`slope` and `level` turn a text's highest window logit into its score."""

    leanings: Leanings
    network: Network
    slope: float = 1.0
    level: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score for each text; 0 without words."""
        words = hash_words(texts, MARKS)
        text, first = windows(words.counts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, _window_logits(self.network, self.leanings, words, text, first))
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.level, -700, 700))) * (words.counts > 0)


def _window_logits(network: Network, leanings: Leanings, words: Words, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    inputs, out = leanings.inputs(words, network), np.zeros(len(text))
    for k in range(0, len(text), _AT_ONCE):
        at, real = _sequences(words, text[k:k + _AT_ONCE], first[k:k + _AT_ONCE])
        out[k:k + _AT_ONCE] = network.logits(inputs[:, at].transpose(1, 0, 2), real)
    return out


def _calibrated(logits: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve through labelled values, by Newton's method with a small ridge.

    The curve aims a little inside 0 and 1, so that it stays flat enough where the values part the labels fully.
    """
    x, scale = np.column_stack([logits, np.ones(len(logits))]), max(float(np.abs(logits).max()), 1.0)
    x[:, 0] /= scale
    aim = np.where(label > 0, 1 - 1 / (label.sum() + 2), 1 / ((1 - label).sum() + 2))

    def loss(w: np.ndarray) -> float:
        return float((np.logaddexp(0, x @ w) - aim * (x @ w)).sum() + 0.005 * w @ w)

    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - aim) + 0.01 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
    return max(float(w[0]), 0.05) / scale, float(w[1])


def _features(words: Words, text: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of one text's words and runs."""
    own = np.arange(words.firsts[text], words.firsts[text + 1])
    slots = np.unique((words.hashes[own] % np.uint64(WORD_SLOTS)).astype(np.int64))
    return slots, np.unique(_runs(words, own)[0]) if len(own) else np.zeros(0, np.int64)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel | None:
    """A model of labelled texts; None unless both classes have texts.

    Each text trains the network with one window: first that whose words lean most to toxic ones, then
    also that which the network so far finds worst. Each text's own share is taken out of the leanings that
    its windows are read with, as new texts have none. One text in ASIDE trains no network and shows what its values mean.
    """
    totals = np.bincount(toxic, minlength=2)
    if not totals.all():
        return None
    seen = [(np.zeros(WORD_SLOTS, np.int32), np.zeros(RUN_SLOTS, np.int32)) for _ in range(2)]
    for first, end in text_slices(texts, _LESSON_BYTES):
        words = hash_words(texts.slice(first, end - first), MARKS)
        for k in range(end - first):
            for counts, slots in zip(seen[toxic[first + k]], _features(words, k), strict=True):
                counts[slots] += 1
    common = seen[0][0] + seen[1][0] >= COMMON
    vectors = np.cumsum(common, dtype=np.int32) * common
    tables = []  # leanings for clean texts, for toxic ones, and for new ones
    for own in ((0, 1), (1, 0), (0, 0)):
        tables.append(Leanings(*(_lean(np.maximum(t - own[0], 0), np.maximum(c - own[1], 0), totals[1], totals[0])
                                 for t, c in zip(seen[1], seen[0], strict=True)), vectors))
    network = Network(_INPUTS, words=int(common.sum()) + 1, runs=RUN_VECTORS)
    chosen, aside = [_lessons(texts, toxic, tables, None)], np.zeros(len(toxic), bool)
    for label in (0, 1):
        aside[np.flatnonzero(toxic == label)[ASIDE - 1::ASIDE]] = True
    for _ in range(ROUNDS):
        every = _joined(chosen)
        own = ~aside[every.text]
        network.train(every.x[..., own], every.real[:, own], every.label[own], every.spelled, every.words[:, own])
        chosen.append(_lessons(texts, toxic, tables, network))
    last = chosen[-1]
    new = aside[last.text] if len(np.unique(last.label[aside[last.text]])) == 2 else np.full(len(last.text), True)
    return ToxicityModel(tables[2], network, *_calibrated(last.bad[new], last.label[new]))


@dataclass
class Lessons:
    """Windows to learn from: their inputs, the steps that they have, each step's word in `spelled`, label, how bad they look, and text."""

    x: np.ndarray
    real: np.ndarray
    words: np.ndarray
    label: np.ndarray
    bad: np.ndarray
    text: np.ndarray
    spelled: Spelled


def _joined(parts: list[Lessons]) -> Lessons:
    before = np.cumsum([0] + [len(p.spelled.words) for p in parts])
    return Lessons(*(np.concatenate([getattr(p, name) for p in parts], -1) for name in ("x", "real")),
                   np.concatenate([p.words + b for p, b in zip(parts, before, strict=False)], -1),
                   *(np.concatenate([getattr(p, name) for p in parts]) for name in ("label", "bad", "text")), joined([p.spelled for p in parts]))


def _lessons(texts: pa.Array, toxic: np.ndarray, tables: list[Leanings], network: Network | None) -> Lessons:
    """Each text's worst window, by the network or else by its words' leanings."""
    out = []
    for first, end in text_slices(texts, _LESSON_BYTES):
        words = hash_words(texts.slice(first, end - first), MARKS)
        text, start = windows(words.counts)
        for label in (0, 1):
            own = toxic[first:end][text] == label
            mine, begin = text[own], start[own]
            at, real = _sequences(words, mine, begin)
            inputs = tables[label].inputs(words)
            bad = (_window_logits(network, tables[label], words, mine, begin) if network
                   else np.sort(np.maximum(inputs[0], inputs[2])[at], 0)[-3:].sum(0))
            order = np.lexsort((bad, mine))
            worst = order[np.append(mine[order][1:] != mine[order][:-1], True)[:len(order)]]
            at, real = at[:, worst], real[:, worst]
            used, place = np.unique(np.where(real, at, at[0]), return_inverse=True)  # a window's first step always has a word
            out.append(Lessons(inputs[:, at].transpose(1, 0, 2), real, place.reshape(at.shape), np.full(len(worst), label, np.float32),
                               bad[worst], mine[worst] + first, tables[label].spelled(words, used)))
    return _joined(out)


def examples(docs: DataFrame, known: DataFrame, most: int = EXAMPLES) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of up to `most` documents of each class, chosen by their ids' hashes."""
    chosen = None
    for label in (0, 1):
        own = known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = own if chosen is None else chosen.union(own)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "label")
    found = rows.toArrow().sort_by("doc_id").combine_chunks()
    texts = found["text"].cast(pa.large_string())
    return (pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())), found["label"].to_numpy().astype(np.int64)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, threshold: float = 0.3,
                    keep: bool = False) -> DataFrame:
    """doc_id, held_out, score and predicted for every document (doc_id, text), or all its columns and those with `keep`.

    The higher the score, the likelier labels.toxic is 1. Rows of the held-out fold aren't learned
    from. Null and empty texts, and texts without letters or digits, score 0; so do
    all texts if the labels don't have both classes.
    """
    known = lessons(labels, "toxic", folds, fold)
    texts, toxic = examples(docs, known)
    model = fit(texts, toxic)
    if model:  # fitted on as many of each class as there are, up to a number; scores are for their share in the labels
        count = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
        model.level += float(np.log(count[1] / count[0]) - np.log(toxic.sum() / (1 - toxic).sum()))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size and a few weights

    def score(texts: pa.Array) -> list:
        return [shared.value.scores(texts) if shared.value else np.zeros(len(texts))]

    scored = (with_text_columns(docs if keep else docs.select("doc_id", "text"), "score double", score, drop_text=not keep)
              .withColumn("held_out", held_out(F.col("doc_id"), folds, fold))
              .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
    return scored if keep else scored.select("doc_id", "held_out", "score", "predicted")
