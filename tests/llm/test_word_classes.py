"""The class language model: counts against a plain version, exchange moves against full recounts, held-out texts."""

from __future__ import annotations

import collections
import math
import re
import zlib

import numpy as np
import pytest

from tidewire.llm import word_classes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up sentences in which kinds of words alternate, and odd rows."""
    rng = np.random.default_rng(3)
    kinds = [[f"{kind}{k}" for k in range(30)] for kind in ("the", "Big", "dog", "runs")]
    texts = [" ".join(str(rng.choice(kinds[k % 4])) for k in range(int(rng.integers(4, 80)))) for _ in range(600)]
    odd = [None, "", " \n", "neverseen", "once upon\x0ba time ÄÖ", "long " * 20_000, texts[0], "the1 " * 9]
    return [(k, text, "old") for k, text in enumerate(texts + odd)] + [(None, "no id", "x"), (3, texts[3], "old")]


def test_scores_equal_plain_counts(spark, rows):
    found = word_classes.class_scores(spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)).collect()
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None] for _, text, _ in rows]
    apart = [k is not None and zlib.crc32(str(k).encode()) % 7 == 2 for k, _, _ in rows]
    counts = collections.Counter(t for own, out in zip(tokens, apart, strict=True) if not out for t in own)
    total = sum(counts.values())
    want = collections.Counter()
    for (k, _, _), own, out in zip(rows, tokens, apart, strict=True):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        want[k, out, len(own), sum(counts[t] > 0 for t in own), total, round(base, 4)] += 1
    assert collections.Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.3 * sum(r.n_tokens for r in held)
    assert all(r.score < 0 and r.perplexity > 1 for r in found)


def test_moves_gain_what_a_recount_says():
    rng = np.random.default_rng(4)
    units, size = rng.integers(0, 40, 5000), word_classes.CLASSES
    classes = np.append(0, 1 + np.arange(39) % 9)

    def recounted(classes):
        out = np.zeros((size, size), np.int64)
        np.add.at(out, (classes[units[:-1]], classes[units[1:]]), 1)
        return out

    for unit in (1, 17, 39):
        before = np.bincount(classes[units[:-1][units[1:] == unit]], minlength=size)
        after = np.bincount(classes[units[1:][units[:-1] == unit]], minlength=size)
        itself = int(((units[:-1] == unit) & (units[1:] == unit)).sum())
        best = word_classes.best_class(recounted(classes), int(classes[unit]), before, after, itself)
        values = []
        for other in range(1, size):
            moved = classes.copy()
            moved[unit] = other
            values.append(word_classes.shared_information(recounted(moved)))
        assert values[best - 1] == pytest.approx(max(values), abs=1e-6)


def test_empty_tables(spark):
    for rows in ([], [(1, None)], [(5, "some words")]):
        found = word_classes.class_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert len(found) == len(rows)
