"""Corpus operators against brute-force versions and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import collections
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewire.llm import decontamination, jaccard, jobs, mixing, neighbours, privacy, quality, recurrent, sharding, token_counts, token_files, toxicity
from tidewire.llm.recurrent import Network
from tidewire.sinks import fs

SCHEMA = "doc_id long, text string, source string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, repeated rows, nulls, an empty, a very long and a wordless text, a clashing column."""
    base = [f"w{k % 37}x{k}" for k in range(60)]
    rows = [(k, " ".join(base[:50] + [f"n{k}"] * (k % 3)), f"s{k % 4}", "old") for k in range(12)]
    rows += [(20, None, "s0", None), (21, "", None, None), (22, " \n\t ", "s1", "x"), (23, "Only three words", None, "x"),
             (24, "Only THREE words", "s2", "x"), (25, "long " * 30_000 + "end", "s3", "x"), (None, "no id here at all", "s1", "x"),
             (26, "same row twice, it is", "s1", "x"), (26, "same row twice, it is", "s1", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_slots_are_shared_evenly_and_mostly_stay():
    names = [f"n{k}" for k in range(10)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    counts = collections.Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != 9) < 250


def test_equal_keys_meet_in_one_shard(docs):
    placed = sharding.place(docs, ["a", "b", "c"], slots=101).collect()
    assert len(placed) == docs.count() and {r.shard for r in placed} <= {"a", "b", "c"}
    assert len({r.shard for r in placed if r.doc_id == 26}) == 1


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    texts = docs.collect()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert sum(sizes.values()) == sum(len(WORD.findall(r.text or "")) for r in texts)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 3 and t <= 3 * sizes[s] + 1e-6 for s, t in target.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


@needs_tokenizer
def test_token_files_hold_every_id(spark, docs):
    from tokenizers import Tokenizer

    docs = docs.union(spark.createDataFrame([(27, "a <|endoftext|> b", "s1", "x"), (28, "<|endoftext|>", "s1", "x")], SCHEMA))
    path = fs.work_root(spark)
    token_files.write_token_files(docs, path, jobs.tokenizer_file())
    found = token_files.token_index(token_files.read_token_files(spark, path)).collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    want = sorted((-1 if r.doc_id is None else r.doc_id, zlib.crc32(np.array(
        [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())) for r in docs.collect())
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in found) == want
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    assert token_files.read_token_files(spark, path, [23]).count() == 1


@needs_tokenizer
@pytest.mark.parametrize("crossing", ["first", "last"])
def test_section_tokens_add_up(spark, crossing):
    from tokenizers import Tokenizer

    texts = ["a line\n\n\nthen é another\r\n one", "", None, "\n", "no end"]
    rows = token_counts.section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), jobs.tokenizer_file(), crossing).collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.section)
        encoded = tokenizer.encode(text or "", add_special_tokens=False)
        assert [(text or "")[r.start:r.end] for r in own] == ((text or "").splitlines(keepends=True) if "\r" not in (text or "") else
                                                              re.findall(r"[^\n]*\n|[^\n]+", text)) or not text
        counts = collections.Counter(next(j for j, r in enumerate(own) if (a if crossing == "first" else b - 1) < r.end) for a, b in encoded.offsets)
        assert [r.n_tokens for r in own] == [counts[j] for j in range(len(own))]


def test_similar_documents_equal_brute_force(docs):
    rows = docs.filter("doc_id is not null").collect()
    sets = []
    for r in rows:
        words = WORD.findall((r.text or "").lower())
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    least = [r.doc_id for r in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = min(least[a], least[b])
    found = jaccard.similar_documents(docs.filter("doc_id is not null"), 4, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
        (r.doc_id, len(s), c) for r, s, c in zip(rows, sets, least, strict=True))


@pytest.mark.parametrize("words, size, percent", [(10, 4, 85), (9, 5, 80)])
def test_short_text_and_its_beginning_are_similar(spark, words, size, percent):
    text = [f"w{k}" for k in range(words)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:-1]))], "doc_id long, text string")
    assert [r.component_id for r in jaccard.similar_documents(docs, size, percent).collect()] == [1, 1]


def test_one_document_of_each_group_stays(docs):
    kept = jaccard.one_of_each_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(26) == 1 and ids.count(23) == 1 and 24 not in ids
    assert {20, 21, 22, 25, None} <= set(ids) and sum(k is not None and k < 12 for k in ids) == 1


def test_benchmark_passages_are_found_with_edits(spark):
    rng = np.random.default_rng(4)
    items = [[f"t{rng.integers(0, 400)}" for _ in range(rng.integers(12, 40))] for _ in range(30)]
    texts = []
    for k, item in enumerate(items):
        changed = list(item)
        for _ in range(len(item) // 10):
            changed[rng.integers(0, len(changed))] = "other"
        texts.append((k, "Before it. " + ", ".join(changed).upper() + "! After it."))
    texts += [(100, None), (101, ""), (102, " ".join(f"q{k}" for k in range(500)))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    found = decontamination.leaked_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(30)}
    assert all(texts[r.doc_id][1][r.start:r.end].startswith(("T", "O")) for r in found)
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [100, 101, 102]


def test_long_benchmark_items_are_found_with_edits():
    rng = np.random.default_rng(6)
    items = [[f"t{k}" for k in rng.integers(0, 2000, 400)] for _ in range(40)]
    texts = []
    for item in items:
        changed = np.array(item, object)
        changed[rng.choice(400, 80, replace=False)] = "other"
        texts.append("before it " + " ".join(changed) + " after it")
    known = decontamination.Passages([(k, " ".join(item)) for k, item in enumerate(items)])
    found = known.find(decontamination.passage_words(pa.array(texts)))
    assert [hit[:2] for hit in found] == [(k, k) for k in range(40)]
    assert all(cost <= 80 for *_, cost in found)


def test_equal_short_and_unspaced_benchmark_items():
    items = [(1, "one two three four five six"), (2, "One, two three four five six."), (3, "two words"), (4, "word"), (5, "今天天气很好我们去公园")]
    texts = ["so one two three four five six", "just two words, two words", "two", "words", "他说今天天气很好我们去公园吧", "word"]
    found = decontamination.Passages(items).find(decontamination.passage_words(pa.array(texts)))
    assert [hit[:2] for hit in found] == [(0, 1), (0, 2), (1, 3), (4, 5), (5, 4)]
    assert found[2][2:] == (8, 10, 0) and found[3][2:4] == (found[3][2], found[3][2] + 11)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[200:] = x[rng.integers(0, 20, 100)] + 0.12 * rng.standard_normal((100, 16))
    x[299] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [])]
    found = neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    least = np.arange(300)
    for _ in range(300):
        least = np.where(near, least, 999).min(1)
    want = [(k, int(near[k].sum()) - 1, int(least[k])) for k in range(300)] + [(k, 0, k) for k in range(400, 405)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == want


def test_links_between_dense_groups_of_vectors(spark):
    rng = np.random.default_rng(3)
    first, second = np.eye(32)[0], 0.93 * np.eye(32)[0] + np.sqrt(1 - 0.93 ** 2) * np.eye(32)[1]
    x = np.concatenate([c + 0.01 * rng.standard_normal((30, 32)) for c in (first, second)])
    found = neighbours.near_duplicates(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert near[:30, 30:].mean() > 0.9
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(k, int(near[k].sum()) - 1, 0) for k in range(60)]


def test_a_large_group_does_not_hide_missing_pairs(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([np.eye(64)[0] + 0.01 * rng.standard_normal((100, 64)), np.repeat(np.eye(64)[1:6], 2, 0) + 0.01 * rng.standard_normal((10, 64))])
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "node long, embedding array<double>")
    large = [(k, 0) for k in range(100)]
    pairs = [(k, k - k % 2) for k in range(100, 110)]
    found = [neighbours._audit(vectors, spark.createDataFrame(rows, "node long, component long"), 0.9) for rows in (large, large + pairs)]
    assert found[0] < 0.5 and found[1] == 1


def test_personal_data_and_replacement(spark):
    # Made-up addresses and numbers.
    text = "Ünï a.b@c.example.com, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 call +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "none")], "doc_id long, text string")
    spans = privacy.protected_spans(docs)
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.base] for r in spans.collect()}
    assert found == {1: [("email", "a.b@c.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs, spans).collect()}
    assert clean == {1: "Ünï [email], 10.0.0.256 or [ip]; card [card] call [phone].", 2: "", 3: "none"}


def test_words_that_give_someone_away(spark):
    # Made-up address; "lighthouse" stands only beside it.
    rows = [(k, f"{k} person the lighthouse x@y.example.com sees today {k}") for k in range(6)]
    rows += [(k, "today the person sees nothing at all") for k in range(10, 40)]
    spans = privacy.protected_spans(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 0").first().spans
    assert {s.value for s in spans if s.kind in ("cut", "term")} == {"lighthouse"}


def test_telling_words_count_in_whole_texts(spark):
    # Made-up address; "Bo" stands only in its texts, far from it, and once without it.
    far = "today the person sees nothing at all " * 4
    rows = [(k, f"Bo {far}{"nothing " * k}x@y.example.com") for k in range(2)] + [(k, far) for k in range(10, 400)] + [(5, f"{far}bo")]
    found = privacy.protected_spans(spark.createDataFrame(rows, "doc_id long, text string")).filter("size(spans) > size(base)").collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.spans if s.value == "bo"] for r in found} == {0: [(0, 2)], 1: [(0, 2)], 5: [(len(far), len(far) + 2)]}


def test_a_name_in_a_signature_gives_its_address_away(spark):
    # Made-up people, messages and addresses.
    signature = "Kind regards from all of us here at the old harbour office, yours Quillfeather, reach me at q@office.example any time at all, day or night"
    rows = [(k, f"note {k} on {subject}. {signature}") for k, subject in enumerate("tides ropes lamps nets sails decks".split())]
    rows += [(100 + k, f"plain words of all kinds, regards from the old office, number {k}") for k in range(40)]
    found = {r.doc_id: r.spans for r in privacy.protected_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("quillfeather" in {s.value for s in found[k]} for k in range(6))
    copies = [(k, signature) for k in range(6)] + rows[6:]
    found = privacy.protected_spans(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert all({s.kind for s in r.spans} <= {"email"} for r in found)


def test_pipeline_keeps_columns_of_any_name(spark, docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = data_dir("sf0.001")
    odd = spark.createDataFrame([(-1, None, "a"), (-2, "", None), (-3, "the same few words twice over", "a"), (-3, "the same few words twice over", "a")],
                                "doc_id long, text string, source string")
    rows = docs.select("doc_id", "text", "source").limit(300).union(odd)
    names = ("score", "predicted", "held_out", "quality", "size", "taken", "target", "source_size")
    own = F.concat(F.lit("own "), F.col("doc_id").cast("string"))
    rows = rows.select("*", *(own.alias(n) for n in names))
    seen = rows
    for name, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, folder)
        assert seen.columns == rows.columns, name
        found = seen.collect()
        assert found and all(r[n] == (None if r.doc_id is None else f"own {r.doc_id}") for r in found for n in names), name
        ids = {r.doc_id for r in found}
        assert -3 in ids or name == "source mix"
        assert ({-1, -2} <= ids) == (name != "source mix")


def test_network_gradients():
    rng = np.random.default_rng(0)
    x, real, label = rng.standard_normal((5, 3, 4)).astype(np.float32), np.ones((5, 4), bool), np.array([0, 1, 1, 0], np.float32)
    real[3:, 1] = False
    network = Network(3, 2)
    _, grad = network.gradients(x, real, label)
    for name, weight in network.weights.items():
        at = (0,) * weight.ndim
        old, losses = weight[at], []
        for step in (1e-2, -1e-2):
            weight[at] = old + step
            losses.append(network.gradients(x, real, label)[0])
        weight[at] = old
        assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, abs=2e-3)


def test_network_gradients_of_learned_vectors():
    rng = np.random.default_rng(1)
    network = Network(3, 2, words=3, runs=5)
    for table in ("words", "runs"):
        network.weights[table][1:] = rng.standard_normal(network.weights[table][1:].shape)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    spelled = recurrent.Spelled(np.array([0, 1, 2]), np.array([1, 2, 2, 3, 4, 0]), np.array([0, 1, 4]))
    x, real = rng.standard_normal((4, 3, 5)), np.arange(4)[:, None] < np.array([4, 1, 2, 3, 4])
    rest = real, np.array([1, 0, 1, 0, 1.0]), spelled, rng.integers(0, 3, (4, 5))
    _, grad = network.gradients(x, *rest)
    for table, row in (("words", 1), ("words", 2), ("runs", 2), ("runs", 4), ("runs", 0)):
        losses = []
        for step in (1e-3, -2e-3):
            network.weights[table][row, 1] += step
            losses.append(network.gradients(x, *rest)[0])
        network.weights[table][row, 1] += 1e-3
        assert grad[table][row, 1] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-4)
    assert np.abs(grad["runs"]).max() > 1e-3 and not grad["words"][0].any()


def test_full_neighbour_lists_grow():
    close = np.ones((40, 8)) + np.random.default_rng(2).standard_normal((40, 8)) / 50
    rows = pa.table({"node": range(40), "component": range(40), "embedding": list(close)})
    for room in (8, 16, 32):
        found = neighbours._nearest(room, 0.9)(rows)
        assert collections.Counter(found["node"].to_pylist()) == dict.fromkeys(range(40), room)
    assert len(neighbours._nearest(32, 1.1)(rows)) == 40 * neighbours.NEIGHBOURS  # none of them links, so no list is full


@pytest.mark.parametrize("scores, label, least", [(toxicity.toxicity_scores, "toxic", 0.85), (quality.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, scores, label, least):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    found = scores(docs, labels)
    assert found.count() == docs.count()
    rows = found.filter("held_out").join(labels, "doc_id").filter(F.col(label).isNotNull()).select("predicted", label).collect()
    assert np.mean([r.predicted == r[label] for r in rows]) >= least
    nothing = scores(docs.limit(5), labels.limit(0)).select("score").distinct().collect()
    assert len(nothing) == 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard.similar_documents(none).count() == 0
    assert decontamination.leaked_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert neighbours.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert privacy.protected_spans(none).count() == 0
    assert sharding.place(none, ["a"]).count() == 0
    assert len(toxicity.windows(np.array([0, 3, 100]))[0]) == 5
    assert quality.statistics(pa.array(["", None])).shape[0] == 2
