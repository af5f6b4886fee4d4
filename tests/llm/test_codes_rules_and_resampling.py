"""Vector codes, the rule ensemble and importance resampling, against brute force and held-out labels.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from orderlens.llm.resampling import Features, resample
from orderlens.llm.rule_ensemble import STATISTICS, Rule, fit_rules, measure_texts, score_quality, tree_rules
from orderlens.llm.texts import Memo
from orderlens.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks, nearest_entries

os.environ["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

VECTORS = "vec_id bigint, embedding array<float>, code string"


def test_nearest_entry_equals_all_distances():
    draw = np.random.default_rng(1)
    for size, width in ((1, 3), (16, 8), (40, 2)):
        entries = draw.integers(-6, 6, (size, width))
        entries[size // 2 :: 3] = entries[0]  # equal entries tie
        parts = draw.integers(-9, 9, (500, width))
        far = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, best = nearest_entries(parts, entries)
        assert found.tolist() == far.argmin(axis=1).tolist() and best.tolist() == far.min(axis=1).tolist()


def test_vector_codes_against_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [row.tolist() for row in draw.normal(0, 0.2, (300, 8)).astype(np.float32)]
    broken = [None, [], [0.1] * 7, [0.1] * 7 + [None], [0.1] * 7 + [math.nan], [0.1] * 7 + [-math.inf]]
    rows = [(i, own, "other") for i, own in enumerate([*vectors, vectors[0], *broken])] + [(None, vectors[1], None)]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    books = fit_codebooks(table, parts=4, entries=5, rounds=3, scale=1000)

    known = np.floor(1000 * np.array([*vectors, vectors[0], vectors[1]], np.float64)).astype(int).reshape(-1, 4, 2)
    entries = known[:5].copy()
    for _ in range(3):
        nearest = ((known[:, None] - entries) ** 2).sum(axis=3).argmin(axis=1)
        for part in range(4):
            for number in set(nearest[:, part].tolist()):
                entries[number, part] = known[nearest[:, part] == number, part].sum(axis=0) // (nearest[:, part] == number).sum()
    assert books.entries.tolist() == entries.transpose(1, 0, 2).tolist()

    far = ((known[:, None] - entries) ** 2).sum(axis=3)
    got = {row.vec_id: row for row in decode_vectors(encode_vectors(table, books), books).collect()}
    assert sorted(got, key=str) == sorted([*range(301), None], key=str)
    for place, vec_id in enumerate([*range(301), None]):
        assert list(got[vec_id].code) == far[place].argmin(axis=0).tolist()
        assert got[vec_id].error == far[place].min(axis=0).sum()
        stands_for = np.rint(1000 * np.array(got[vec_id].vector)).astype(int)
        assert ((stands_for - known[place].ravel()) ** 2).sum() == got[vec_id].error


def test_vectors_that_cannot_be_cut_or_are_missing(spark):
    table = spark.createDataFrame([(1, [1e30, 2.0, 3.0], None), (2, None, None)], VECTORS)
    with pytest.raises(ValueError, match="3 components"):
        fit_codebooks(table, parts=2)
    huge = encode_vectors(table, fit_codebooks(table, parts=3)).collect()
    assert [(row.vec_id, row.error) for row in huge] == [(1, 0)]
    assert fit_codebooks(table.where("vec_id = 2")) is None
    assert encode_vectors(table, None).count() == 0


def poor_and_good_texts() -> tuple[list[str | None], list[int]]:
    draw, texts, labels = random.Random(4), [], []
    for i in range(400):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(draw.randint(5, 60))]
        spoiled = {0: [w + "##" for w in words], 1: [w.upper() for w in words], 2: words[:1] * 30}.get(i % 6, words)
        texts.append(" ".join(spoiled))
        labels.append(int(i % 6 > 2))
    return texts, labels


def test_rules_judge_held_out_texts(spark):
    texts, labels = poor_and_good_texts()
    rows = [(i, text, i) for i, text in enumerate([*texts, None, "", "é" * 5000, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    labelled = spark.createDataFrame([*((i, labels[i]) for i in range(200)), (None, 1), (3, None), (5, 7)], "doc_id bigint, quality int")
    found = {row.doc_id: row for row in score_quality(docs, labelled).collect()}
    assert sorted(found) == list(range(404))
    assert np.mean([found[i].predicted == labels[i] for i in range(200, 400)]) > 0.97
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found.values())
    assert found[403].score == found[0].score and found[400].score == found[401].score
    assert score_quality(docs.limit(0), labelled).count() == 0


def test_without_both_labels_no_rule_is_learned(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    assert [row.score for row in score_quality(docs, labels).collect()] == pytest.approx([2 / 3] * 2)
    assert [row.score for row in score_quality(docs, labels.limit(0)).collect()] == [0.5, 0.5]


def test_rules_are_sparse_and_hold_as_written(spark):
    texts, labels = poor_and_good_texts()
    measured = measure_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).persist()
    model = fit_rules(measured, spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int"))
    assert 0 < len(model.rules) < 40
    held = measured.select(*STATISTICS, *(rule.column().alias(f"rule{i}") for i, (rule, _) in enumerate(model.rules)))
    for row in held.collect():
        for i, (rule, _) in enumerate(model.rules):
            assert row[f"rule{i}"] == all((row[name] > limit) == above for name, above, limit in rule.limits)


def test_every_path_of_a_tree_is_a_rule():
    tree = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5
  If (feature 0 <= 4.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 4.5)
   Predict: 1.0
"""
    limits = {((STATISTICS[0], False, 4.5),), ((STATISTICS[0], False, 1e-4),), ((STATISTICS[0], True, 4.5),)}
    both = ((STATISTICS[0], False, 4.5), (STATISTICS[0], True, 1e-4))
    assert tree_rules(tree) == {Rule(own) for own in [*limits, both]}


TEXTS = [None, "", "  !? ", "The cat", "the CAT the cat.", "Ünï 漢字 x\x00y İ", "end", "start " + "word " * 3000, "a b c d e", "the cat"]


def runs(text: str | None, longest: int) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [crc32(run.encode()) % 50 for run in found]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_do_not_cross_texts(longest):
    texts = [text or "" for text in TEXTS]
    owners, places, n_words = Features(longest, 50).of(texts, Memo(crc32))
    for i, text in enumerate(texts):
        assert sorted(places[owners == i].tolist()) == sorted(runs(text, longest))
        assert n_words[i] == len(runs(text, 1))


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_against_brute_force(spark, longest):
    texts = [*TEXTS, *(" ".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(60))]
    rows = [*enumerate(texts), (4, texts[4])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, rank string")
    target = spark.createDataFrame([("a b a b cat",), (None,)], "text string")
    got = resample(docs, target, percent=30, min_words=4, features=Features(longest, 50), seed=5).collect()

    corpus, wanted = Counter(), Counter(runs("a b a b cat", longest))
    for _, text in rows:
        corpus.update(runs(text, longest))
    gains = [
        math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50))))
        for b in range(50)
    ]
    expected, long_enough = [], []
    for doc_id, text in rows:
        own = runs(text, longest)
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        noise = (int(sha256(f"5:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
        long_enough += [expected[-1]] if len(runs(text, 1)) >= 4 else []
    assert sorted(tuple(row)[:4] for row in got) == sorted(expected)
    drawn = sorted(long_enough, key=lambda row: (-row[3], row[0]))[: 30 * len(long_enough) // 100]
    ranked = sorted((row for row in got if row.rank), key=lambda row: row.rank)
    assert [row.rank for row in ranked] == list(range(1, len(drawn) + 1))
    assert [tuple(row)[:4] for row in ranked] == drawn
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == len(rows)
