import random

import numpy as np
import pyarrow as pa
import pytest

from cardaudit.llm.labelled import held_out, training_texts
from cardaudit.llm.quality_model import STATISTICS, fit, score, statistics, train, tree


def test_statistics_of_known_texts():
    texts = pa.array(["skip me", "Ab ab ab 12!", None, "", " \n ", "x#x X"])[1:]
    got = [dict(zip(STATISTICS, row)) for row in statistics(texts).tolist()]
    assert got[0] == pytest.approx({
        "words": 4, "bytes_per_word": 3, "symbols": 0, "capitals": 1 / 12, "marks": 1 / 12, "digits": 2 / 12,
        "repeats_of_the_word_before": 1 / 4, "distinct_words": 3 / 4})
    assert got[1]["words"] == got[2]["words"] == got[3]["words"] == 0
    assert got[4]["symbols"] == got[4]["capitals"] == 1 / 5


def test_tree_finds_an_interaction():
    gradient = np.array([[5.0, -5.0], [-5.0, 5.1]])
    found = tree(gradient, np.ones((2, 2)), depth=2)
    assert (np.sign(found) == np.sign(gradient)).all()


def test_fit_learns_single_effects_and_pairs():
    rng = np.random.default_rng(0)
    values = rng.random((6000, 4))
    labels = ((values[:, 0] > 0.3) & ((values[:, 1] > 0.5) == (values[:, 2] > 0.5))).astype(float)
    model = fit(values[:4000], labels[:4000])
    right = (model.scores(values[4000:]) > 0.5) == labels[4000:]
    assert right.mean() > 0.93
    assert any(len(key) == 2 for key in model.tables)


def test_without_both_labels_the_score_is_their_share():
    assert fit(np.ones((8, 2)), np.ones(8)).scores(np.zeros((3, 2))) == pytest.approx(0.9)
    assert fit(np.zeros((0, 2)), np.zeros(0)).scores(np.zeros((1, 2))) == pytest.approx(0.5)


def corpus(rows):
    """Made-up prose, and made-up junk of symbols and repeated words."""
    rng = random.Random(1)
    words = ["river", "stone", "walks", "under", "light", "evening", "quiet", "paper", "window", "garden"]
    texts = []
    for i in range(rows):
        some = [rng.choice(words) for _ in range(rng.randrange(20, 60))]
        if i % 3 == 0:
            some = [w + "&&&" for w in some] if i % 2 else some[:1] * 40
        texts.append((i, " ".join(some), int(i % 3 > 0)))
    return texts


def test_held_out_accuracy_and_odd_rows(spark):
    rows = corpus(600)
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (1000, "", "x"), (1001, "a " * 300_000, "x"), (1, rows[1][1], "x")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score(docs, train(docs, labels)).select("*", held_out().alias("held_out")).collect()}
    apart = [(i, q) for i, _, q in rows if got[i].held_out]
    assert len(apart) > 80 and np.mean([(got[i].score > 0.5) == q for i, q in apart]) > 0.97
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got.values())
    assert score(docs.limit(0), train(docs, labels.limit(0))).collect() == []


def test_training_rows_are_bounded_and_outside_the_fold(spark):
    docs = spark.range(500).selectExpr("id doc_id", "string(id) text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) quality")
    ids = [int(r.text) for r in training_texts(docs, labels, "quality", 100).collect()]
    assert len(ids) == len(set(ids)) == 100
    assert docs.where(held_out() & docs.doc_id.isin(ids)).count() == 0
