import random

import numpy as np
import pyarrow as pa

from cardaudit.llm.labelled import held_out
from cardaudit.llm.toxicity import fit, hashed_terms, score, train


def test_terms_ignore_case_punctuation_and_repeats():
    terms, first = hashed_terms(pa.array(["Tea, tea TEA!", "tea", None, "", "teapots"]))
    texts = [set(terms[a:b].tolist()) for a, b in zip(first, first[1:])]
    assert texts[0] == texts[1] and len(texts[0]) == 1
    assert texts[2] == texts[3] == set()
    assert len(texts[4]) == 5  # the word and its beginnings of 3 to 6 letters


def test_learns_pairs_that_sums_of_weights_cannot_tell():
    """Of four terms only the pairs 0 with 1 and 2 with 3 make label 1."""
    rng = np.random.default_rng(2)
    rows = [sorted(rng.choice(4, rng.integers(0, 3), replace=False).tolist()) + [10 + int(rng.integers(30))] for _ in range(4000)]
    labels = np.array([float(r[:-1] in ([0, 1], [2, 3])) for r in rows])
    first = np.r_[0, np.cumsum([len(r) for r in rows])]
    terms = np.array([t for r in rows for t in r])
    model = fit(terms, first, labels, rounds=400)
    places = model.place[terms]
    known = places < len(model.weight) - 1
    total, _ = model._total(places[known], np.r_[0, np.cumsum(known)][first])
    assert ((total > 0) == labels).mean() > 0.97


def test_learns_terms_that_say_nothing_apart():
    """Label 1 is whether the first two terms agree; all others say nothing."""
    rng = np.random.default_rng(5)
    has = rng.random((4000, 300)) < np.r_[[0.5] * 2, rng.uniform(0.01, 0.3, 298)]
    labels = (has[:, 0] == has[:, 1]).astype(float)
    rows = [np.flatnonzero(r) for r in has]
    terms, first = np.concatenate(rows), np.r_[0, np.cumsum([len(r) for r in rows])]
    learned = fit(terms[: first[3000]], first[:3001], labels[:3000], rounds=400)
    places = learned.place[terms]
    known = places < len(learned.weight) - 1
    total, _ = learned._total(places[known], np.r_[0, np.cumsum(known)][first])
    assert ((total > 0) == labels)[3000:].mean() > 0.95


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    words = [f"word{k}" for k in range(400)]
    insults = ["grumblehead", "dunderpate", "mudbrain"]  # made up for the test
    rows = []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 80))]
        if i % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(insults).title() + ",")
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (1000, "", "x"), (1001, "a " * 300_000, "x"), (1, rows[1][1], "x")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5000, 0), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score(docs, train(docs, labels)).select("*", held_out().alias("held_out")).collect()}
    apart = [(i, q) for i, _, q in rows if got[i].held_out]
    assert len(apart) > 120 and np.mean([(got[i].score >= 0.5) == q for i, q in apart]) > 0.97
    assert len(got) == 903 and all(0 <= r.score <= 1 for r in got.values()) and got[1000].score < 0.5
    assert score(docs.limit(0), train(docs, labels.limit(0))).collect() == []
