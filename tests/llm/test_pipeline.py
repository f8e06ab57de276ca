import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def corpus():
    """Made-up prose, junk, copies and a passage that many documents share."""
    rng = random.Random(0)
    sentence = lambda: " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(6, 16))) + "."
    passage = " ".join(sentence() for _ in range(6))
    docs, labels = [], []
    for i in range(240):
        text = " ".join(sentence() for _ in range(12))
        if i % 6 == 1:
            text = text.replace(" ", "&&& ")
        elif i % 6 == 2:
            text = docs[i - 2][1]
        elif i % 6 == 3:
            text += "\n" + passage + "\n" + sentence()
        docs.append((i, text, "en", "big" if i % 3 else None, len(text)))
        labels.append((i, int(i % 6 != 1)))
    return docs, labels, passage


def test_each_stage_takes_effect(spark, work_dir):
    docs, labels, passage = corpus()
    write(spark, work_dir, docs, labels)
    frame, ids = spark.read.parquet(f"{work_dir}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        frame = spark.createDataFrame(stage(spark, frame, work_dir).collect(), COLUMNS)
        assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids[name] = Counter(r.doc_id for r in frame.collect())
        if name == "repeated passages":
            rows = frame.collect()
            assert sum(passage in r.text for r in rows) == 1
            assert all(r.n_chars == len(r.text) for r in rows)
    assert set(ids["quality classifier"]) == {i for i in range(240) if i % 6 != 1}
    assert set(ids["near duplicates"]) == {i for i in range(240) if i % 6 not in (1, 2)}
    assert set(ids["repeated passages"]) == set(ids["near duplicates"])
    assert set(ids["source mixing"]) == set(ids["near duplicates"]) and max(ids["source mixing"].values()) == 2
    rows = STAGES[-1][1](spark, frame, work_dir).collect()
    assert {r.doc_id for r in rows} == set(ids["source mixing"])
    assert all(len(np.frombuffer(r.tokens, "<u4")) == r.length for r in rows)


def test_unrelated_texts_with_one_id_are_no_near_duplicates(spark, work_dir):
    docs, _, _ = corpus()
    one, other = docs[0][1], docs[4][1]
    rows = [(5, one), (5, other), (5, one), (6, other), (None, one)]
    frame = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], COLUMNS)
    got = Counter((r.doc_id, r.text) for r in dict(STAGES)["near duplicates"](spark, frame, work_dir).collect())
    assert got == Counter([(5, one), (5, other), (None, one)])


def test_odd_rows(spark, work_dir):
    docs, labels, _ = corpus()
    odd = [(None, docs[0][1], None, None, None), (900, None, None, "x", None), (901, "", "en", "x", 0), (0, *docs[0][1:]),
           (902, "long text " * 40_000, "en", "x", 400_000)]
    write(spark, work_dir, docs + odd, labels + [(None, 1), (0, None)])
    assert run(spark, work_dir).count() > 0


def test_empty_tables_and_extra_columns(spark, work_dir):
    write(spark, work_dir, [], [])
    assert run(spark, work_dir).collect() == []
    clashing = spark.createDataFrame([(1, "some text here", "s", 5, 6, "t")],
                                     "doc_id long, text string, source string, tokens int, epoch int, removed_sentences string")
    for _, stage in STAGES[:-1]:
        assert stage(spark, clashing, work_dir).collect() == clashing.collect()


def test_errors_are_not_hidden(spark, work_dir):
    with pytest.raises(Exception, match="(?i)path"):
        corpus_pipeline.run(spark, work_dir)
