import math
import random
from collections import Counter

import pytest

from cardaudit.llm import search
from cardaudit.llm.search import B, K1, top_documents


def brute_force(texts, queries, k):
    """BM25 of every query with every document."""
    terms = [Counter(w.strip(search.PUNCTUATION) for w in (t or "").lower().split()) for _, t in texts]
    for c in terms:
        c.pop("", None)
    mean = sum(sum(c.values()) for c in terms) / len(texts)
    seen = Counter(t for c in terms for t in c)
    out = {}
    for query, text in queries:
        asked = Counter(w.strip(search.PUNCTUATION) for w in (text or "").lower().split())
        scores = []
        for (doc, _), c in zip(texts, terms):
            score = sum(n * math.log(1 + (len(texts) - seen[t] + 0.5) / (seen[t] + 0.5)) * c[t] * (K1 + 1)
                        / (c[t] + K1 * (1 - B + B * sum(c.values()) / mean)) for t, n in asked.items() if c[t] and t)
            if score:
                scores.append((-score, doc))
        out[query] = sorted(scores)[:k]
    return out


@pytest.mark.parametrize("shard_rows", [20_000, 60])
def test_equals_scoring_every_document(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6)) % 800}" for _ in range(4000)]
    texts = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 120)))) for i in range(500)]
    texts += [(900, None), (901, ""), (902, "..., !"), (903, texts[5][1]), (904, texts[5][1].upper() + "!"), (905, "w1 " * 100_000)]
    queries = [(f"q{i}", t) for i, t in texts[:30] + texts[-6:]] + [("unseen", "nothing like it")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string")
    got = {}
    for r in top_documents(docs, spark.createDataFrame(queries, "query_id string, text string"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.doc_id))
    expected = {q: s for q, s in brute_force(texts, queries, len(texts)).items() if s}
    assert got.keys() == expected.keys()
    for query, rows in got.items():
        assert [s for s, _ in rows] == pytest.approx([-s for s, _ in expected[query][:7]], rel=1e-5)
        # Every rank names a document that has this score.
        score_of = {doc: -s for s, doc in expected[query]}
        assert len({doc for _, doc in rows}) == len(rows)
        assert [s for s, _ in rows] == pytest.approx([score_of[doc] for _, doc in rows], rel=1e-5)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red"), (3, "blue")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "Red!")], "query_id long, text string")
    rows = top_documents(docs, queries).orderBy("rank").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1]
    assert top_documents(docs.limit(0), queries).collect() == top_documents(docs, queries.limit(0)).collect() == []


def test_copies_in_different_shards_tie_and_go_by_id(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 40)
    rng = random.Random(3)
    text = " ".join(f"w{rng.randrange(60)}" for _ in range(90))
    rows = [(i, text if i % 3 else " ".join(f"w{rng.randrange(90)}" for _ in range(40))) for i in range(300)]
    found = top_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, text)], "query_id long, text string"), k=20)
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [i for i in range(300) if i % 3][:20]


def test_texts_without_common_terms(spark):
    docs = spark.createDataFrame([(i, f"only{i}") for i in range(30)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "only7 only9")], "query_id long, text string")
    assert [r.doc_id for r in top_documents(docs, queries).orderBy("rank").collect()] == [7, 9]


def test_queries_are_copied_by_lane_and_not_by_shard(spark, monkeypatch):
    monkeypatch.setattr(search, "LANES", 1)
    docs = spark.createDataFrame([(i, f"word{i % 7} other{i % 5}") for i in range(400)], "doc_id long, text string")
    weighted, _ = search.weighted_queries(docs, docs.where("doc_id < 3").withColumnRenamed("doc_id", "query_id"))
    lanes = 2 * spark.sparkContext.defaultParallelism
    rows = search.dealt(docs, weighted, 5 * lanes)
    assert rows.where("shard < 0").count() == 3 * lanes
    assert rows.where("shard >= 0").count() == 400


def test_lanes_of_many_shards_equal_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "LANES", 1)
    monkeypatch.setattr(search, "SHARD_ROWS", 6)
    rng = random.Random(5)
    texts = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(1, 60)))) for i in range(900)]
    docs, queries = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(texts[::40], "query_id long, text string")
    got = {}
    for r in top_documents(docs, queries, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.score)
    expected = {q: [-s for s, _ in rows] for q, rows in brute_force(texts, texts[::40], 5).items() if rows}
    assert got.keys() == expected.keys()
    for query, scores in got.items():
        assert scores == pytest.approx(expected[query], rel=1e-5)
