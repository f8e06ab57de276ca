import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardaudit.llm.mixing import entropy, exponent_for, mix, tempered, word_count

SIZES = [900_000, 60_000, 30_000, 10_000]


def test_exponents_meet_their_targets():
    x = exponent_for(SIZES, target_entropy=1.0)
    assert 0 < x < 1 and entropy(tempered(SIZES, x)) == pytest.approx(1.0, abs=1e-6)
    assert exponent_for(SIZES, target_entropy=9.0) == 0.0
    assert exponent_for(SIZES, target_entropy=0.01) == pytest.approx(1.0)
    # Unlimited repetition gives equal weights, none at all leaves the corpus as it is.
    assert exponent_for(SIZES, max_passes=1e9) == 0.0
    assert exponent_for(SIZES, max_passes=1.0) == pytest.approx(1.0, abs=1e-6)
    x = exponent_for(SIZES, max_passes=3.0)
    weights = tempered(SIZES, x)
    assert max(w / n for w, n in zip(weights, SIZES)) * SIZES[0] / weights[0] == pytest.approx(3.0)


def corpus(spark):
    """A source with two thirds of all rows, small ones, and one without a name."""
    source = F.when(F.col("id") % 3 > 0, "large").when(F.col("id") % 9 == 0, "small").when(F.col("id") % 9 == 3, None).otherwise("other")
    return spark.range(9000).select(F.col("id").alias("doc_id"), source.alias("source"), (F.col("id") % 50 + 1).alias("tokens"),
                                    F.lit("kept").alias("text"), F.lit(0).alias("epoch"))


@pytest.mark.parametrize("budget, limit", [(None, 2.5), (150_000, 2.0), (700_000, 6.0)])
def test_weights_budget_and_passes(spark, monkeypatch, budget, limit):
    monkeypatch.setattr("cardaudit.llm.mixing.BLOCK_ROWS", 100)
    docs = corpus(spark)
    rows = mix(docs, max_passes=limit, budget=budget).collect()
    size, drawn, seen = Counter(), Counter(), defaultdict(list)
    for d in docs.collect():
        size[d.source] += d.tokens
    for r in rows:
        drawn[r.source] += r.tokens
        seen[r.doc_id].append(r.epoch)
    order = sorted(size, key=str)
    sizes = [size[s] for s in order]
    weights = tempered(sizes, exponent_for(sizes, max_passes=limit, budget=budget))
    whole = budget or max(n / w for n, w in zip(sizes, weights))
    assert sum(drawn.values()) == pytest.approx(whole, abs=60 * len(order))
    for s, w in zip(order, weights):
        assert drawn[s] == pytest.approx(w * whole, abs=60)
    # Passes are complete: a document that is drawn n times is drawn in passes 0 to n - 1.
    assert all(sorted(e) == list(range(len(e))) for e in seen.values())
    assert max(map(len, seen.values())) <= math.ceil(limit)
    assert budget is not None or len(seen) == 9000


def test_odd_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(1, None, "a b"), (1, None, "a b"), (None, "s", "c"), (2, "empty", None), (3, "empty", "")],
                                  "doc_id long, source string, text string").withColumn("tokens", word_count(F.col("text")))
    got = Counter((r.doc_id, r.tokens) for r in mix(frame, max_passes=1.0).collect())
    assert got == {(1, 2): 2, (None, 1): 1, (2, 0): 1, (3, 0): 1}
    assert mix(frame.limit(0)).collect() == []
