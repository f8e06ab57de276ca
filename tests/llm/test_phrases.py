"""Fingerprints from locally consistent parsing."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardaudit.llm.phrases import _phrases, fingerprint, likeness, sketches

# Prose made up for the test.
WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "me", "tri", "ul") for b in ("s", "nd", "r", "vel") for c in ("a", "ing", "o", "um", "éd")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_a_passage_is_cut_alike_wherever_it_stands():
    passage = prose(1, 600)

    def levels(text: str) -> list[set[int]]:
        names, starts = np.frombuffer(text.encode(), np.uint8), np.array([0])
        found = []
        for _ in range(4):
            names, starts = _phrases(names, starts)
            found.append(set(names.tolist()))
        return found

    alone = levels(passage)
    for before, after in (("x", ""), ("", prose(2, 9)), (prose(3, 30), "zz  " * 9)):
        for here, there in zip(alone, levels(before + passage + after)):
            # Only phrases near the two ends may differ.
            assert len(here - there) <= 10 < len(here)


def test_likeness_follows_the_shared_part(spark):
    a, b = prose(3, 400), prose(4, 400)
    rows = [(0, a, a), (1, a, a[: len(a) // 2] + b[: len(b) // 2]), (2, a, b), (3, a, b[:37] + a), (4, "", None), (5, a, "")]
    got = {r.id: r.near for r in spark.createDataFrame(rows, "id int, x string, y string").select(
        "id", likeness(fingerprint("x"), fingerprint("y")).alias("near")).collect()}
    assert got[0] == 1 and got[4] == 1 and got[5] == 0
    # The few made-up words make unrelated texts a little alike.
    assert 0.4 < got[1] < 0.75 and got[2] < 0.25 and got[3] > 0.9


def test_a_fingerprint_depends_on_the_text_alone(spark):
    odd = ["", None, "a", "a" * 100_000, "ab" * 50_000, "\n\t ", "日本語のテキスト", "🙂" * 9, prose(5, 3), prose(6, 60_000), "a"]
    together = sketches(pa.array(odd, pa.string()))
    for text, row in zip(odd, together):
        assert (sketches(pa.array([text], pa.string()))[0] == row).all()
    assert not together[0].any() and not together[1].any() and together[2].any()
    assert len({r.tobytes() for r in together}) == len(odd) - 2
    table = spark.createDataFrame([(t, "clash") for t in odd], "text string, fingerprint string").repartition(3)
    seen = table.select("text", fingerprint("text").alias("found")).collect()
    assert {r.text: r.found for r in seen} == {t: row.tobytes().hex() for t, row in zip(odd, together)}
    assert table.limit(0).select(fingerprint("text")).count() == 0
    assert spark.range(1).select(likeness(F.lit(None).cast("string"), fingerprint(F.lit("a"))).alias("x")).first().x is None
