import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardaudit.llm.quality_rules import base_failed, judge, measures, ordered_rules, rules

PROSE = "The river ran past the old mill while two boats waited for the evening tide to turn again."
TEXTS = [
    None, "", " \n\t ", "one", PROSE, PROSE + "\n" + PROSE, "a b c d e " * 2, "a b c d e a b c d e a", "x " * 9, "x " * 30,
    "a b c d e f\na b c d e f\n\n \n\n", "É é É # * $ % & | < > ###\x0b\x0c\r", (PROSE + " ") * 3000, " lead and trail ",
    " ".join(f"word{i}" for i in range(20_000)),
]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "one", "x")],
                                  "doc_id long, text string, n_words string")
    rows = measures(frame).withColumn("failed", base_failed()).drop("text", "n_lines").collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        if r.doc_id is not None:
            expected = counts(TEXTS[r.doc_id])
            assert tuple(r[1:6]) == expected, TEXTS[r.doc_id]
            assert r.failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


@pytest.mark.parametrize("text, kept", [
    (PROSE, True),
    (PROSE.upper(), False),
    (PROSE.replace(" ", "### "), False),
    ("\n".join([PROSE] + [f"{k} {k}" for k in range(3)] + ["more"] * 7), False),
    (PROSE + "\nShare\nShare", True),
    ("one one two two three three four four five five six six seven seven eight eight", False),
    ("12 34 56 78 90 11 22 33 44 55 66 77", False),
    ("Lorem ipsum dolor " + PROSE, False),
])
def test_verdicts(spark, text, kept):
    assert judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().kept == kept


def test_order_follows_rejections_and_keeps_every_rule(spark):
    docs = spark.createDataFrame([(i, PROSE.upper()) for i in range(50)], "doc_id long, text string")
    order = ordered_rules(docs, rules())
    assert sorted(order) == sorted(rules()) and order[0] == "capitals"
    assert ordered_rules(docs, {"none": F.lit(False), "all": F.lit(True)}) == ["all", "none"]
    assert judge(docs.limit(0)).collect() == []


def plain_verdict(text):
    """The rules in plain Python; made for short texts."""
    text = text or ""
    n_words, word_chars, symbols, dup_lines, repeated = counts(text)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    stutter = sum(a == b for a, b in zip(words, words[1:]))
    return not (
        n_words < 10 or 100 * repeated > 20 * n_words or 10 * symbols > n_words or word_chars < 2 * n_words
        or (dup_lines > 3 and 10 * dup_lines > 3 * len(lines)) or 10 * stutter > 3 * n_words
        or 2 * sum(c.isupper() for c in text) > word_chars or 2 * sum(not c.isalpha() and not c.isspace() for c in text) > word_chars
        or 10 * sum(line.rstrip().endswith(("...", "…")) for line in lines) > 3 * len(lines) or "lorem ipsum" in text.lower())


def test_verdicts_equal_plain_python(spark):
    import random

    draw = random.Random(6)
    pieces = ["river", "mill", "boats", "TIDE", "12", "#", "a", "go go", "...", "\n", "\n", "turn...\n", "old", "evening", "…\n", "Lorem ipsum", "bridge", "waits"]
    texts = [" ".join(draw.choices(pieces, [9, 9, 9, 3, 2, 1, 3, 1, 1, 2, 2, 1, 9, 9, 1, 0.1, 9, 9], k=draw.randrange(8, 40))) + f" end{k}" for k in range(600)]
    rows = judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.kept for r in rows} == {True, False}
    assert [r.doc_id for r in rows if r.kept != plain_verdict(texts[r.doc_id])] == []


def test_very_long_blanks_words_and_dots_take_little_time(spark):
    import time

    size = 1_000_000
    texts = [PROSE + "\n" + " " * size + "x", PROSE + " " + "y" * size, PROSE + "." * size + "x", (PROSE + "...") + "\n" * size, "... " * (size // 4)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").cache()
    rows.count()
    verdicts = measures(rows).select(*(rule.alias(name) for name, rule in rules().items()))
    verdicts.limit(1).collect()
    start = time.perf_counter()
    assert len(verdicts.collect()) == 5
    assert time.perf_counter() - start < 15
    rows.unpersist()
