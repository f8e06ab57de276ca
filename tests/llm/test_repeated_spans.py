import random
import re

import numpy as np
import pyarrow as pa

from cardaudit.llm.repeated_spans import LONG_WORDS, SPAN_WORDS, remove_repeated_spans, sentences
from cardaudit.llm.texts import utf8

GAP = re.compile(rb"(?:(?<=[.!?])[ \t-\r]+|[ \t-\r]*\n[ \t-\r]*)(?=[^ \t-\r])")


def split(text):
    """Sentences of a text by a regular expression."""
    raw = (text or "").encode()
    if not raw.strip():
        return [raw.decode()] if raw else []
    cuts = [0] + [m.end() for m in GAP.finditer(raw) if raw[: m.start()].strip()]
    return [raw[a:b].decode() for a, b in zip(cuts, [*cuts[1:], len(raw)])]


def without_repeats(texts):
    """Texts by id without spans that come earlier, one span at a time."""
    found, seen = {}, {}
    for i in sorted(texts):
        parts = split(texts[i])
        words = [len(p.split()) for p in parts]
        enough = lambda a, b: sum(words[a:b]) >= LONG_WORDS or (sum(words[a:b]) >= SPAN_WORDS and b - a > 1)
        places = range(len(parts) + 1)
        runs = {next(((a, b) for b in places[a + 1 :] if enough(a, b)), None) for a in places}
        runs |= {next(((a, b) for a in reversed(places[:b]) if enough(a, b)), None) for b in places}
        for start, end in sorted(runs - {None}):
            span = tuple(p.strip() for p in parts[start:end])
            seen.setdefault(span, (i, start))
            found.setdefault(i, []).append((span, start, end))
    out = {}
    for i in texts:
        gone = {k for span, a, b in found.get(i, []) if seen[span] != (i, a) for k in range(a, b)}
        parts = split(texts[i])
        out[i] = ("".join(p for k, p in enumerate(parts) if k not in gone) if gone else texts[i], len(gone))
    return out


def test_sentences_equal_a_regular_expression():
    rng = random.Random(1)
    parts = ["a", "bb.", "c!", "é?", " ", "\n", "  ", "\t", "x.y"]
    texts = ["", None, " \n", "one"] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(14))) for _ in range(800)]
    raw, first = utf8(pa.array(texts))
    begin, words, opening = sentences(raw, first)
    for i, text in enumerate(texts):
        some = range(opening[i], opening[i + 1])
        got = [raw[begin[k] : begin[k + 1]].tobytes().decode() for k in some]
        assert got == split(text)
        assert [words[k] for k in some] == [len(p.encode().split()) for p in got]


def corpus(seed):
    rng = random.Random(seed)
    sentence = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n)) + "."
    passages = [" ".join(sentence(rng.randrange(2, 45)) for _ in range(rng.randrange(1, 7))) for _ in range(6)]
    texts = {}
    for i in range(150):
        parts = [sentence(rng.randrange(1, 30)) for _ in range(rng.randrange(1, 12))]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(len(parts) + 1), "\n" + rng.choice(passages) + "\n")
        texts[i] = " ".join(parts)
    texts |= {200: texts[3], 201: "", 202: None, 203: "short and new.", 204: texts[4] + "\n" + texts[4], 205: "long text. " * 50_000}
    return texts


def test_equals_looking_up_every_span(spark):
    texts = corpus(3)
    frame = spark.createDataFrame([(7, i, t, i) for i, t in texts.items()], "_spans int, doc_id long, text string, removed_sentences long")
    got = remove_repeated_spans(frame.repartition(7))
    assert got.columns == ["_spans", "doc_id", "text", "removed_sentences"]
    rows = got.collect()
    expected = without_repeats(texts)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.text, r.removed_sentences) == expected[r.doc_id], r.doc_id
    assert sum(n > 0 for _, n in expected.values()) > 40


def test_short_last_sentences_go_with_their_passage(spark):
    words = iter(range(1000))
    sentence = lambda n: " ".join(f"w{next(words)}" for _ in range(n)) + "."
    passage = " ".join(map(sentence, (12, 12, 3, 3)))
    new = [sentence(9), sentence(8)]
    frame = spark.createDataFrame([(1, passage), (2, passage), (3, f"{new[0]}\n{passage}\n{new[1]}")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_sentences) for r in remove_repeated_spans(frame).collect()}
    assert got == {1: (passage, 0), 2: ("", 4), 3: (f"{new[0]}\n{new[1]}", 4)}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(f"word{k}" for k in range(60)) + "."
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in remove_repeated_spans(frame).collect())
    assert got == [("1", text), ("1", text), ("2", ""), ("None", text)]
    assert remove_repeated_spans(frame.limit(0)).collect() == []


def test_different_texts_with_one_id_lose_their_own_spans(spark):
    words = iter(range(1000))
    sentence = lambda n: " ".join(f"w{next(words)}" for _ in range(n)) + "."
    passage, new = " ".join(map(sentence, (12, 12, 12))), [sentence(9) for _ in range(12)]
    long = " ".join(new[:8]) + "\n"
    rows = [(1, passage), (2, long + passage), (2, new[8]), (3, " ".join(new[9:]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted(map(tuple, remove_repeated_spans(frame).collect()))
    assert got == sorted([(1, passage, 0), (2, long, 3), (2, new[8], 0), (3, rows[3][1], 0)])
