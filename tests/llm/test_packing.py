import os

import numpy as np
import pytest

from cardaudit.llm.packing import pack, token_pieces

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made up for the test: marks, odd white space, special tokens and capitals without a simple lower case.
TEXTS = ["", "  ", None, "don't stop'st 12ab", "É é é J̌x İstanbul ΑΣ", "a b c \x00d",
         "<|endoftext|>x <|startoftext|> <|x|>", "漢字かな😀👍🏽", "word " * 5000, "same text", "same text"]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (9, "same text", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_tokens_equal_encoding_whole_texts(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        expected += [(r.doc_id, at // 2048, at, ids[at : at + 2048]) for at in range(0, len(ids), 2048)]
    got = [(r.doc_id, r.piece, r.start, np.frombuffer(r.tokens, "<u4").tolist())
           for r in token_pieces(docs, VOCABULARY).collect()]
    order = lambda x: (x[0] is None, x)
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_sequences_are_gapless_and_nearly_full(spark):
    lengths = np.random.default_rng(3).integers(1, 2049, 3000).tolist()
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = pack(pieces, len(lengths)).orderBy("sequence_id", "offset").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    fill = {}
    for r in rows:
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048
    assert len(fill) <= 1.02 * max(sum(lengths) / 2048, sum(n > 1024 for n in lengths))


def test_blocks_have_their_own_sequences(spark):
    pieces = spark.range(500).selectExpr("id doc_id", "0 piece", "100L length", "'kept' source")
    rows = pack(pieces, 100_000).collect()
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append(r.offset)
    assert all(sorted(o) == [100 * k for k in range(len(o))] for o in used.values())
    assert {r.source for r in rows} == {"kept"}


def test_empty_table(spark, docs):
    assert pack(token_pieces(docs.limit(0), VOCABULARY), 0).collect() == []
