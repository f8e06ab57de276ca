"""Remove passages that earlier documents already have.

Texts are cut into sentences, and for each sentence, the shortest runs of
sentences that begin or end with it and are long enough to matter are hashed.
A hash that occurs more than once in the corpus marks a repeated span.  The
first document with the span, by id, keeps it, at its first place; everywhere
else all its sentences are removed.  Spans overlap, and those that end with a
sentence reach a passage's short last ones, so a passage goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .staging import staged
from .texts import slices, utf8

#: A span has two or more sentences with this many words in all ...
SPAN_WORDS = 20
#: ... or it ends at this many words, which one long sentence may have alone.
LONG_WORDS = 30

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_STOP = np.isin(np.arange(256), list(b".!?"))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def sentences(raw: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the sentences of all texts begin (then the end), their words, and each text's first sentence.

    A sentence ends after a line break, or after the white space that follows
    a full stop, question or exclamation mark.  Blank stretches belong to the
    sentence before, and a text without words is one sentence.
    """
    space = _SPACE[raw]
    word = ~space  # starts of words
    word[1:] &= space[:-1]
    starts = first[:-1][first[1:] > first[:-1]]
    word[starts] = ~space[starts]
    at = np.flatnonzero(word)
    last = np.flatnonzero(~space & np.r_[space[1:] | word[1:], True])  # ends of words
    # A word opens a sentence if a stop or a line break lies between it and the word before.
    lines = np.cumsum(raw == 10)[at]
    opens = np.r_[True, _STOP[raw[last[:-1]]]][: len(at)] | np.r_[False, lines[1:] > lines[:-1]][: len(at)]
    # A text's first sentence begins with the text.
    leads = np.searchsorted(at, starts)
    opens[leads[leads < len(at)]] = False
    begin = np.sort(np.r_[at[opens], starts])
    return np.r_[begin, first[-1]], np.diff(np.searchsorted(at, np.r_[begin, len(raw)])), np.searchsorted(begin, first)


def spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first sentence in the text and number of sentences of every span."""
    from xxhash import xxh64_intdigest

    raw, first = utf8(texts)
    begin, words, opening = sentences(raw, first)
    data = raw.tobytes()
    one = np.array([xxh64_intdigest(data[a:b].strip()) for a, b in zip(begin.tolist(), begin[1:].tolist())], np.uint64)
    total = np.r_[0, np.cumsum(words)]
    number = np.arange(len(words))
    reach = lambda least: np.searchsorted(total, total[:-1] + least)
    back = lambda least: np.searchsorted(total, total[1:] - least, "right") - 1
    end = np.minimum(np.maximum(number + 2, reach(SPAN_WORDS)), reach(LONG_WORDS))
    start = np.maximum(np.minimum(number - 1, back(SPAN_WORDS)), back(LONG_WORDS))
    text = np.repeat(np.arange(len(texts)), np.diff(opening))
    onward, backward = end <= opening[text + 1], start >= opening[text]
    # The shortest run from a sentence on is often the shortest one up to its last sentence too.
    backward[backward] = end[start[backward]] != number[backward] + 1
    text = np.r_[text[onward], text[backward]]
    number, end = np.r_[number[onward], start[backward]], np.r_[end[onward], number[backward] + 1]
    order = np.lexsort((end, number))
    number, end, text = number[order], end[order], text[order]
    code = np.zeros(len(number), np.uint64)
    for step in range(int((end - number).max(initial=0))):
        more = number + step < end
        code[more] = (code[more] ^ one[number[more] + step]) * _BASE
        code[more] ^= code[more] >> np.uint64(29)
    return code.view(np.int64), text, number - opening[text], end - number


def _again(code: np.ndarray, text: np.ndarray) -> np.ndarray:
    """True for spans that the same text has further up."""
    order = np.lexsort((code, text))
    same = (code[order][1:] == code[order][:-1]) & (text[order][1:] == text[order][:-1])
    out = np.zeros(len(code), bool)
    out[order[1:]] = same
    return out


def repeated_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans``, the text's repeated spans as (first sentence, number of sentences).

    Only texts with such spans are listed.  The hash tells apart different texts with the same id.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["code", "doc_id", "text_hash", "sentence", "sentences", "again"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                code, text, sentence, count = spans(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), part.column(0).take(pa.array(text)), part.column(2).take(pa.array(text)),
                     pa.array(sentence, pa.int32()), pa.array(count, pa.int32()), pa.array(_again(code, text))], names=names)

    found = staged(docs.where(F.col(id_col).isNotNull()).select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(
        read, f"code long, doc_id {id_type}, text_hash long, sentence int, sentences int, again boolean"), "spans")
    # Stored, so that the join below has a shuffle of its own, in which Spark can split a span that very many texts have.
    repeated = staged(found.groupBy("code").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("times"))
                      .where("times > 1").drop("times"), "repeated-spans")
    return (found.join(repeated, "code").where("again or doc_id <> keeper")
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("sentence", "sentences")).alias("spans")))


def _cut(texts: pa.Array, found: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The texts without the sentences in their spans, and how many sentences went."""
    raw, first = utf8(texts)
    begin, _, opening = sentences(raw, first)
    text = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    start = opening[text] + found.flatten().field("sentence").to_numpy()
    change = np.zeros(len(begin) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + found.flatten().field("sentences").to_numpy(), -1)
    gone = np.cumsum(change)[: len(begin) - 1] > 0
    kept = np.ones(len(raw), bool)
    kept[begin[0] :] = np.repeat(~gone, np.diff(begin))
    offsets = np.r_[0, np.cumsum(kept)][first].astype(np.int32)
    missing = texts.is_valid().buffers()[1] if texts.null_count else None
    left = pa.Array.from_buffers(pa.string(), len(texts), [missing, pa.py_buffer(offsets), pa.py_buffer(raw[kept])])
    return left, pa.array(np.diff(np.r_[0, np.cumsum(gone)][opening]), pa.int32())


def remove_repeated_spans(docs: DataFrame, name: str = "removed_sentences") -> DataFrame:
    """All columns of ``docs`` with repeated spans cut out of ``text``, and how many sentences went as ``name``.

    Texts without a repeated span stay as they are, nulls included.  Of a
    text that occurs several times the smallest ``doc_id`` keeps it, and the
    others lose it.  Rows with the same id count as one document, whose texts
    do not make each other lose anything, and rows without an id neither lose
    text nor make others lose it.
    """
    columns = [c for c in docs.columns if c != name]
    order = ["doc_id", "text", *(c for c in columns if c not in ("doc_id", "text"))]
    schema = T.StructType([*(docs.schema[c] for c in order), T.StructField(name, T.IntegerType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, removed = _cut(part.column(1), part.column(len(order)))
                rest = part.columns[2:-1]
                yield pa.RecordBatch.from_arrays([part.column(0), text, *rest, removed], names=schema.names)

    plain = docs.select(order).toDF("doc_id", "text", *(f"column{k}" for k in range(2, len(order))))
    found = plain.withColumn("text_hash", F.xxhash64("text")).join(repeated_sentences(docs), ["doc_id", "text_hash"], "left")
    return found.drop("text_hash").mapInArrow(cut, schema).select(*columns, name)
