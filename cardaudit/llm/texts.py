"""Counts over Arrow batches of texts, computed for all texts of a batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, which bounds a task's memory.
TEXT_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts (the second column) take about ``limit`` bytes, one row at least."""
    size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
    group = np.cumsum(size.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text; text i has the values from ``first[i]`` up to ``first[i + 1]``."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    some = first[1:] > first[:-1]
    if some.any():
        out[some] = np.add.reduceat(values[: first[-1]], first[:-1][some], axis=0, dtype=out.dtype)
    return out


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; null texts are empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.array([], np.uint8)
    return raw[first[0] : first[-1]], first - first[0]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's number in the batch's vocabulary, where each text's words begin, and the vocabulary.

    Words are runs of characters other than ASCII white space.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    coded = pc.dictionary_encode(split.flatten())
    first = split.offsets.to_numpy().astype(np.int64)
    codes, first = coded.indices.to_numpy(), first - first[0]
    # A text without words gives one empty word.
    blank = coded.dictionary.index("").as_py()
    if blank >= 0:
        word = codes != blank
        codes, first = codes[word], np.r_[0, np.cumsum(word)][first]
    return codes, first, coded.dictionary


def distinct_codes(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word numbers, and where each text's begin; ``size`` is the vocabulary's."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = np.sort(text * size + codes)
    pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs
    return pairs % max(size, 1), np.searchsorted(pairs, np.arange(len(first)) * size)
