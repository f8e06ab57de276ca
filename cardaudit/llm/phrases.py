"""Fingerprints of texts from locally consistent parsing.

A text is cut into short phrases, these into phrases of phrases, and so on,
until one is left.  Where a cut falls depends only on a few symbols around it:
each symbol tosses a coin that its left neighbour decides (the lowest bit in
which the two differ, and its value there).  After a few rounds at most six
labels are left, neighbours still differ, and a phrase begins at each label
that is larger than both neighbours.  Phrases are named by a hash of their
content.  Equal passages are therefore cut and named alike inside, wherever
they stand in a text, and texts that share passages share phrase names.

The fingerprint is a sketch of a text's phrase names: they are dealt over
``SLOTS`` slots, and each slot keeps eight bits of its smallest name.  So
fingerprints have one size, and comparing two of them estimates the share of
phrases that the texts have in common.

Null and empty texts have the same fingerprint, all zeros.  A text of any
length is parsed as a whole, and its fingerprint depends on nothing else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import slices, utf8

SLOTS = 128
#: Phrases of lower levels, about three characters a level to the power, are too common to tell texts apart.
FIRST_LEVEL = 2
#: Bytes of text parsed at once.
PARSED_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Weight of a symbol by its place in a phrase; phrases are shorter than this.
_PLACES = np.array([pow(int(_ODD), k + 1, 1 << 64) for k in range(64)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A fixed random-looking 64-bit number for each number."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def _toss(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which each symbol differs from its left neighbour, plus its value there.

    The first symbol of a text is compared with itself, lowest bit flipped.
    Where neighbours differ, so do their results.
    """
    one = symbols.dtype.type(1)
    differs = np.empty_like(symbols)
    np.bitwise_xor(symbols[1:], symbols[:-1], out=differs[1:])
    differs[starts] = one
    below = np.bitwise_count((differs & -differs) - one)
    return (below << np.uint8(1)) | ((symbols >> below.astype(symbols.dtype)) & one).astype(np.uint8)


def _phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level's phrases, and where each text's begin; no text is empty."""
    # A run of one symbol is a single symbol, so neighbours differ.
    begins = np.empty(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=begins[1:])
    begins[starts] = True
    run = np.flatnonzero(begins)
    starts = np.searchsorted(run, starts)
    symbols = names[run]
    labels = _toss(symbols, starts)
    for _ in range(3 if names.dtype.itemsize > 1 else 2):
        labels = _toss(labels, starts)
    peak = np.empty(len(run), bool)
    peak[:-1] = labels[:-1] > labels[1:]
    peak[starts[1:] - 1] = peak[-1] = True  # nothing follows the last symbol of a text
    peak[1:] &= labels[1:] > labels[:-1]
    peak[starts] = True
    phrase = np.flatnonzero(peak)
    size = np.diff(np.r_[phrase, len(run)])
    place = np.arange(len(run)) - np.repeat(phrase, size)
    length = np.diff(np.r_[run, len(names)]).astype(np.uint64)
    content = _mixed(symbols + length * _PLACES[-1]) * _PLACES[place]
    return _mixed(np.add.reduceat(content, phrase)), np.searchsorted(phrase, starts)


def sketches(texts: pa.Array) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each text; zero marks an empty slot.  Null texts are empty ones."""
    names, first = utf8(texts)
    least = np.full((len(texts), SLOTS), np.iinfo(np.uint64).max)
    text = np.flatnonzero(np.diff(first))
    starts, level = first[:-1][text], 0
    while len(text):
        names, starts = _phrases(names, starts)
        level += 1
        count = np.diff(np.r_[starts, len(names)])
        owner = np.repeat(np.arange(len(text)), count)
        whole = count == 1
        told = whole[owner] | (level >= FIRST_LEVEL)
        slot = (names[told] >> np.uint64(57)).astype(np.int64)
        np.minimum.at(least, (text[owner[told]], slot), names[told] & np.uint64((1 << 57) - 1))
        # A text that is a single phrase is done.
        names, text = names[~whole[owner]], text[~whole]
        starts = np.cumsum(np.r_[0, count[~whole]])[:-1]
    return np.where(least == np.iinfo(np.uint64).max, 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column: the fingerprint of a text as hexadecimal digits, two for each slot."""
    rows = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts.cast(pa.string())], names=["", "text"])
    return pa.array([row.tobytes().hex() for part in slices(rows, PARSED_BYTES) for row in sketches(part.column(1))], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Column: the estimated share of phrases, 0 to 1, that the texts of two fingerprints have in common.

    Two texts without phrases are alike.  Null if either fingerprint is null.
    """
    known = pc.and_(one.is_valid(), other.is_valid())
    a, b = (utf8(x.filter(known))[0].reshape(-1, SLOTS, 2) for x in (one, other))
    used = ((a != ord("0")) | (b != ord("0"))).any(axis=2).sum(axis=1)
    shared = ((a == b).all(axis=2) & (a != ord("0")).any(axis=2)).sum(axis=1)
    # A share s of all different phrases is 2s / (1 + s) of each text's.
    near = np.where(used, 2 * shared / np.maximum(used + shared, 1), 1.0)
    out = np.zeros(len(one))
    out[known.to_numpy(zero_copy_only=False)] = near
    return pa.array(out, mask=~known.to_numpy(zero_copy_only=False))
