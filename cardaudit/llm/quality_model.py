"""Quality classifier: an additive model of text statistics with pairwise interactions.

Each statistic is cut into bins, and the model is a table of scores per bin:
one table per statistic and one per chosen pair of statistics.  The tables are
learned by boosting in turns, one shallow tree on one table at a time, so that
related statistics share the credit.  Scoring a text means looking up its bins
and adding, which is done for whole batches, and each table can be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labelled import training_texts
from .texts import distinct_codes, slices, sums, utf8, word_codes

STATISTICS = ("words", "bytes_per_word", "symbols", "capitals", "marks", "digits", "repeats_of_the_word_before",
              "distinct_words")
#: Labelled documents that the model learns from at most.
TRAINING_ROWS = 20_000


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with the values that ``STATISTICS`` names; shares are of bytes or of words."""
    raw, begin = utf8(texts)
    codes, first, vocabulary = word_codes(texts)
    _, distinct = distinct_codes(codes, first, len(vocabulary))
    size, words = np.maximum(np.diff(begin), 1), np.diff(first)
    kind = np.zeros(256, np.uint8)
    for number, characters in enumerate((b"#*$%&|<>{}[]\\^~_=+@", bytes(range(65, 91)), b"!?", b"0123456789"), 1):
        kind[list(characters)] = number
    kinds = kind[raw]
    again = np.r_[False, codes[1:] == codes[:-1]] if len(codes) else np.array([], bool)
    again[first[:-1][words > 0]] = False
    per_word = np.maximum(words, 1)
    return np.column_stack([
        words, np.diff(begin) / per_word, *(sums(kinds == k, begin) / size for k in range(1, 5)),
        sums(again, first) / per_word, np.diff(distinct) / per_word])


def tree(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """A value for each bin of a one- or two-way table, constant in each leaf of the best tree found."""
    value = lambda g, h: g * g / (h + ridge)
    whole, best = value(gradient.sum(), weight.sum()), (1e-9, 0, 0)
    for axis in range(gradient.ndim) if depth else ():
        other = tuple(a for a in range(gradient.ndim) if a != axis)
        g, h = gradient.sum(other).cumsum(), weight.sum(other).cumsum()
        if len(g) > 1:
            gain = value(g[:-1], h[:-1]) + value(g[-1] - g[:-1], h[-1] - h[:-1]) - whole
            best = max(best, (float(gain.max()), axis, int(gain.argmax()) + 1))
    gain, axis, cut = best
    if not cut:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + ridge))
    halves = zip(np.split(gradient, [cut], axis), np.split(weight, [cut], axis))
    return np.concatenate([tree(g, h, depth - 1, ridge) for g, h in halves], axis)


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)]

    def scores(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = self.base + sum(table[tuple(bins[j] for j in key)] for key, table in self.tables.items())
        return 1 / (1 + np.exp(-total)) + np.zeros(len(values))


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6,
        rate: float = 0.1) -> AdditiveModel:
    """Learn tables for all statistics, then for the ``pairs`` pairs that explain most of what is left.

    Without rows, or with one label only, all texts get about that label's share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) if len(v) else v for v in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, {})
    if not 0 < labels.sum() < len(labels):
        return model
    binned = model.bins(values)
    total = np.full(len(labels), model.base)

    def histograms(key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = [len(edges[j]) + 1 for j in key]
        flat = np.ravel_multi_index([binned[j] for j in key], shape)
        p = 1 / (1 + np.exp(-total))
        count = lambda v: np.bincount(flat, v, int(np.prod(shape))).reshape(shape)
        return flat, count(labels - p), count(p * (1 - p))

    def boost(keys: list[tuple[int, ...]]) -> None:
        for _ in range(rounds):
            for key in keys:
                flat, gradient, weight = histograms(key)
                step = rate * tree(gradient, weight, depth=2)
                model.tables[key] = model.tables.get(key, 0) + step
                total[:] += step.ravel()[flat]

    def left_over(key: tuple[int, ...]) -> float:
        _, gradient, weight = histograms(key)
        return float((tree(gradient, weight, depth=2) * gradient).sum())

    boost([(j,) for j in range(values.shape[1])])
    boost(sorted(combinations(range(values.shape[1]), 2), key=left_over)[-pairs:])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents; only their statistics reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = statistics(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, values.astype(float).T)], names=["label", *STATISTICS])

    schema = "label int, " + ", ".join(f"{s} double" for s in STATISTICS)
    found = training_texts(docs, labels, label, rows).mapInArrow(measure, schema).toPandas().sort_values(["label", *STATISTICS])
    return fit(found[list(STATISTICS)].to_numpy(float), found["label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """The columns ``keep`` (by default ``doc_id``) and the chance that the text is good, for every row.

    A null text is scored as an empty one; repeated rows get equal scores.
    """
    keep = keep or ["doc_id"]
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(model.scores(statistics(part.column(1))))
                yield pa.RecordBatch.from_arrays([*(part.column(place[c]) for c in keep), scores], names=schema.names)

    others = [c for c in keep if c != "text"]
    place = {"text": 1} | {c: k for k, c in enumerate(others, 2)}
    plain = [F.col(c).alias(f"column{k}") for k, c in enumerate(others)]
    return docs.select(F.lit(0).alias("first"), "text", *plain).mapInArrow(rate, schema)
