"""Toxicity classifier: a factorisation machine over hashed terms.

A text's terms are its distinct words, without case and outer punctuation, and
the beginnings of longer words, which stand for all their inflected and compound
forms.  Besides a
weight, each term has a short vector, and two terms of a text add the product
of their vectors.  So the model learns pairs, such as an insult next to the
mention of a group, that say more than both terms apart, and it does so also
for pairs that were rarely seen together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .labelled import training_texts
from .texts import distinct_codes, slices, sums, word_codes

#: Labelled documents that the model learns from at most.
TRAINING_ROWS = 10_000
#: Terms are hashed to this many numbers.  The model keeps those that tell the
#: labels apart best by themselves, and those of the pairs that do so best.
TERMS, KEPT_TERMS, KEPT_PAIRS = 1 << 20, 1024, 256
#: The most frequent terms, whose pairs are all counted.
PAIRED_TERMS = 2048
BEGINNINGS = (3, 4, 5, 6, 7, 8)
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def hashed_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct term numbers, and where each text's begin.

    ``known`` says for each term number whether it is wanted; by default all are.
    """
    from xxhash import xxh32_intdigest

    codes, first, vocabulary = word_codes(texts)
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION).to_pylist()
    table = np.full((len(words), 1 + len(BEGINNINGS)), -1)
    table[:, 0] = [xxh32_intdigest(w) % TERMS for w in words]
    for column, size in enumerate(BEGINNINGS, 1):
        table[:, column] = [xxh32_intdigest(w[:size], 1) % TERMS if len(w) > size else -1 for w in words]
    if known is not None:
        table[~known[table]] = -1
    wanted = (table >= 0).any(1)[codes]
    codes, first = distinct_codes(codes[wanted], np.r_[0, np.cumsum(wanted)][first], len(words))
    terms = table[codes].ravel()
    wanted = terms >= 0
    return distinct_codes(terms[wanted], np.r_[0, np.cumsum(wanted)][first * table.shape[1]], TERMS)


@dataclass
class FactorisationMachine:
    base: float
    place: np.ndarray  # of each term number in the tables below; the last place has zeros
    weight: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of label 1 for each text."""
        terms, first = hashed_terms(texts, self.place < len(self.weight) - 1)
        return 1 / (1 + np.exp(-self._total(self.place[terms], first)[0]))

    def _total(self, place: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.factors[place]
        together = sums(vectors, first)
        pairs = (together**2).sum(1) - sums((vectors**2).sum(1), first)
        return self.base + sums(self.weight[place], first) + pairs / 2, together


def _chi_squared(ones: np.ndarray, seen: np.ndarray, n: int, positive: float) -> np.ndarray:
    """How far ``ones``, the texts of label 1 among the ``seen`` with a feature, are from what chance gives."""
    expected = seen * (positive / n)
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = (ones - expected) ** 2 / (expected * (1 - positive / n) * (1 - seen / n))
    return np.where((seen > 1) & (seen < n), chi, 0)


def _telling(terms: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The terms of at least two texts that differ most between the labels, by themselves or in a pair."""
    n, positive = len(labels), labels.sum()
    seen = np.bincount(terms, minlength=TERMS)
    chi = _chi_squared(np.bincount(terms, labels[text], TERMS), seen, n, positive)
    best = np.argsort(-chi, kind="stable")[:KEPT_TERMS]
    best = best[chi[best] > 1]
    # Two terms may say nothing apart and everything together.
    frequent = np.argsort(-np.where(seen < n, seen, 0), kind="stable")[:PAIRED_TERMS]
    frequent = frequent[seen[frequent] > 1]
    column = np.full(TERMS, -1)
    column[frequent] = np.arange(len(frequent))
    has = np.zeros((n, len(frequent)), np.float32)
    some = column[terms] >= 0
    has[text[some], column[terms[some]]] = 1
    together, ones = has.T @ has, has[labels > 0].T @ has[labels > 0]
    alone = chi[frequent]
    gain = np.triu(_chi_squared(ones, together, n, positive) - np.maximum(alone[:, None], alone), 1)
    pairs = np.argpartition(-gain.ravel(), min(KEPT_PAIRS, gain.size - 1))[:KEPT_PAIRS] if gain.size else np.array([], np.int64)
    # Above what the best of so many pairs reaches by chance.
    pairs = pairs[gain.ravel()[pairs] > 2 * np.log(max(gain.size, 2))]
    return np.union1d(best, frequent[np.r_[pairs // max(len(frequent), 1), pairs % max(len(frequent), 1)]])


def fit(terms: np.ndarray, first: np.ndarray, labels: np.ndarray, factors: int = 8, rounds: int = 200,
        rate: float = 0.05, ridge: float = 1.0) -> FactorisationMachine:
    """Learn by gradient steps on the logistic loss; texts are given by their terms.

    Without rows, or with one label only, all texts get about that label's share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    kept = _telling(terms, text, labels) if 0 < labels.sum() < len(labels) else np.array([], np.int64)
    place = np.full(TERMS, len(kept), np.int32)
    place[kept] = np.arange(len(kept))
    model = FactorisationMachine(float(np.log(share / (1 - share))), place, np.zeros(len(kept) + 1),
                                 np.random.default_rng(0).normal(0, 0.01, (len(kept) + 1, factors)))
    model.factors[-1] = 0
    if not len(kept):
        return model
    used = place[terms] < len(kept)
    at, text, first = place[terms][used], text[used], np.r_[0, np.cumsum(used)][first]
    by_term = np.argsort(at, kind="stable")  # the same entries, term by term
    begin = np.searchsorted(at[by_term], np.arange(len(kept) + 2))
    n = len(labels)
    moments = [np.zeros_like(p) for p in (model.weight, model.factors) for _ in range(2)]
    for step in range(1, rounds + 1):
        total, together = model._total(at, first)
        error = 1 / (1 + np.exp(-total)) - labels
        model.base -= rate * error.mean()
        each = error[text]
        slope = sums(each[by_term], begin)
        toward = sums((each[:, None] * together[text])[by_term], begin) - slope[:, None] * model.factors
        for k, (value, gradient) in enumerate(((model.weight, slope), (model.factors, toward))):
            gradient = (gradient + ridge * value * (1 + 4 * k)) / n
            mean, square = moments[2 * k], moments[2 * k + 1]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            value[-1] = 0
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit the machine on at most ``rows`` labelled documents; only their term numbers reach the driver."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, first = hashed_terms(part.column(1))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["label", "terms"])

    found = training_texts(docs, labels, label, rows).mapInArrow(terms, "label int, terms array<int>").toArrow().combine_chunks()
    if not len(found):
        return fit(np.array([], np.int64), np.zeros(1, np.int64), np.array([]))
    lists = pa.concat_arrays(found["terms"].chunks)
    return fit(lists.values.to_numpy().astype(np.int64), lists.offsets.to_numpy().astype(np.int64), found["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the text is toxic, for every row.

    A null text is scored as an empty one; repeated rows get equal scores.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(part.column(1)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
