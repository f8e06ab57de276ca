"""Hard negatives: rows of another label that score nearly as high as a positive.

The score of two vectors is their inner product.  Rows are dealt into shards
that fit in a task, and all anchors stream past each shard.  Vectors are cut
into segments, and a shard keeps each segment's mean and deviation.  By them

    means' product - deviations' product <= score <= means' product + deviations' product

summed over the segments, so most work is done on a few numbers a vector: a
row whose bounds rule it out for every anchor at hand is left, the others are
looked at in shorter segments, and what remains is scored exactly.

One sweep finds each anchor's positives, whose scores set the range for its
negatives, and a second sweep finds these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged
from .vectors import matrix, of_one_length

#: Entries of a segment, from the first look to the last before exact scores.
SEGMENTS = (16, 4)
#: A shard's size in vector entries and rows, and the rows and anchors compared at once.
SHARD_VALUES, SHARD_ROWS, TILE, ANCHORS = 1 << 23, 1 << 17, 4_096, 256


def summaries(vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of all segments, scaled so that their products over two vectors bound the score."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    parts = padded.reshape(len(vectors), -1, width)
    means = parts.mean(axis=2)
    return means * np.sqrt(width), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


class Shard:
    """Rows in order of their ids, and the summaries of their segments."""

    def __init__(self, labels: np.ndarray, vectors: np.ndarray):
        self.labels, self.vectors = labels, vectors
        self.levels = [summaries(vectors, width) for width in SEGMENTS]

    def best(self, own: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
             same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and score range: rows and scores of the ``k`` highest scores in it, ties by row; row -1 where there are fewer.

        Rows have the anchor's label if ``same``, else another.  ``own`` is the
        anchor's row in this shard, which does not count, or -1.
        """
        size = len(self.vectors)
        # Orders rows by score, then by place.  Whole numbers, exact below 2**53.
        found = np.full((*low.shape, k), -np.inf)
        asked = [summaries(vectors, width) for width in SEGMENTS]
        for begin in range(0, size, TILE):
            rows = np.arange(begin, min(begin + TILE, size))
            # Nothing below the worst row found so far can enter.
            least = np.maximum(low, np.floor(found.min(axis=2) / size)).min(axis=1)[:, None]
            most = high.max(axis=1)[:, None]
            for (means, deviations), (row_means, row_deviations) in zip(asked, self.levels):
                middle, reach = means @ row_means[rows].T, deviations @ row_deviations[rows].T
                reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding
                rows = rows[((middle + reach >= least) & (middle - reach <= most)).any(axis=0)]
            if not len(rows):
                continue
            scores = vectors @ self.vectors[rows].T
            fits = ((labels[:, None] == self.labels[rows]) == same) & (own[:, None] != rows)
            order = np.where(fits, scores * size + (size - 1 - rows), -np.inf)
            for r in range(low.shape[1]):
                inside = np.where((scores >= low[:, r, None]) & (scores <= high[:, r, None]), order, -np.inf)
                if len(rows) > k:
                    inside = np.partition(inside, -k, axis=1)[:, -k:]
                found[:, r] = np.sort(np.c_[found[:, r], inside], axis=1)[:, -k:]
        some = found > -np.inf
        scores = np.floor(np.where(some, found, 0) / size)
        return np.where(some, size - 1 - (found - scores * size), -1).astype(np.int64), scores.astype(np.int64)


def sweep(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """For each anchor and score range the ``k`` rows with the highest scores in it, ties by id.

    ``anchors`` has ``id, label, vector`` and ``ranges``, an array of structs
    ``low, high``.  Returns ``anchor, range`` (its place in the array), ``id,
    score, rank``.
    """
    count, size = rows.count(), (rows.select(F.size("vector")).first() or [1])[0]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-count * size // SHARD_VALUES), -(-count // SHARD_ROWS), min(cores, count // 1_000 + 1))
    kind = rows.schema["id"].dataType.simpleString()
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "label", "vector",
                       F.array().cast("array<double>").alias("low"), F.array().cast("array<double>").alias("high"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True), "id", "label", "vector",
                           "ranges.low", "ranges.high")
    together = held.union(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, shard = None, [], None
        for batch in batches:
            numbers, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                if a == b:
                    continue
                if numbers[a] != number:
                    number, parts, shard = numbers[a], [], None
                if not asks[a]:
                    run = batch.slice(a, b - a)
                    parts.append((run.column(2), run.column(3).to_numpy(), matrix(run.column(4)).astype(np.float64)))
                    continue
                if shard is None and parts:
                    ids = pa.concat_arrays([p[0] for p in parts])
                    place = {v: i for i, v in enumerate(ids.to_pylist())}
                    shard = Shard(np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts]))
                    parts = []
                for at in range(a, b, ANCHORS) if shard else ():
                    run = batch.slice(at, min(ANCHORS, b - at))
                    own = np.array([place.get(v, -1) for v in run.column(2).to_pylist()])
                    sizes = run.column(5).value_lengths().to_numpy()
                    inside = np.arange(sizes.max()) < sizes[:, None]
                    low, high = np.full(inside.shape, np.inf), np.full(inside.shape, -np.inf)
                    low[inside], high[inside] = run.column(5).flatten(), run.column(6).flatten()
                    row, score = shard.best(own, run.column(3).to_numpy(), matrix(run.column(4)).astype(np.float64), low, high, same, k)
                    anchor, place_of_range, _ = some = np.nonzero(row >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [run.column(2).take(pa.array(anchor)), pa.array(place_of_range.astype(np.int32)), ids.take(pa.array(row[some])), pa.array(score[some])],
                        names=["anchor", "range", "id", "score"])

    found = together.mapInArrow(search, f"anchor {kind}, range int, id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and positive, the ``negatives`` rows of other labels that score highest between ``least`` and ``most`` percent of it.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of whole numbers;
    ``is_anchor`` marks the anchors.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  Ties go to
    the smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows without an id, label or vector, and vectors of another length than
    most, take no part.  Of rows that share an id the first by label and
    vector counts.  Scores are exact up to 2**35.
    """
    known = rows.select("id", F.col("label").cast("long").alias("label"), "vector").where("id is not null and label is not null and vector is not null")
    single = of_one_length(known).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = staged(single, "labelled-vectors")
    anchors = rows.where(is_anchor)
    anywhere = F.array(F.struct(F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = sweep(rows, anchors.withColumn("ranges", anywhere), same=True, k=positives)
    near = staged(near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("near")), "positives")
    ranges = F.transform("near", lambda p: F.struct(F.ceil(p["positive_score"] * least / 100).cast("double").alias("low"),
                                                    F.floor(p["positive_score"] * most / 100).cast("double").alias("high")))
    asking = anchors.join(near, anchors.id == near.anchor).select("id", "label", "vector", ranges.alias("ranges"))
    found = sweep(rows, asking, same=False, k=negatives)
    positive = F.get("near", F.col("range"))
    return found.join(near, "anchor").select(
        F.col("anchor").alias("anchor_id"), positive["positive_id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))
