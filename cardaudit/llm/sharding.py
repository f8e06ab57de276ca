"""Cut a corpus into contiguous shards of nearly equal bytes.

Rows are put in one global order, by text hash and then by id, which mixes
sources and lays copies of a text side by side.  Each partition of that order
reports its bytes and rows; their prefix sums turn positions inside a
partition into positions in the corpus, and the corpus is cut at equal byte
targets.  A cut that would divide a group of equal texts moves to the nearer
end of the group.  The one exception are groups that would unbalance the
shards: those larger than both a hundredth of a shard and twice the longest
text.  As texts are never divided, the longest one can shift a cut by as much
anyway, so two copies always share a shard, in small tables too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the partition's number, and the rows and bytes before each row in it."""
    part, row, byte = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        size = batch.column("size").to_numpy()
        ends = byte + np.cumsum(size)
        extra = [np.full(len(size), part, np.int32), row + np.arange(len(size)), ends - size]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, extra)],
                                         names=[*batch.schema.names, "part", "row_in_part", "byte_in_part"])
        if len(size):
            row, byte = row + len(size), int(ends[-1])


def _cuts(placed: DataFrame, total: int, longest: int, shards: int) -> list[int]:
    """Byte positions at which shards 1 and up begin."""
    target = total / shards
    wanted = [round(target * k) for k in range(1, shards)]
    at_cut = F.exists(F.lit(wanted or [-1]), lambda c: (c > F.col("byte")) & (c < F.col("byte") + F.col("size")))
    edge = F.exists(F.lit(wanted or [-1]), lambda c: c == F.col("byte"))
    hashes = [r[0] for r in placed.where(at_cut | edge).select("text_hash").distinct().collect()]
    groups = placed.where(F.col("text_hash").isin(hashes)).groupBy("text_hash").agg(
        F.min("byte").alias("begin"), F.max(F.col("byte") + F.col("size")).alias("end")).collect()
    for g in groups:
        if g.end - g.begin <= max(target / 100, 2 * longest):
            wanted = [min((g.begin, g.end), key=lambda e: abs(e - c)) if g.begin < c < g.end else c for c in wanted]
    return wanted


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard from 0 and a slot in it, shards having nearly equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``.  A row's size is its
    text's UTF-8 bytes plus 1, so empty texts count; a null text is an empty
    one.  Slots number a shard's rows from 0 without gaps.  Repeated rows and
    rows without an id keep places of their own.  An empty table gives an
    empty result, and a text larger than a shard's target leaves its shard
    larger than the others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "shard-sizes")
    ordered = rows.repartitionByRange("text_hash", "doc_id").sortWithinPartitions("text_hash", "doc_id")
    schema = f"{rows._jdf.schema().toDDL()}, part int, row_in_part long, byte_in_part long"
    order = staged(ordered.mapInArrow(_running, schema), "shard-order")

    # One row per partition comes to the driver.
    parts = order.groupBy("part").agg(F.sum("size"), F.count("*"), F.max("size")).orderBy("part").collect()
    starts = [(p[0], byte, row) for p, byte, row in zip(
        parts, accumulate((p[1] for p in parts), initial=0), accumulate((p[2] for p in parts), initial=0))]
    before = docs.sparkSession.createDataFrame(starts, "part int, part_byte long, part_row long")
    placed = order.join(F.broadcast(before), "part").select(
        "doc_id", "size", "text_crc32", "text_hash",
        (F.col("part_byte") + F.col("byte_in_part")).alias("byte"), (F.col("part_row") + F.col("row_in_part")).alias("row"))

    cuts = _cuts(placed, sum(p[1] for p in parts), max((p[3] for p in parts), default=0), shards)
    before_cut = placed.agg(*(F.count_if(F.col("byte") < c) for c in cuts), F.lit(0)).first()[:-1]
    shard = sum((F.when(F.col("byte") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    first_row = F.element_at(F.lit([0, *before_cut]), F.col("shard") + 1)
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - first_row).cast("long").alias("slot"))
