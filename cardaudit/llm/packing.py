"""Pack tokenised documents into training sequences of fixed length.

``token_pieces`` turns texts into token ids and cuts only documents longer
than a sequence.  ``pack`` then places pieces by the sum-of-squares rule: of
all open sequences that have room, take the one after which the squared
numbers of open sequences per remaining gap add up to the least.  That keeps
gaps of every size in stock, so later pieces find one that fits.  A new
sequence is opened only when no open one has room.

Pieces are dealt at random into blocks of about ``BLOCK`` pieces, and each
block is packed on its own, longest piece first.  Within a block the packer
keeps only the open sequences, so memory does not grow with the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import slices
from .word_ids import word_ids

#: Pieces packed together, about; each block leaves about one sequence in part empty.
BLOCK = 5_000
#: Bytes of text tokenised at once; larger runs repeat more words, which are encoded once.
TOKENISED_BYTES = 16 << 20


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length`` ids.

    Returns ``doc_id, piece, start, length, tokens``: the piece's number from
    0, the document's ids before it, its number of ids, and the ids as
    little-endian unsigned 32-bit integers.  ``end_id`` closes each document,
    so a null or empty text is one piece of one id.  Only documents with more
    than ``length`` ids are cut.  Repeated rows each give their own pieces.
    """
    out = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                        T.StructField("tokens", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        for batch in batches:
            for part in slices(batch, TOKENISED_BYTES):
                ids, first = encoder.texts(part.column(1))
                ends = np.arange(1, len(first))
                ids = np.insert(ids, first[1:], end_id).astype("<u4")  # each text's closing id
                first[1:] += ends
                size = np.diff(first)
                pieces = -(-size // length)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                count = np.minimum(length, size[doc] - start)
                offsets = np.append(first[doc] + start, len(ids)) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(count), tokens],
                    names=out.names)

    return docs.select(id_col, text_col).mapInArrow(cut, out)


class SumOfSquares:
    """Open sequences by remaining gap; ``place`` returns a piece's sequence and offset."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        self.count = np.zeros(capacity + 1)
        self.open: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        capacity, count = self.capacity, self.count
        # Moving a sequence from gap g to gap g - length changes the sum of squares by this much.
        arrive = 2 * count[: capacity - length + 1] + 1
        arrive[0] = 0  # full sequences are closed and no longer count
        change = np.where(count[length:] > 0, arrive - 2 * count[length:] + 1, np.inf)
        gap = int(change.argmin()) + length
        if change[gap - length] < np.inf:
            sequence = self.open[gap].pop()
            count[gap] -= 1
        else:
            sequence, gap = self.made, capacity
            self.made += 1
        left = gap - length
        if left:
            count[left] += 1
            self.open.setdefault(left, []).append(sequence)
        return sequence, capacity - gap


def pack(pieces: DataFrame, rows: int, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to rows that have a ``length`` from 1 to ``capacity``.

    Pieces of one sequence fill it from offset 0 without gaps.  ``rows`` is
    about how many pieces there are and sets only the number of blocks.
    Sequence ids are distinct but not consecutive.  Other columns pass
    through, so leave out what the result does not need before packing.
    """
    blocks = max(1, round(rows / BLOCK))
    keys = [c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"]
    dealt = (pieces.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
             .repartition(blocks, "_block").sortWithinPartitions("_block", F.desc("length"), *keys))
    kept = pieces.columns
    out = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, packer = None, SumOfSquares(capacity)
        for batch in batches:
            placed = np.empty((batch.num_rows, 2), np.int64)
            for i, (b, n) in enumerate(zip(batch.column("_block").to_pylist(), batch.column("length").to_pylist())):
                if b != block:
                    block, packer = b, SumOfSquares(capacity)
                sequence, offset = packer.place(n)
                placed[i] = sequence * blocks + b, offset
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(placed[:, 0].copy()), pa.array(placed[:, 1].copy())], names=out.names)

    return dealt.mapInArrow(place, out)
