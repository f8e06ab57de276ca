"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree wholly on
at least two of ``radius + 2`` blocks of bits.  So every distinct fingerprint
is filed under each pair of blocks, and only fingerprints filed together are
compared.  The comparison is bit-sliced: each bit position of all fingerprints
is one long bit vector, the vectors are XORed with themselves shifted by one
place, two places and so on, and carry-save counters add up 64 distances per
machine word.  Words in which all distances exceed the radius are dropped as
soon as that is known.

A file with more than ``FILE_ROWS`` fingerprints is not compared but filed
again under further bits, until the files are small; no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .staging import staged
from .texts import slices, sums, utf8

#: Most fingerprints compared as one file; 12 free bits cannot hold more.
FILE_ROWS = 1 << 12
#: Bytes of text hashed at once, which bounds a task's memory.
HASHED_BYTES = 4 << 20


def shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every run of ``length`` words, and where each text's hashes begin.

    Words lose A-Z capitals and are joined by one space.  A text with fewer
    words gives one hash, of all its words; one without words gives none.
    """
    from xxhash import xxh64_intdigest

    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    raw, begin = utf8(pc.binary_join(words, " "))
    gaps = np.flatnonzero(raw == 32)
    start, end = np.sort(np.r_[begin[:-1], gaps + 1]), np.sort(np.r_[begin[1:], gaps])
    count = pc.list_value_length(words).to_numpy().astype(np.int64)
    first = np.cumsum(count) - count
    runs = np.where(begin[1:] > begin[:-1], np.maximum(count - length + 1, 1), 0)
    begins = np.r_[0, np.cumsum(runs)]
    word = np.arange(begins[-1]) + np.repeat(first - begins[:-1], runs)
    last = np.minimum(word + length, np.repeat(first + count, runs)) - 1
    text = raw.tobytes()
    hashes = [xxh64_intdigest(text[a:b], 42) for a, b in zip(start[word].tolist(), end[last].tolist())]
    return np.array(hashes, np.uint64), begins


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text the bits that are set in over half of its hashes."""
    out, half = np.zeros(len(first) - 1, np.uint64), np.diff(first) / 2
    for bit in map(np.uint64, range(64)):
        ones = sums((hashes >> bit & np.uint64(1)).astype(np.uint8), first)
        out |= (ones > half).astype(np.uint64) << bit
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` (as a signed long) for every row.

    A text without words, null or empty, has the fingerprint 0.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, HASHED_BYTES):
                bits = majority_bits(*shingle_hashes(part.column(1), shingle))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(fold, f"doc_id {id_type}, fingerprint long")


def _planes(prints: np.ndarray) -> np.ndarray:
    """64 bit vectors, one for each bit position of the fingerprints."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # One spare word, so that a shifted vector can be read to its end.
    bits = np.pad(bits, ((0, -len(prints) % 64 + 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _vector(flags: np.ndarray, words: int) -> np.ndarray:
    return np.packbits(np.pad(flags, (0, words * 64 - len(flags))), bitorder="little").view("<u8")


def close_pairs(prints: np.ndarray, files: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same file whose fingerprints differ in at most ``radius`` bits, as two arrays of row numbers.

    ``files`` has the sizes of the files, which lie one after another, the
    largest first.
    """
    planes, ends = _planes(prints), np.cumsum(files)
    last = np.repeat(ends, files) - 1 - np.arange(len(prints))  # rows after this one in its file
    counters = radius.bit_length()
    start = (1 << counters) - 1 - radius  # a counter that starts here overflows just beyond the radius
    for lag in range(1, int(files[0]) if len(files) else 0):
        rows = int(ends[np.searchsorted(-files, -lag) - 1])
        words = -(-rows // 64)
        over = ~_vector(last[:rows] >= lag, words)
        live = np.flatnonzero(~over)
        over = over[live]
        count = [np.full(len(live), -(start >> k & 1), np.int64).view(np.uint64) for k in range(counters)]
        skip, bit = divmod(lag, 64)
        for number, plane in enumerate(planes):
            later = plane[np.minimum(live + skip, len(plane) - 1)] >> np.uint64(bit)
            if bit:
                later |= plane[np.minimum(live + skip + 1, len(plane) - 1)] << np.uint64(64 - bit)
            carry = later ^ plane[live]
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over = over | carry
            if number % 8 == 7:
                keep = ~over != 0
                live, over, count = live[keep], over[keep], [c[keep] for c in count]
                if not len(live):
                    break
        if len(live):
            word, place = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield live[word] * 64 + place, live[word] * 64 + place + lag


def _roots(prints: np.ndarray, files: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that close pairs lead to."""
    root = np.arange(len(prints))
    for i, j in close_pairs(prints, files, radius):
        while len(apart := np.flatnonzero(root[i] != root[j])):
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
            while (root[root] != root).any():
                root = root[root]
    return root


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links (``a``, ``b``) inside files; rows of files that are too large come back with their ``mask``."""
    mask, prints, refiled = np.array([], np.int64), np.array([], np.int64), None
    for batch in chain(batches, [None]):
        if batch is not None:
            mask = np.concatenate([mask, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if not len(mask):
            continue
        file = prints & mask
        begin = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (file[1:] != file[:-1])])
        size = np.diff(np.r_[begin, len(mask)])
        large = size > FILE_ROWS
        large[0] |= (mask[0], file[0]) == refiled
        if batch is not None and not large[-1]:  # the last file may go on in the next batch
            held, begin, size, large = begin[-1], begin[:-1], size[:-1], large[:-1]
        else:
            held, refiled = len(mask), (mask[-1], file[-1])
        again = np.flatnonzero(np.repeat(large, size))
        if len(again):
            yield pa.RecordBatch.from_arrays([pa.array(prints[again]), pa.nulls(len(again), pa.int64()), pa.array(mask[again])], names=["a", "b", "mask"])
        order = np.argsort(-size, kind="stable")
        order = order[~large[order] & (size[order] > 1)]
        files = size[order]
        rows = np.repeat(begin[order] - (np.cumsum(files) - files), files) + np.arange(files.sum())
        some = prints[rows]
        root = _roots(some.view(np.uint64), files, radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(some[linked]), pa.array(some[root[linked]]), pa.nulls(len(linked), pa.int64())], names=["a", "b", "mask"])
        mask, prints = mask[held:], prints[held:]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masks(fixed: int, parts: int, agree: int) -> list[int]:
    """``fixed`` with every choice of ``agree`` of ``parts`` equal blocks of the other bits."""
    free = [b for b in range(64) if not fixed >> b & 1]
    blocks = [sum(1 << b for b in free[len(free) * k // parts : len(free) * (k + 1) // parts]) for k in range(parts)]
    return [fixed | sum(chosen) for chosen in combinations(blocks, agree)]


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints that join all that are at most ``radius`` bits apart.

    Not every close pair is listed: inside a file each group of linked
    fingerprints is tied to its first, which keeps groups whole.
    """
    level = {0: _masks(0, radius + 2, 2)}
    rows, found = prints.select(F.lit(0).cast("long").alias("mask"), F.col("fingerprint")), None
    while level:
        finer = F.create_map(*(F.lit(x) for m, sub in level.items() for x in (_signed(m), list(map(_signed, sub)))))
        filed = rows.select(F.explode(finer[F.col("mask")]).alias("mask"), "fingerprint")
        file = F.col("fingerprint").bitwiseAND(F.col("mask"))
        out = staged(filed.repartition("mask", file).sortWithinPartitions("mask", file)
                     .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long, mask long"), "simhash-links")
        edges = out.where("b is not null").select("a", "b")
        found = edges if found is None else found.union(edges)
        rows = out.where("mask is not null").select("mask", F.col("a").alias("fingerprint"))
        again = [r[0] for r in rows.select("mask").distinct().collect()]
        level = {m % (1 << 64): _masks(m % (1 << 64), radius + 1, 1) for m in again}
    return found


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``fingerprint`` (a long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; the component id is the smallest id that links lead to.  Texts
    without words share the fingerprint 0.  Rows that repeat an id each get
    their own text's component.  A row without an id joins its component too,
    whose id is null if no row in it has one.
    """
    rows = staged(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = components(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    root = distinct.join(joined, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(root.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
