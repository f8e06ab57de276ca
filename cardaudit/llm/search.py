"""Exact BM25 search with block-max WAND pruning.

Documents are dealt into shards of bounded size, and shards into lanes.  The
queries are sent once to every lane, not to every shard, so what is shuffled
grows with the corpus and not with its square.  A lane's task keeps the queries
in a local file, then indexes one shard after another in memory and reads the
queries past each.  Term frequencies over the whole corpus are counted first
and travel with the queries, so scores of different shards compare, and merging
the lanes' best documents gives the exact result.

WAND opens a document only if the most that its terms can add reaches the
score of the worst document still among the best, which a lane remembers from
shard to shard.  Here this rule is applied
to all documents of a shard at once.  Postings of a query's rarer terms are
few and are added up.  Common terms are first bounded by their largest impact
in each block of documents.  Where that leaves many documents, the common terms
that weigh most are added up too and only the others stay bounded.  Only
documents whose sum of both reaches the threshold get the true impacts of all
terms.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged
from .texts import slices, word_codes

#: Documents and bytes of text in a shard, about, and documents in a block.
SHARD_ROWS, SHARD_BYTES, BLOCK = 8_000, 64 << 20, 8
#: Lanes of shards, at least, if there are as many shards.  Each gets a copy of the queries.
LANES = 32
#: Terms in more than this share of a shard's documents are common.
COMMON = 1 / 8
#: Common terms of a query that are added up before the others are bounded.
HEAVY = 16
#: Documents that are scored in full at once, without tighter bounds, as a share of a shard.
FEW = 1 / 16
#: BM25's saturation of repeated terms and its correction for long documents.
K1, B = 1.2, 0.75
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 64-bit hash and count of each text's distinct terms, ordered by text.

    Terms are words without case and outer punctuation.
    """
    from xxhash import xxh64_intdigest

    codes, first, vocabulary = word_codes(texts)
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION).to_pylist()
    hashes = np.array([xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)
    terms, number = np.unique(hashes, return_inverse=True)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    real = np.array([w != "" for w in words], bool)[codes]
    pairs, count = np.unique(text[real] * max(len(terms), 1) + number[codes[real]], return_counts=True)
    return pairs // max(len(terms), 1), terms[pairs % max(len(terms), 1)], count


def spans(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions from each ``begin`` up to its ``end``, one stretch after another."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


def rounded(weights: np.ndarray) -> np.ndarray:
    """``weights`` with so few binary digits that sums of their products with impacts are exact.

    Scores then do not depend on the order of adding, and equal texts tie in whatever shard they lie.
    """
    step = 2.0 ** (np.ceil(np.log2((K1 + 1) * max(weights.sum(dtype=float), 1e-30))) - 26)
    return np.round(weights / step) * step


class Index:
    """A shard's postings by term, and those of common terms as a table of terms by documents.

    Documents are ordered by length, so that impacts within a block are alike.
    """

    def __init__(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, size: int, mean_length: float):
        length = np.bincount(text, count, size)
        damping = K1 * (1 - B + B * length / mean_length)
        impact = (np.round(count * (K1 + 1) / (count + damping[text]) * 2.0**26) / 2.0**26).astype(np.float32)
        self.documents = np.argsort(length, kind="stable")
        place = np.empty(size, np.int32)
        place[self.documents] = np.arange(size)
        order = np.argsort(term, kind="stable")
        doc, impact, term = place[text[order]], impact[order], term[order]
        del order
        first = np.flatnonzero(np.r_[True, term[1:] != term[:-1]][: len(term)])
        self.terms, uses = term[first], np.diff(np.r_[first, len(term)])
        common = uses > COMMON * size
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        # At most 1 / COMMON cells for each posting, in either direction.
        blocks = -(-size // BLOCK)
        self.table = np.zeros((common.sum(), blocks * BLOCK), np.float32)
        dense = np.repeat(common, uses)
        self.table[np.repeat(self.row, uses)[dense], doc[dense]] = impact[dense]
        self.most = self.table.reshape(len(self.table), blocks, BLOCK).max(axis=2).astype(float)
        self.by_document = np.ascontiguousarray(self.table.T)
        self.doc, self.impact = doc[~dense], impact[~dense]
        self.first = np.r_[0, np.cumsum(np.where(common, 0, uses))]
        self.size = size

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Documents that share a term with the query and score ``least`` or more, and their scores.

        The best ``k`` of these and their ties are among them.
        """
        if not len(self.terms):
            return np.array([], np.int64), np.array([])
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        place, weights = place[known], rounded(weights)[known]
        rare = self.row[place] < 0
        begin, end = self.first[place[rare]], self.first[place[rare] + 1]
        postings = spans(begin, end)
        scores = np.bincount(self.doc[postings], self.impact[postings] * np.repeat(weights[rare], end - begin), self.size)
        rows, weights = self.row[place[~rare]], weights[~rare]
        rest = np.zeros(len(self.table))
        rest[rows] = weights

        def full(some: np.ndarray) -> np.ndarray:
            return scores[some] + self.by_document[some] @ rest

        bound = scores + np.repeat(rest @ self.most, BLOCK)[: self.size]
        opened = np.flatnonzero((bound >= least) & (bound > 0))
        if len(opened) > max(k, FEW * self.size):
            order = np.argsort(-weights)
            heavy = order[:HEAVY]
            scores = scores + (weights[heavy] @ self.table[rows[heavy]])[: self.size]
            rest[rows[heavy]] = 0
            bound = scores + np.repeat(rest @ self.most, BLOCK)[: self.size]
            threshold = max(least, full(np.argpartition(-bound, k - 1)[:k]).min() if self.size >= k else 0.0)
            opened = np.flatnonzero((bound >= threshold) & (bound > 0))
        total = full(opened)
        found = (total > 0) & (total >= least)
        return self.documents[opened[found]], total[found]


def weighted_queries(docs: DataFrame, queries: DataFrame) -> tuple[DataFrame, float]:
    """Each query's terms with weights from the corpus, and the mean length of documents in terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, term, times = term_counts(part.column(1))
                terms, number = np.unique(term, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms), pa.array(np.bincount(number, minlength=len(terms))), pa.array(np.bincount(number, times, len(terms)).astype(np.int64))],
                    names=["term", "docs", "uses"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, term, times = term_counts(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(term), pa.array(times)], names=["query_id", "term", "times"])

    total = docs.count()
    seen = staged(docs.select("doc_id", "text").mapInArrow(count, "term long, docs long, uses long")
                  .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses")), "terms")
    id_type = queries.schema["query_id"].dataType.simpleString()
    asked = queries.select("query_id", "text").mapInArrow(split, f"query_id {id_type}, term long, times long")
    weight = F.col("times") * F.log(1 + (total - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    weighted = asked.join(seen, "term").groupBy("query_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
    return weighted, (seen.agg(F.sum("uses")).first()[0] or 0) / max(total, 1)


def best_of_each(queries: pa.Array, ids: pa.Array, hits: list[tuple[np.ndarray, np.ndarray]], k: int) -> pa.RecordBatch:
    """The best ``k`` documents of each query, ties by id, from those that its search returned."""
    asked, found, scores = [], [], []
    for number, (some, score) in enumerate(hits):
        if len(some) > k:
            near = score >= np.partition(score, -k)[-k]
            some, score = some[near], score[near]
        if len(some) > k:
            tied = pa.table({"score": score, "id": ids.take(pa.array(some))})
            first = pc.sort_indices(tied, [("score", "descending"), ("id", "ascending")], null_placement="at_start").to_numpy()[:k]
            some, score = some[first], score[first]
        asked.append(np.full(len(some), number))
        found.append(some)
        scores.append(score)
    return pa.RecordBatch.from_arrays(
        [queries.take(pa.array(np.concatenate(asked))), ids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))],
        names=["query_id", "doc_id", "score"])


class StoredQueries:
    """A lane's queries in a local file that ends with the block, and for each the score that its best documents have reached."""

    def __enter__(self) -> StoredQueries:
        self.file, self.writer, self.least = tempfile.TemporaryFile(), None, np.array([])
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def add(self, queries: pa.RecordBatch) -> None:
        if self.writer is None:
            self.writer = pa.ipc.new_stream(self.file, queries.schema)
        self.writer.write_batch(queries)
        self.least = np.r_[self.least, np.zeros(len(queries))]

    def answers(self, parts: list[tuple], mean_length: float, k: int) -> Iterator[pa.RecordBatch]:
        """The best documents of a shard for each query; ``parts`` are ids and :func:`term_counts`, and are used up."""
        if not parts or self.writer is None:
            return
        ids = pa.concat_arrays([part[0] for part in parts])
        first = np.cumsum([0, *(len(part[0]) for part in parts)])
        text = np.concatenate([(part[1] + start).astype(np.int32) for part, start in zip(parts, first)])
        term, count = np.concatenate([part[2] for part in parts]), np.concatenate([part[3].astype(np.float32) for part in parts])
        parts.clear()
        index = Index(text, term, count, len(ids), mean_length)
        del text, term, count
        self.file.seek(0)
        number = 0
        # The stream has no end mark, as nothing is added once shards are read.
        for queries in pa.ipc.open_stream(self.file):
            hits = []
            for terms, weights in zip(queries.column(1), queries.column(2)):
                some, score = index.best(terms.values.to_numpy(), weights.values.to_numpy(), k, self.least[number])
                if len(score) >= k:
                    self.least[number] = max(self.least[number], np.partition(score, -k)[-k])
                hits.append((some, score))
                number += 1
            yield best_of_each(queries.column(0), ids, hits, k)


def dealt(docs: DataFrame, weighted: DataFrame, shards: int) -> DataFrame:
    """Partitions that each hold all queries, with shard -1, and then the documents of some shards."""
    lanes = min(shards, max(LANES, 2 * docs.sparkSession.sparkContext.defaultParallelism))
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("int").alias("shard"), "text", "doc_id",
        F.lit(None).cast(weighted.schema["query_id"].dataType).alias("query_id"), F.lit(None).cast("array<bigint>").alias("terms"),
        F.lit(None).cast("array<float>").alias("weights")).withColumn("lane", F.col("shard") % lanes)
    asked = weighted.select(
        F.lit(-1).alias("shard"), F.lit(None).cast("string").alias("text"), F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "query_id", "terms.term", F.col("terms.weight").cast("array<float>"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    return rows.union(asked).repartitionById(lanes, "lane").sortWithinPartitions("shard").drop("lane")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest BM25 scores for each query, ties by ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has distinct ``query_id``
    and ``text``.  Returns ``query_id, rank, doc_id, score``.  Only documents
    that share a term with the query are returned, so there may be fewer than
    ``k``, and none for a query without words.  Repeated rows are separate
    documents.
    """
    weighted, mean_length = weighted_queries(docs, queries)
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(1, round(rows / SHARD_ROWS), round(size / SHARD_BYTES))
    together = dealt(docs, weighted, shards)
    doc_type, query_type = docs.schema["doc_id"].dataType.simpleString(), queries.schema["query_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        with StoredQueries() as stored:
            for batch in batches:
                for part in slices(batch):
                    numbers = part.column(0).to_numpy()
                    cuts = np.flatnonzero(numbers[1:] != numbers[:-1]) + 1
                    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                        run = part.slice(a, b - a)
                        if numbers[a] < 0:
                            stored.add(run.select(["query_id", "terms", "weights"]))
                            continue
                        if numbers[a] != shard:
                            yield from stored.answers(parts, mean_length, k)
                            shard, parts = numbers[a], []
                        parts.append((run.column(2), *term_counts(run.column(1))))
            yield from stored.answers(parts, mean_length, k)

    found = together.mapInArrow(search, f"query_id {query_type}, doc_id {doc_type}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
