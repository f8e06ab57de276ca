"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardaudit.sources.tables import read_table, spread

from . import mixing, packing, quality_model, quality_rules, repeated_spans, search, sharding, simhash, toxicity, url_rules, whitening
from .labelled import held_out
from .staging import staged
from .vectors import usable, whole_numbers

URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(spread(docs.select("doc_id", "text")), vocabulary("word_bpe_49k.json"))
    digest = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(digest, docs.count())


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash over three-word shingles, at most 3 bits apart."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = simhash.near_duplicates(docs, shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labelled ones."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    model = quality_model.train(docs, read_table(spark, tables_dir, "labels"))
    return quality_model.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from the labelled ones."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's text and whether the quality rules keep it."""
    return quality_rules.judge(spread(read_table(spark, tables_dir, "documents").select("doc_id", "text")))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return repeated_spans.remove_repeated_spans(docs)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn so that small sources gain weight, none read more than 1.5 times and none left out."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    sized = staged(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("tokens")), "sized-documents")
    return mixing.mix(sized, max_passes=1.5)


def judged_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the listed address rules, and those mined from them, allow or block."""
    return url_rules.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth document, by id, the ten documents that match its whole text best."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    queries = docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    return search.top_documents(docs, queries, k=10)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding, its entries taken as 256ths."""
    rows = read_table(spark, tables_dir, "embeddings").where(usable("embedding"))
    return whitening.whitened(rows.select("vec_id", whole_numbers("embedding").alias("vector")))
