"""Turn the raw documents of a corpus into packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns token sequences.  ``run`` writes every
stage's result to the shared checkpoint folder, so that a stage starts from
fixed rows and lost executors never set the work back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardaudit.llm import mixing, packing, quality_model, repeated_spans, simhash
from cardaudit.llm.staging import staged
from cardaudit.sources.tables import read_table

#: Documents whose chance of good quality is lower are rejected.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the table ``labels``, rejects."""
    model = quality_model.train(docs, read_table(spark, tables_dir, "labels"))
    scored = quality_model.score(docs, model, keep=docs.columns, name="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, once.

    Different texts with the same id are different documents.  Rows without
    an id cannot stand for a group and stay as they are.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, radius=3)
    first = found.where("doc_id = component_id").select("doc_id.*").distinct()
    again = Window.partitionBy("doc_id", "_text_hash").orderBy("doc_id")
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    kept = hashed.join(first.withColumnRenamed("text_hash", "_text_hash"), ["doc_id", "_text_hash"], "left_semi")
    kept = kept.withColumn("_copy", F.row_number().over(again)).where("_copy = 1")
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    left = repeated_spans.remove_repeated_spans(docs, "_removed").where("_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("_removed") > 0, size).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give small sources more weight by drawing their documents up to 1.5 times; none is left out."""
    plain = docs.toDF(*(f"column{k}" for k in range(len(docs.columns))))
    at = {c: plain[f"column{k}"] for k, c in enumerate(docs.columns)}
    sized = plain.withColumns({"doc_id": at["doc_id"], "source": at["source"], "tokens": mixing.word_count(at["text"])})
    return mixing.mix(sized, max_passes=1.5).select(plain.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of every document, placed in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary), docs.count())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
