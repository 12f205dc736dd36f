"""From raw documents to token ids: filters, duplicates, benchmark leaks, encoding.

Each stage takes ``(spark, docs, base)``, where ``docs`` were read from files, and returns
the documents it keeps, with their columns; the last returns token ids instead. Rows are
told apart by their place in the files, so ``doc_id`` may be NULL or repeat. NULL and empty
texts are copies of each other, of which one stays. ``run`` stores what a stage
returns before the next one reads it, so a lost machine costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm import decontamination, exact_dedup, sentence_pieces, simhash, toxicity
from reelrank.llm.files import new_folder


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``: a number from each row's file and place in it.

    It stays the same however often and wherever the files are read.
    """
    files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct()
    numbers = files.withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    return placed.join(F.broadcast(numbers), "_file").withColumn(
        "_row", F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_index")).drop("_file", "_number", "_index")


def _one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group; ``groups`` has ``_row, group``."""
    members = groups.join(docs.select("_row", "doc_id"), "_row")
    firsts = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")).where("n > 1").select("group", F.col("first._row").alias("stays"))
    return _without(docs, groups.join(firsts, "group").where("_row != stays"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("_row"), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    model = toxicity.train(docs, spark.read.parquet(f"{base}/labels.parquet"))
    # Without labels every document scores 0.5, which says nothing against it.
    return toxicity.score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") <= 0.5).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    docs = _numbered(docs)
    found = exact_dedup.find_duplicates(docs, id="_row")
    return _one_of_each(docs, found.select("_row", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    docs = _numbered(docs)
    found = simhash.find_near_duplicates(docs, id="_row", shingle_words=4, max_bits=4)
    return _one_of_each(docs, found.select("_row", F.col("component_id").alias("group")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    docs = _numbered(docs)
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet"), id="_row")
    return _without(docs, found.where("contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode(docs, model).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``; returns ``doc_id, ids``."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
