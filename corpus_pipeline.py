"""Corpus preparation: from raw documents to packed training sequences.

``run`` applies the stages in order. Each stage reads what the one before it
wrote, so a lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capledger.llm import language, packing, quality, recompression, simhash
from capledger.session import work_dir


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality.fit_quality(quality.labelled_sample(docs, labels, quality.TRAINING_ROWS))
    return quality.with_quality(docs, model).where(F.col("score") >= quality.ACCEPTED).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the predicted one."""
    found = language.with_language(docs, language.fit_languages(docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row from each group of near copies: the one of smallest ``doc_id``.

    Rows are told apart by their file and their place in it, so ``docs`` must come
    straight from files. Rows that share a ``doc_id`` count as different ones, and a
    row without ``doc_id`` stays unless its group has another survivor.
    """
    placed = docs.select("*", F.xxhash64("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_place"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "row_file", "row_place")
    marks = placed.select(F.monotonically_increasing_id().alias("doc_id"), "text", order.alias("place"))
    groups = simhash.near_duplicate_groups(marks, shingle=4, max_distance=4)
    kept = groups.groupBy("component_id").agg(F.min("place").alias("first")).select("first.row_file", "first.row_place")
    return placed.join(kept, ["row_file", "row_place"], "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the 50-word passages of earlier ones; a document that loses nothing stays as it is."""
    columns = [F.col("text") if name == "text" else F.char_length("text").cast("long").alias(name) if name == "n_chars" else F.col(name)
               for name in docs.columns]
    return recompression.without_repeats(docs, window=50, keep_untouched=True).where("kept_text != ''").withColumn(
        "text", F.col("kept_text")).select(columns)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(packing.token_pieces(docs, tokenizer, capacity=2048, end_id=1), capacity=2048)


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
