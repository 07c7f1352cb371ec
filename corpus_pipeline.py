"""Turns raw documents into token ids for training: filter, remove near-copies and leaked test items, tokenise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.bpe import read_ranks, token_encoder
from switchboard.llm.decontamination import contaminated_passages
from switchboard.llm.language import UNKNOWN, fit_language_model, language_of, with_letter
from switchboard.llm.near_copies import near_copy_components
from switchboard.llm.quality import fit_quality_model, quality_score
from switchboard.llm.stored import stored

LEAST_QUALITY = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without a letter go, also if no language is named."""
    model = fit_language_model(docs)
    return docs.where(with_letter("text") if model is None else language_of(model)("text").getField("lang") != UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds good enough, learnt from the labels of those present."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model)("text") >= LEAST_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-copies. Of rows equal in id and text one stays."""
    copies = near_copy_components(docs).where("id != component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item, neither word for word nor edited."""
    found = contaminated_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = found.select(F.col("id").alias("doc_id")).distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with token_ids (packed little-endian unsigned 32-bit integers) and n_tokens."""
    encode = token_encoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    encoded = docs.withColumn("token_ids", encode("text"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", one_of_each_group),
    ("decontamination", without_test_items),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
