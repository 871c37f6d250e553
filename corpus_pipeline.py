"""Prepares a corpus for training: each stage takes the documents that the one before kept.

Every stage is a function of (spark, docs, inputs_dir); its result is written as
Parquet and read back as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from roadlens.llm.staging import read_table, staged


def without_toxic(spark: SparkSession, docs: DataFrame, inputs_dir: str) -> DataFrame:
    """Drop the documents whose nearest labelled examples are toxic."""
    return toxicity.drop_toxic(spark, docs, read_table(spark, inputs_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, inputs_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, inputs_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(spark, docs)


def mixed(spark: SparkSession, docs: DataFrame, inputs_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(spark, docs)


def encoded(spark: SparkSession, docs: DataFrame, inputs_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests of ids and decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    # Written between the two steps, so that a task holds one Python worker at a time instead of one for each.
    ids = staged(spark, byte_bpe.encode(spark, docs.select("doc_id", "text"), ranks).drop("text"), "ids")
    return byte_bpe.id_digests(spark, ids, ranks)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, inputs_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, inputs_dir), f"stage-{name}")
    return docs
