"""Prepares the ``documents`` table for training, in five stages from raw texts to packed sequences.

Each stage takes the documents that the one before it kept. All but the last return documents,
in the columns of the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import near_duplicates, packing, quality, repeated_passages, toxicity
from roadflow.session import read_table, stored


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns as one, which no added column can replace."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True), *others).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _unpacked(quality.judge(_packed(docs)).where("kept"), docs.columns)


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    scored = toxicity.score(_packed(docs), read_table(spark, sf_dir, "labels"))
    return _unpacked(scored.where("predicted = 0"), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of it; an id names one text.

    Rows without an id stay as they are.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]).union(
        docs.where("doc_id is null"))


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages of earlier ones; those that lose all their words go.

    Rows without an id stay as they are.
    """
    cleaned = repeated_passages.without_repeats(_packed(docs), others=["others"])
    kept = cleaned.where("n_removed = 0 or n_words > n_removed")
    counted = F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
    columns = [F.coalesce(counted, F.col("others")[c]).alias(c) if c == "n_chars"
               else c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns]
    return kept.select(*columns).union(docs.where("doc_id is null"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut(docs.select("doc_id", "text"), path))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
