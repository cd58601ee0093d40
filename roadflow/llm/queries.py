"""Ready-made jobs over the text tables: one function of (spark, data_dir) each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (
    bpe, byte_bpe, collocations, near_duplicates, nearest, packing, quality, repeated_passages, sharding, toxicity, warc,
)
from roadflow.llm.tables import documents
from roadflow.session import read_table, work_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal size in bytes."""
    placed = sharding.byte_shards(documents(spark, data_dir), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which document stays."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    path = _tokenizer("word_bpe_49k.json")
    tokens = bpe.decode(bpe.encode(documents(spark, data_dir), path).drop("text"), path)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _count_and_digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace ``ids`` by their number and the SHA-256 of them as little-endian 32-bit integers."""
    for rows in batches:
        ids = rows.pop("ids")
        yield rows.assign(n_tokens=ids.map(len).astype("int64"), ids_sha256=ids.map(
            lambda found: hashlib.sha256(found.astype("<u4").tobytes()).hexdigest()))


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes they decode to."""
    path = _tokenizer("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.decode(byte_bpe.encode(documents(spark, data_dir), path).drop("text"), path)
    return tokens.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256")).mapInPandas(
        _count_and_digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    pieces = packing.cut(documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), keep_ids=False)
    return packing.pack(pieces.drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(documents(spark, data_dir)).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one already has, and a digest of the others."""
    cleaned = repeated_passages.without_repeats(documents(spark, data_dir))
    return repeated_passages.kept_words_digest(cleaned).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learnt from three quarters of the labelled ones."""
    return toxicity.score(documents(spark, data_dir), read_table(spark, data_dir, "labels"), keep_text=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = nearest.scaled(read_table(spark, data_dir, "embeddings"))
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and describe the records read back from them."""
    folder = work_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder).drop("html", "url")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
