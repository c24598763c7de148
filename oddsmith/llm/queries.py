"""Corpus queries over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.common import text_or_empty
from oddsmith.llm.curve_shards import curve_shards
from oddsmith.llm.decontamination import find_benchmark_items
from oddsmith.llm.mixing import plan_mixture
from oddsmith.llm.neighbours import nearest_neighbours
from oddsmith.llm.packing import pack_pieces, token_pieces
from oddsmith.llm.secret_scan import scan_secrets
from oddsmith.llm.simhash import near_duplicates
from oddsmith.llm.token_counts import count_tokens
from oddsmith.llm.toxicity import score_toxicity, train_toxicity
from oddsmith.session import run_dir
from oddsmith.sources.tables import table_path

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
OUTPUT_SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(remainder: int, folds: int = 4) -> F.Column:
    """Whether an id falls into one of `folds` parts by the CRC-32 of its digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector among all others."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans as text with their digest."""
    found = scan_secrets(_table(spark, data_dir, "documents"), run_dir(spark, "secret_ledger"))
    spans = F.array_join(F.expr("transform(findings, f -> concat_ws(':', f.kind, f.start, f.end))"), ",")
    counts = [F.expr(f"CAST(size(filter(findings, f -> f.kind = '{kind}')) AS bigint)").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot along a curve through source, language, size and id."""
    docs = _table(spark, data_dir, "documents")
    text = F.col("text").cast("binary")
    rows = docs.select("doc_id", "source", "lang", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    placed = curve_shards(rows, ["source", "lang", "size", "doc_id"], OUTPUT_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    mixture = plan_mixture(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, OUTPUT_SHARDS)
    return mixture.select("row.doc_id", F.col("words").alias("size"), "source_size", "target",
                          (F.col("words") * F.size("draws")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-copies it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity from a model that never saw the held-out quarter's labels."""
    docs = _table(spark, data_dir, "documents")
    model = train_toxicity(docs, _table(spark, data_dir, "labels"), usable=~in_fold(2))
    return score_toxicity(docs, model).select("doc_id", in_fold(2).alias("held_out"), "score", "predicted")


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 512 tokens."""
    path = _tokenizer(tokenizer_path)
    return count_tokens(_table(spark, data_dir, "documents"), path, run_dir(spark, "token_cache"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 1024, each document ended by id 2."""
    pieces = token_pieces(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_path), end_id=2, capacity=1024)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)
