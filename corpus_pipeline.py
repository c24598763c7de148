"""Turn raw documents into training shards, one stored table per stage.

Toxic documents go, one document of each group of near-copies stays, documents
that hold benchmark items go, sources are mixed to their weights, and the mix
is cut into shards along a curve through its metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.llm.common import stored
from oddsmith.llm.curve_shards import curve_shards
from oddsmith.llm.decontamination import drop_contaminated
from oddsmith.llm.mixing import mix_sources
from oddsmith.llm.queries import OUTPUT_SHARDS, SOURCE_WEIGHTS, in_fold
from oddsmith.llm.simhash import drop_near_duplicates
from oddsmith.llm.toxicity import drop_toxic, train_toxicity
from oddsmith.sources.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return drop_toxic(docs, train_toxicity(docs, labels, usable=~in_fold(2)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs, SOURCE_WEIGHTS, OUTPUT_SHARDS)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return curve_shards(docs, ["source", "lang", "n_chars", "doc_id"], OUTPUT_SHARDS)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the last stage's table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
