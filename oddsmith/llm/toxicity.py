"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is fitted with FTRL-proximal updates: each coordinate has its own
learning rate, and the L1 term keeps every weight at zero until enough
evidence has gathered, so the fitted model is a short list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import WordHashes, in_small_batches, text_or_empty, values_of

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@dataclass(frozen=True)
class FtrlSettings:
    """Settings of the fit; `max_rows` bounds the labelled rows that are used."""

    bits: int = 22
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0
    epochs: int = 3
    max_rows: int = 20_000
    threshold: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature index, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    bias: float
    settings: FtrlSettings

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << self.settings.bits, np.float32)
        dense[self.index] = self.weight
        return dense


def ngram_features(words: np.ndarray, bits: int) -> np.ndarray:
    """Hashed indices of the single words, the neighbouring pairs and the pairs
    with one word skipped, in text order and with repeats."""
    shift = np.uint64(64 - bits)
    keys = [words, words[:-1] * _MIX[1] + words[1:], words[:-2] * _MIX[2] + (words[2:] ^ _MIX[3])]
    return (np.concatenate(keys) * _MIX[0] >> shift).astype(np.int64)


def fit_ftrl(features: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings) -> ToxicityModel:
    """Fit on one array of distinct feature indices per row.

    Rows are visited in the order given, `epochs` times. The intercept isn't
    regularised. Without rows the model gives 0.5 for every text.
    """
    s = settings
    z, n = np.zeros(1 << s.bits), np.zeros(1 << s.bits)
    bias, bias_n = 0.0, 1.0
    for _ in range(s.epochs):
        for x, label in zip(features, labels, strict=True):
            zx, nx = z[x], n[x]
            root = np.sqrt(nx)
            w = np.where(np.abs(zx) <= s.l1, 0.0, (np.sign(zx) * s.l1 - zx) / ((s.beta + root) / s.alpha + s.l2))
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            z[x] = zx + g - (np.sqrt(nx + g * g) - root) / s.alpha * w
            n[x] = nx + g * g
            bias_n += g * g
            bias -= s.alpha / np.sqrt(bias_n) * g
    kept = np.flatnonzero(np.abs(z) > s.l1)
    zk = z[kept]
    weight = (np.sign(zk) * s.l1 - zk) / ((s.beta + np.sqrt(n[kept])) / s.alpha + s.l2)
    return ToxicityModel(kept, weight.astype(np.float32), float(bias), s)


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings(),
                   usable=None) -> ToxicityModel:
    """Fit a model on the texts of `docs` that `labels` (`doc_id`, `toxic`) marks.

    At most `max_rows` labelled rows are used, those with the smallest hashed
    id, whatever the size of the tables; `usable` is a further condition on
    `doc_id`. Rows with a null id or label take no part. The features are made
    where the texts are; one task fits the bounded sample, and only the
    non-zero weights come back.
    """
    rows = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    if usable is not None:
        rows = rows.filter(usable)
    sample = (rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows))
    bits = settings.bits

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(ngram_features(hashes.of(t), bits)).astype(np.int32).tobytes()
                     for t in values_of(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.binary())],
                names=["doc_id", "toxic", "features"])

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        rows = pd.concat(parts) if parts else pd.DataFrame({"doc_id": [], "toxic": [], "features": []})
        order = np.argsort([hash_order(i) for i in rows["doc_id"]], kind="stable")
        rows = rows.iloc[order]
        model = fit_ftrl([np.frombuffer(f, np.int32) for f in rows["features"]],
                         rows["toxic"].to_numpy(np.float64), settings)
        yield pd.DataFrame({"position": np.append(model.index, -1),
                            "weight": np.append(model.weight.astype(np.float64), model.bias)})

    # The sample has at most max_rows rows of two numbers each.
    marked = (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
              .join(F.broadcast(sample.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))), "doc_id"))
    weights = (marked.select("doc_id", "toxic", "text")
               .mapInArrow(featurise, "doc_id long, toxic int, features binary")
               .repartition(1).mapInPandas(fit, "position long, weight double").toPandas())
    bias = weights.loc[weights["position"] == -1, "weight"]
    kept = weights[weights["position"] >= 0].sort_values("position")
    return ToxicityModel(kept["position"].to_numpy(np.int64), kept["weight"].to_numpy(np.float32),
                         float(bias.iloc[0]) if len(bias) else 0.0, settings)


def hash_order(doc_id: int) -> int:
    """A fixed pseudo-random order of ids, so that a refit visits rows alike."""
    return (int(doc_id) * 0x9E3779B97F4A7C15 ^ 0x5851F42D4C957F2D) % (1 << 61)


def text_scorer(model: ToxicityModel):
    """A function that scores one text from 0 to 1; each feature counts once."""
    table, hashes, bits, bias = model.table(), WordHashes(), model.settings.bits, model.bias

    def score(text: str) -> float:
        found = ngram_features(hashes.of(text), bits)
        total = bias + float(table[np.unique(found[table[found] != 0])].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id`, `score` and `predicted` (1 from the threshold on) of every row of `docs`.

    Whole texts are scored. A null or empty text gets the intercept's score;
    repeated rows each get their own row; other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = text_scorer(weights.value)
        for batch in batches:
            scores = [score(t) for t in values_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (in_small_batches(docs).select("doc_id", text_or_empty().alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, score double")
            .withColumn("predicted", (F.col("score") >= model.settings.threshold).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs`, with all columns, whose score stays below the threshold."""
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = text_scorer(weights.value)
        for batch in batches:
            clean = [score(t or "") < model.settings.threshold for t in values_of(batch, "text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return in_small_batches(docs).mapInArrow(run, docs.schema)
