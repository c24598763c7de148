"""Helpers the corpus operators share: stored steps, contents by digest, word hashes."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.session import run_dir

#: Python workers get rows in batches of at most so many rows and bytes.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
                "spark.sql.execution.arrow.maxBytesPerBatch": 16 << 20}


def in_small_batches(df: DataFrame) -> DataFrame:
    """`df`, after lowering the session's Arrow batch limits to `BATCH_LIMITS`.

    Rows that hold whole texts then take little memory in a Python worker and
    in the task that feeds it, however long the texts are.
    """
    conf = df.sparkSession.conf
    for key, most in BATCH_LIMITS.items():
        now = int(conf.get(key).rstrip("b"))
        if now <= 0 or now > most:
            conf.set(key, str(most))
    return df


def values_of(batch: pa.RecordBatch, column: str) -> Iterator:
    """A column's values one by one, so that only one text at a time is a Python object."""
    return (value.as_py() for value in batch.column(column))


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write `df` to a fresh folder below the shared one and return it read back.

    The files survive the loss of any executor and end the plan's lineage.
    """
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """What tells a document's row from others: `doc_id`, nulls last, and the digest of its text.

    Being a struct, it equals itself where the id is null.
    """
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, whose `row_key` isn't in `gone` (`key`)."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row")).join(gone, "key", "left_anti").select("row.*")


def unseen_texts(texts: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One row (`digest`, `text`) for each content of `texts` whose digest isn't in `seen`.

    `texts` has a digest and a text per row. Copies are merged before the
    shuffle as well as after it, so a group of copies of any size costs one
    text per task. With contents seen before, the wanted digests are found
    first. If they are few, Spark filters the texts by them before it merges
    copies; that is why the text is a minimum, which allows this, and not any value.
    """
    merged = texts.groupBy("digest").agg(F.min("text").alias("text"))
    if seen is None:
        return merged
    wanted = stored(texts.select("digest").distinct().join(seen.select("digest"), "digest", "left_anti"), "unseen_digests")
    return merged.join(wanted, "digest", "left_semi")


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[Iterator[pa.RecordBatch]]:
    """The rows of sorted batches, by equal `key`; each group must be used up before the next."""
    cut = ((int(value), batch.slice(start, stop - start)) for batch in batches if len(batch)
           for values in [batch.column(key).to_numpy()]
           for edges in [[0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(batch)]]
           for start, stop in zip(edges, edges[1:]) for value in [values[start]])
    for _, group in groupby(cut, key=lambda x: x[0]):
        yield (part for _, part in group)


class WordHashes(dict):
    """64-bit hashes of words, kept for words seen before up to a bound."""

    LIMIT = 400_000
    _SEPARATORS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        """The hashes of the lower-cased words of `text`; ASCII punctuation separates words."""
        if len(self) > self.LIMIT:
            self.clear()
        words = text.lower().encode("utf-8", "replace").translate(self._SEPARATORS).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
