"""Token counts from a cache keyed by content and tokenizer version.

A text is counted once per tokenizer, however many rows or runs have it. The
cache is a Parquet table that only grows; each run appends what it counted.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import in_small_batches, stored, text_or_empty, unseen_texts
from oddsmith.plans.sinks import read_or_none

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"

_SPACE = r"\t-\r \x85\xa0  -     　"
#: White space with the text after it. Tokenizers that split at white space
#: before they merge never join characters across such pieces.
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PIECES_KEPT = 400_000


def tokenizer_version(path: str) -> str:
    """The SHA-256 of the tokenizer's file, so that a changed file counts anew."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _splits_at_spaces(path: str) -> bool:
    """Whether a tokenizer file describes plain byte-level merges within words."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pre = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and spec["model"].get("type") == "BPE"
            and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(rf"[{_SPACE}]", t["content"]))
                    for t in spec.get("added_tokens", [])))


@lru_cache(maxsize=4)
def text_counter(path: str):
    """A function from a list of texts to their token counts, with the library
    that reads `path`: `.json` tokenizers, `.model` sentencepiece.

    Begin and end tokens aren't added, and nothing is cut or padded. Where the
    tokenizer splits at white space anyway, each distinct piece is encoded once
    and its count is kept for the next texts.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _splits_at_spaces(path):
        return encode
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        totals = []
        for text in texts:
            pieces = _PIECE.findall(text)
            new = list({p for p in pieces if p not in known})
            known.update(zip(new, encode(new)))
            totals.append(sum(map(known.__getitem__, pieces)))
            if len(known) > _PIECES_KEPT:
                known.clear()
        return totals

    return count


def _count_texts(texts: DataFrame, path: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(count(batch.column("text").to_pylist()), pa.int64())],
                names=["digest", "n_tokens"])

    return in_small_batches(texts).select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 512) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) of every row.

    Contents that the cache at `cache_path` lacks for this tokenizer are
    encoded once each and appended to it; a first run starts the cache. A null
    text counts as empty. The tokenizer's file must lie at the same path on
    every machine. Repeated rows each get their row; other columns are ignored.
    An empty table gives an empty result.
    """
    version = tokenizer_version(tokenizer_path)
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    cache = read_or_none(docs.sparkSession, cache_path, CACHE_SCHEMA)
    seen = None if cache is None else cache.filter(F.col("tokenizer") == version)
    (_count_texts(unseen_texts(texts.select("digest", "text"), seen), tokenizer_path)
     .select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    # Two runs at once may both append a content; either row has its count.
    counts = (docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache_path)
              .filter(F.col("tokenizer") == version).select("digest", "n_tokens"))
    if seen is not None:
        # Stored, so that Spark may split a digest with very many rows in the join.
        counts = stored(counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "token_counts")
    return (texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(counts, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
