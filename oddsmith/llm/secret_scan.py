"""Secret scans over a ledger of contents.

Every version of a file is addressed by the digest of its text. The ledger
holds the findings of each digest under each version of the rules, so a scan
reads only contents that are new or whose rules have changed; its findings are
then joined to every path that has the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import in_small_batches, stored, text_or_empty, unseen_texts, values_of
from oddsmith.plans.sinks import read_or_none

LEDGER_SCHEMA = "digest binary, rules string, findings array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern, and the least length its group `measured` must have."""

    kind: str
    pattern: str
    least: int
    measured: int = 0
    any_case: bool = False


RULES_VERSION = "1"
RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               8, measured=2, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)


def secret_finder(rules: tuple[SecretRule, ...]):
    """A function from a text to its findings (kind, start, end) by start, then rule.

    Each rule's matches are the leftmost ones that don't overlap; those too
    short are dropped afterwards. Positions count code points.
    """
    compiled = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules]

    def find(text: str) -> list[tuple[str, int, int]]:
        found = [(m.start(), order, m.end()) for order, (rule, pattern) in enumerate(compiled)
                 for m in pattern.finditer(text) if len(m[rule.measured]) >= rule.least]
        return [(rules[order].kind, start, end) for start, order, end in sorted(found)]

    return find


def _scan(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = secret_finder(rules)
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find(t)]
                     for t in values_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(found, spans)],
                                             names=["digest", "findings"])

    return in_small_batches(texts).select("digest", "text").mapInArrow(
        run, "digest binary, findings array<struct<kind:string,start:int,end:int>>")


def scan_secrets(files: DataFrame, ledger_path: str, path_column: str = "doc_id",
                 rules: tuple[SecretRule, ...] = RULES, version: str = RULES_VERSION) -> DataFrame:
    """The path column and `findings` (kind, start, end) of every row of `files`.

    Contents that the ledger at `ledger_path` lacks under this rule version are
    scanned once each and appended to it, with or without findings; a first run
    starts the ledger. A null text counts as empty. Repeated rows each get
    their row; other columns are ignored.
    """
    texts = files.select(F.col(path_column), text_or_empty().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    ledger = read_or_none(files.sparkSession, ledger_path, LEDGER_SCHEMA)
    seen = None if ledger is None else ledger.filter(F.col("rules") == version)
    (_scan(unseen_texts(texts.select("digest", "text"), seen), rules)
     .select("digest", F.lit(version).alias("rules"), "findings")
     .write.mode("append").parquet(ledger_path))
    # Contents without findings are most of the ledger; paths without a match get an empty list.
    found = (files.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
             .filter((F.col("rules") == version) & (F.size("findings") > 0)).select("digest", "findings"))
    if seen is not None:
        # Stored, so that Spark may split a digest with very many paths in the join.
        found = stored(found.dropDuplicates(["digest"]), "secret_findings")
    nothing = F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int>>)")
    return (texts.select(path_column, "digest").join(found, "digest", "left")
            .select(path_column, F.coalesce("findings", nothing).alias("findings")))
