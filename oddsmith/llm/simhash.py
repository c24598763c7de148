"""SimHash near-duplicates: fingerprints within a few bits, found by chains of segments.

The 64 bits form a ring of `max_distance + 1` segments. If two fingerprints
differ in at most `max_distance` bits, then from some segment on, every chain
of consecutive segments stays within its proportional share of the budget: the
first segment is equal, the first two differ in one bit at most, and so on.
The index uses the first two conditions, so a lookup fixes one and a half
segments; the longer chains prune candidates before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import in_small_batches, row_key, stored, text_or_empty, values_of, without_rows
from oddsmith.llm.components import component_labels

#: Fingerprints with one index key that a task compares with each other;
#: more of them take the way of `_crowded_links`.
RUN_LIMIT = 4096
_CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased, and ASCII white space separates words. A bit is set
    if it's set in over half of the shingles' hashes (XXH64, seed 42). A text
    with fewer words is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    total, count = np.zeros(64, np.int64), len(words) - shingle_words + 1
    for start in range(0, count, _CHUNK):
        part = words[start:start + _CHUNK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id` and `fingerprint` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in values_of(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, f"doc_id {id_type}, fingerprint long")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring."""
    edges = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def index_keys(value: Column, max_distance: int) -> Column:
    """An array of (`start`, `half`, `bits`): a segment with either half of the next one.

    The next segment differs in one bit at most, so one of its halves is equal.
    """
    ring, keys = _segments(max_distance), []
    for i, (start, width) in enumerate(ring):
        after, size = ring[(i + 1) % len(ring)]
        for half, (a, w) in enumerate(((after, size // 2), (after + size // 2, size - size // 2))):
            bits = F.shiftleft(_bits(value, start, width), w).bitwiseOR(_bits(value, a, w))
            keys.append(F.struct(F.lit(i).alias("start"), F.lit(half).alias("half"), bits.alias("bits")))
    return F.array(*keys)


def chain_within(difference: np.ndarray, start: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether each chain of segments from `start` on keeps to its share of the budget."""
    ring = _segments(max_distance)
    masks = np.array([((1 << w) - 1) << a for a, w in ring], np.uint64)
    alive, spent = np.arange(len(difference)), np.zeros(len(difference), np.int64)
    for length in range(1, len(ring) + 1):
        spent = spent + np.bitwise_count(difference[alive] & masks[(start[alive] + length - 1) % len(ring)])
        fits = spent <= length * max_distance // len(ring)
        alive, spent = alive[fits], spent[fits]
    kept = np.zeros(len(difference), bool)
    kept[alive] = True
    return kept


def _stars(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least position that each of `count` positions reaches by the links a-b."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _compare_runs(max_distance: int, limit: int):
    """Turn fingerprints sorted by index key into links, one star per group found.

    Only the rows of the last key are kept from one batch to the next. A key
    with over `limit` fingerprints gives them back as crowded instead.
    """

    def links(key: np.ndarray, value: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, gap, a, b = np.arange(len(key)), 1, [], []
        while True:
            rows = rows[rows + gap < len(key)]
            rows = rows[key[rows] == key[rows + gap]]
            if not len(rows):
                break
            near = rows[chain_within(value[rows] ^ value[rows + gap], start[rows], max_distance)]
            a.append(near)
            b.append(near + gap)
            gap += 1
        if not a:
            return value[:0], value[:0]
        label = _stars(len(key), np.concatenate(a), np.concatenate(b))
        tied = np.flatnonzero(label != np.arange(len(key)))
        return value[tied], value[label[tied]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a, b, crowded):
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), crowded))],
                names=["a", "b", "crowded"])

        held, flooded = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            start = batch.column("start").to_numpy().astype(np.int64)
            key = (start * 2 + batch.column("half").to_numpy()).astype(np.uint64) << np.uint64(60)
            key |= batch.column("bits").to_numpy().view(np.uint64)
            value = batch.column("fingerprint").to_numpy().view(np.uint64)
            if held is not None:
                key, value, start = (np.concatenate(x) for x in zip(held, (key, value, start)))
            edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            size = np.repeat(np.diff(edges), np.diff(edges))
            crowd = size > limit
            if flooded is not None:
                crowd |= key == flooded
            last = key == key[-1]
            flooded = key[-1] if crowd[-1] else None
            now = ~crowd & ~last
            if crowd.any():
                yield rows(value[crowd], value[crowd], True)
            yield rows(*links(key[now], value[now], start[now]), False)
            keep = last & ~crowd
            held = (key[keep], value[keep], start[keep])
        if held is not None:
            yield rows(*links(*held), False)

    return run


def _crowded_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints (`a`) too many to compare pair by pair.

    For two bits: fingerprints within one bit of a common value are within two
    bits of each other, and any two at that distance have such a value. For
    one bit: fingerprints that are equal but for a given bit. Every group by
    these values is tied to its least member, so no pairs are made.
    """
    near = {1: "transform(sequence(0, 63), i -> struct(i AS bit, a & ~shiftleft(1L, i) AS value))",
            2: "transform(sequence(-1, 63), i -> struct(0 AS bit, IF(i < 0, a, a ^ shiftleft(1L, i)) AS value))"}
    groups = values.select("a", F.inline(F.expr(near[max_distance])))
    least = groups.groupBy("bit", "value").agg(F.min("a").alias("b"))
    return groups.join(least, ["bit", "value"]).filter("a <> b").select("a", "b").distinct()


def near_links(values: DataFrame, max_distance: int = 2, run_limit: int = RUN_LIMIT) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct `fingerprint` values within `max_distance` bits.

    Not every pair is listed, but any two within the distance are connected.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    keys = ["start", "half", "bits"]
    found = stored(
        values.select("fingerprint", F.inline(index_keys(F.col("fingerprint"), max_distance)))
        .repartition(*keys).sortWithinPartitions(*keys, "fingerprint")
        .mapInArrow(_compare_runs(max_distance, run_limit), "a long, b long, crowded boolean"), "near_links")
    links = found.filter("NOT crowded").select("a", "b").distinct()
    crowded = found.filter("crowded").select("a").distinct()
    return links if crowded.isEmpty() else links.unionByName(_crowded_links(crowded, max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """`doc_id`, `fingerprint` (16 lower-case hex digits) and `component_id` of every row.

    Documents whose fingerprints differ in at most `max_distance` bits are
    linked, and `component_id` is the least `doc_id` that a document reaches
    over links, itself included. Null and empty texts have fingerprint zero
    and are linked like any other. Equal fingerprints count as one from the
    start, so a group of copies of any size adds one value to the search.
    Repeated rows each get their row; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(near_links(values, max_distance))
    linked = stored(values.join(labels, F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")),
                    "fingerprint_groups")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(linked.join(least, "component").select("fingerprint", "component_id"), "fingerprint_classes")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of `docs`, with all columns, that remain if each group of near-copies keeps one.

    That is the row with the least `doc_id`, or one without an id if no row of
    the group has one. Rows that share an id but not their text are documents
    of their own.
    """
    repeated = docs.groupBy(row_key().alias("key")).count().filter("count > 1")
    if not repeated.isEmpty():
        rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
        docs = stored(rows.dropDuplicates(["key"]).select("row.*"), "distinct_documents")
    groups = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), shingle_words, max_distance)
    gone = stored(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("key")), "near_duplicates")
    return without_rows(docs, gone)
