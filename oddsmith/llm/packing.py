"""Tokenized documents packed into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most as many of them as a
sequence has tokens. So the packing is planned on the count of each length:
combinations of lengths that fill a sequence exactly are looked up by their
sum and used as often as the counts allow, and the rest is packed best-fit.
Each piece then takes its place by its number among the pieces of its length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.llm.common import in_small_batches, stored, text_or_empty

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: How byte-level tokenizers of this kind split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    itself if it's visible, else the next unused character from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, as the `tokenizers` library
    gives them for the file `path`, without begin or end tokens.

    Plain byte-level merges run in `tiktoken`, which gives the same ids in a
    fraction of the time.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, pre, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
    plain = (model.get("type") == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
             and not pre.get("add_prefix_space") and spec.get("normalizer") is None
             and not (model.get("dropout") or model.get("ignore_merges"))
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))
    if not plain:
        return encode
    import tiktoken

    of = _token_bytes()
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(map(of.__getitem__, token)): n for token, n in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("merges", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode_fast(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # its pattern can't match a million spaces in a row
            return encode(text)

    return encode_fast


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """The tokens of every document, cut into pieces of at most `capacity`.

    A document's ids end with `end_id`; a null text is empty. Only longer
    documents are cut, into full pieces after a first one that takes what is
    left over. `start` counts the document's ids before a piece, and `ids`
    holds its own as little-endian unsigned 32-bit numbers. Other columns of
    `docs` are ignored, and repeated rows are documents of their own. The
    tokenizer's file must lie at the same path on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encode(text.as_py()), np.array(end_id, "<u4"))
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
                rows += [(doc.as_py(), n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(run, PIECES))


class LengthIndex:
    """Counts of the lengths that are left, and which sums one, two or three of them make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self._index()

    def _index(self) -> None:
        size = len(self.left)
        self.one = self.left > 0
        self.two = np.convolve(self.one, self.one)[:size] > 0
        self.three = np.convolve(self.two, self.one)[:size] > 0

    def _splits(self, total: int, rest: np.ndarray) -> np.ndarray:
        """Lengths present, largest first, whose difference to `total` is marked in `rest`."""
        return np.flatnonzero(self.one[:total + 1] & rest[total::-1])[::-1]

    def fillings(self, gap: int) -> Iterator[tuple[int, ...]]:
        """One, two or three lengths that fill `gap` together, the largest first."""
        if self.one[gap]:
            yield (gap,)
        if self.two[gap]:
            yield from ((int(a), gap - int(a)) for a in self._splits(gap, self.one) if 2 * a >= gap)
        if self.three[gap]:
            for a in self._splits(gap, self.two):
                b = int(self._splits(gap - int(a), self.one)[0])
                yield (int(a), b, gap - int(a) - b)

    def take(self, lengths: tuple[int, ...], times: int | None = None) -> int:
        """Use up `lengths` together as often as their counts allow (at most `times`); how often."""
        need = {n: lengths.count(n) for n in lengths}
        most = min(int(self.left[n]) // k for n, k in need.items())
        most = most if times is None else min(most, times)
        for n, k in need.items():
            self.left[n] -= most * k
        if any(self.one[n] and not self.left[n] for n in need):
            self._index()
        return most


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences there are.

    `counts[n]` pieces have length n; the last index is the capacity. The work
    depends on the capacity, not on the counts.
    """
    capacity = len(counts) - 1
    index = LengthIndex(counts)
    plan = [((capacity,), index.take((capacity,)))]
    for length in range(capacity - 1, 0, -1):
        while index.left[length]:
            for rest in index.fillings(capacity - length):
                times = index.take((length, *rest))
                if times:
                    plan.append(((length, *rest), times))
                    break
            else:
                break
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    for length in range(capacity - 1, 0, -1):
        left = int(index.left[length])
        while left:
            gap = min((g for g, found in open_at.items() if found and g >= length), default=capacity)
            lengths, times = open_at[gap].pop() if open_at[gap] else ((), left)
            each = min(gap // length, left)
            used = min(times, left // each)
            if times > used and gap < capacity:
                open_at[gap].append((lengths, times - used))
            open_at.setdefault(gap - each * length, []).append((lengths + (length,) * each, used))
            left -= used * each
    return [(lengths, times) for lengths, times in [*plan, *(p for found in open_at.values() for p in found)] if times]


def _numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with the `task` that wrote each and its number `nth` among the task's pieces of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            found, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(first - seen[found], counts)
            seen[found] += counts
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("length"), pa.array(nth), pa.array(
                np.full(len(lengths), task, np.int32))], names=["row", "length", "nth", "task"])

    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))
    return stored(rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, length long, nth long, task int"), "packing_pieces")


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """All rows and columns of `pieces` with `sequence_id` and `offset`, the piece's place in its sequence.

    Column `length` must lie between 1 and `capacity`. Pieces of a sequence
    follow each other without gaps. The plan is made from one count per length;
    rows are numbered per task and length, so no length, however frequent,
    meets in one task. An empty table gives an empty result.
    """
    rows = _numbered(pieces, capacity)
    per_task = stored(rows.groupBy("task", "length").agg(F.count("*").alias("n")), "packing_lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    used, sequence, places = np.zeros(capacity + 1, np.int64), 0, []
    for lengths, times in plan_sequences(counts):
        offset = 0
        for length in lengths:
            places.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    plan = rows.sparkSession.createDataFrame(places, "of long, lower long, upper long, first long, offset int")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    spans = (offsets.join(plan, (F.col("length") == F.col("of")) & (F.col("lower") < F.col("before") + F.col("n"))
                          & (F.col("upper") > F.col("before")))
             .select("task", "length", (F.col("lower") - F.col("before")).alias("from"),
                     (F.col("upper") - F.col("before")).alias("to"), "first", "offset"))
    return (rows.join(spans, ["task", "length"]).filter("nth >= from AND nth < to")
            .select("row.*", (F.col("first") + F.col("nth") - F.col("from")).alias("sequence_id"),
                    F.col("offset").cast("long").alias("offset")))
