"""Find benchmark items inside documents by the SimHash of item-sized windows.

Each item has a SimHash of its word shingles. Windows of the item's length
slide over a document, and their SimHashes are looked up in an index that
returns every item within a given number of bits. The similarity of the
shingles themselves then decides.

A window can only reach the similarity if it shares most of its shingles with
an item, so windows are laid only where a document has that many of them.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import WordHashes, in_small_batches, row_key, stored, text_or_empty, values_of, without_rows

#: Items are looked for in blocks whose texts take at most so many bytes.
ITEM_BLOCK_BYTES = 16 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` word hashes; none if there are fewer words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = (total ^ words[i:i + count]) * _MULTIPLIER
        total ^= total >> np.uint64(29)
    return total


def _signs(hashes: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash, as rows of 1 and -1."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int32) * 2 - 1


def _packed(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8")[:, 0]


class HammingIndex:
    """Fingerprints by blocks of bits: finds all within `radius` of a query.

    With `blocks` blocks, a fingerprint within the radius differs in at most
    `radius // blocks` bits in one of them. Each block has a table from every
    value to the fingerprints that near it, and the full distance is checked.
    """

    def __init__(self, values: np.ndarray, radius: int, blocks: int = 8):
        self.values, self.radius = values, radius
        self.parts = values[:, None].view(np.uint8).reshape(len(values), 8)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= radius // blocks
        self.tables = [[np.flatnonzero(near[v][self.parts[:, b]]) for v in range(256)] for b in range(blocks)]

    def search(self, query: int) -> np.ndarray:
        """Positions of all fingerprints within the radius of `query`."""
        query = np.uint64(query)
        found = np.unique(np.concatenate([t[v] for t, v in zip(self.tables, query.tobytes())]))
        return found[np.bitwise_count(self.values[found] ^ query) <= self.radius]


def _window_starts(hits: np.ndarray, size: int, least: int, last: int) -> np.ndarray:
    """The first positions, up to `last`, of windows of `size` that hold at least `least` of the sorted `hits`."""
    if len(hits) < least:
        return hits[:0]
    first, final = hits[:len(hits) - least + 1], hits[least - 1:]
    fits = final - first < size
    low, high = np.maximum(final[fits] - size + 1, 0), np.minimum(first[fits], last)
    return np.unique(np.concatenate([hits[:0], *map(np.arange, low, high + 1)]))


class BenchmarkIndex:
    """The shingles and fingerprints of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, similarity: float, radius: int):
        self.hashes, self.shingle_words, self.similarity = WordHashes(), shingle_words, similarity
        #: Items too short for a shingle, by their number of words and the hash of all of them.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        found = []
        for i, text in items:
            words = self.hashes.of(text)
            if len(words) >= shingle_words:
                found.append((i, shingle_hashes(words, shingle_words)))
            elif len(words):
                self.short[len(words)][int(shingle_hashes(words, len(words))[0])].append(i)
        self.ids = [i for i, _ in found]
        self.weights = [Counter(s.tolist()) for _, s in found]
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *(s for _, s in found)]))
        self.marks = np.zeros(1 << 22, bool)
        self.marks[(self.known >> np.uint64(42)).astype(np.int64)] = True
        lengths: dict[int, list[int]] = defaultdict(list)
        self.lengths_of: dict[int, set[int]] = defaultdict(set)
        for n, (_, shingles) in enumerate(found):
            lengths[len(shingles)].append(n)
            for h in shingles.tolist():
                self.lengths_of[h].add(len(shingles))
        self.by_length = {length: (members, HammingIndex(
            np.concatenate([_packed(_signs(found[n][1]).sum(0, keepdims=True)) for n in members]), radius))
            for length, members in lengths.items()}

    def search(self, text: str) -> list[tuple[int, int, int, float]]:
        """Each item found in `text`: its id, first word, number of words and similarity.

        The similarity is that of the shingles weighted by how often they
        occur. The best window of an item counts, the first of equals.
        """
        words = self.hashes.of(text)
        doc = shingle_hashes(words, self.shingle_words)
        hits = np.flatnonzero(self.marks[(doc >> np.uint64(42)).astype(np.int64)])
        places: dict[int, list[int]] = defaultdict(list)
        for place in hits.tolist():
            for length in self.lengths_of.get(int(doc[place]), ()):
                places[length].append(place)
        best: dict[int, tuple[float, int, int]] = {}
        for length, near in places.items():
            size = min(length, len(doc))
            least = math.ceil(self.similarity * (size + length) / (1 + self.similarity) - 1e-9)
            starts = _window_starts(np.array(near), size, max(1, least), len(doc) - size)
            members, index = self.by_length[length]
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
                part = doc[run[0]:run[-1] + size]
                sums = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(_signs(part), 0)])
                for start, value in zip(run.tolist(), _packed(sums[size:] - sums[:-size]).tolist()):
                    window = None
                    for n in index.search(value).tolist():
                        window = window or Counter(doc[start:start + size].tolist())
                        item = members[n]
                        common = (window & self.weights[item]).total()
                        alike = common / (size + length - common)
                        if alike >= self.similarity and alike > best.get(item, (0.0,))[0]:
                            best[item] = (alike, start, size)
        return [(self.ids[n], start, size + self.shingle_words - 1, alike)
                for n, (alike, start, size) in sorted(best.items())] + self._short_items(words)

    def _short_items(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """The items without a shingle that occur word for word, at their first place."""
        found = []
        for size, items in self.short.items():
            runs, places = np.unique(shingle_hashes(words, size), return_index=True)
            same = np.isin(runs, np.fromiter(items, np.uint64, len(items)))
            found += [(i, place, size, 1.0) for run, place in zip(runs[same].tolist(), places[same].tolist()) for i in items[run]]
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                         radius: int = 23, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """`doc_id`, `item_id`, `first_word`, `words` and `similarity` of each item found in a document.

    Whole documents are searched. Words are lower-cased and separated by white
    space and ASCII punctuation. An item with fewer than `shingle_words` words
    is one shingle and found where all of them follow each other; items without
    words are never found. Equal items are each reported, as are repeated
    documents. The benchmark is read in blocks of
    about `block_bytes`, each in one pass over the documents, so it may have
    any size. A fingerprint of a window as similar as `similarity` lies about
    ten bits from the item's, and very rarely more than `radius`.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    texts = in_small_batches(docs).select("doc_id", text_or_empty().alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    results = []
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(sorted((r.item_id or 0, r.text) for r in chosen.collect()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(shared.value, shingle_words, similarity, radius)
            for batch in batches:
                rows = [(i, *found) for i, text in zip(values_of(batch, "doc_id"), values_of(batch, "text"))
                        for found in index.search(text)]
                if rows:
                    ids, *rest = zip(*rows)
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, batch.schema.field("doc_id").type), *map(pa.array, rest, kinds)],
                        names=["doc_id", "item_id", "first_word", "words", "similarity"])

        found = texts.mapInArrow(run, f"doc_id {id_type}, item_id long, first_word int, words int, similarity double")
        results.append(found if blocks == 1 else stored(found, "benchmark_items"))
    return reduce(DataFrame.unionByName, results)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 5, **settings) -> DataFrame:
    """The rows of `docs`, with all columns, in which no benchmark item is found.

    Items of fewer than `least_words` words remove nothing: an item such as a
    single common word occurs in almost every document.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = find_benchmark_items(keyed, benchmark, **settings).filter(F.col("words") >= least_words)
    return without_rows(docs, stored(found.select(F.col("doc_id").alias("key")).distinct(), "contaminated"))
