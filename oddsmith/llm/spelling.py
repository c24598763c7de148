"""Spelling variants: words one edit apart, grouped under their most common form.

Two words one edit apart share most bigrams. Each word picks two disjoint rare
bigrams, its pivots; one edit leaves one of them whole, so it occurs in the
other word, and there among the rarest bigrams (the gram prefix). All words'
pivots are looked up in all words' prefixes. Where a pivot is whole, the edit
lies on one side of it, so the other side agrees up to the pivot's place, and so
does all but a short piece of the edited side. The lookup demands both, which
leaves few pairs for the full comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.common import in_small_batches, stored, text_or_empty, values_of

#: Letters of words, as ranges: A-Z, a-z and U+00C0 to U+00FF. All fit one byte in Latin-1.
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)])
_FLAT = bytes(b + 32 if 65 <= b < 91 else b if b in _LETTERS else 32 for b in range(256))
#: A task hands on its word counts when it holds so many distinct words.
_WORDS_HELD = 500_000
#: Characters in which an edit may lie, for one lookup.
_EDIT_SPAN = 3
#: Words whose keys one task makes.
_WORDS_PER_TASK = 50_000
#: Rarest bigrams that a word's pivots must be among: one edit destroys two at most.
_PREFIX = 3


def flat_words(text: str) -> bytes:
    """`text` in Latin-1 with A-Z lower-cased and a space for every character outside words.

    Characters keep their places, one byte each.
    """
    return text.encode("latin-1", "replace").translate(_FLAT)


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """`word` and `n` for the words of all texts that are long and frequent enough.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z lower-cased. Counts are added up in each task before the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in held]
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in values_of(batch, "text"):
                held.update(w for w in flat_words(text).split() if len(w) >= min_length)
                if len(held) >= _WORDS_HELD:
                    yield counted()
        yield counted()

    parts = in_small_batches(docs).select(text_or_empty().alias("text")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def gram_prefix(word: str, rank: dict[str, int]) -> list[int]:
    """Places of the word's rarest bigrams by `rank`; those equal to the last one count too."""
    ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[_PREFIX - 1]
    return [i for i, r in enumerate(ranks) if r <= last]


def pivots(word: str, prefix: list[int], rank: dict[str, int]) -> tuple[int, int]:
    """Places of the two disjoint bigrams of `prefix` with the least sum of ranks.

    From left to right, `one` is the best bigram that ends before the next one
    starts, and `two` the best pair so far.
    """
    one, two, waiting = None, None, []
    for i in prefix:
        while waiting and waiting[0] <= i - 2:
            j = waiting.pop(0)
            one = min(filter(None, (one, (rank[word[j:j + 2]], j))))
        cost = rank[word[i:i + 2]]
        if one and (two is None or one[0] + cost < two[0]):
            two = (one[0] + cost, one[1], i)
        waiting.append(i)
    return two[1:]


def edit_keys(text: str, gram: int, length: int, side: bytes) -> Iterator[int]:
    """Keys that `text` shares with a word of `length` if they agree up to the
    end of the bigram at `gram` and differ by one edit after it.

    Each key stands for one place of the edit and holds all characters outside it.
    """
    for start in range(gram + 2, max(length, gram + 3), _EDIT_SPAN):
        end = min(start + _EDIT_SPAN, length) + len(text) - length
        yield xxhash.xxh64_intdigest(b"%b%d,%d," % (side, length, start) + (text[:start] + "\n" + text[max(end, 0):]).encode()) - 2**63


def _lookups(words: DataFrame, rank: dict[str, int]) -> DataFrame:
    """`key`, `word`, `n` and `pivot`: the keys under which a word looks for others, and those where it is found."""

    def keys(word: str) -> tuple[set[int], set[int]]:
        size, back = len(word), word[::-1]
        prefix = gram_prefix(word, rank)
        left, right = pivots(word, prefix, rank)
        # An edit after the left pivot leaves that whole, and any other edit leaves the right one whole.
        asked = {*edit_keys(word, left, size, b"<"), *edit_keys(back, size - 2 - right, size, b">")}
        found = {key for i in prefix for length in (size - 1, size, size + 1)
                 for text, gram, side in ((word, i, b"<"), (back, size - 2 - i, b">")) if gram + 2 <= length
                 for key in edit_keys(text, gram, length, side)}
        return asked, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, word, n, pivot) for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist())
                    for pivot, found in zip((True, False), keys(word)) for key in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.bool_()))], names=["key", "word", "n", "pivot"])

    return words.select("word", "n").mapInArrow(run, "key long, word string, n long, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n`, `near` and `near_n` for all pairs of `words` exactly one edit apart, in both directions.

    `words` holds distinct words of at least four characters. The bigram ranks
    are the only thing held whole: as many rows as there are pairs of letters.
    """
    grams = (words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
             .groupBy("gram").count().orderBy("count", "gram").collect())
    rank = {row.gram: place for place, row in enumerate(grams)}
    keys = stored(_lookups(words.repartition(words.count() // _WORDS_PER_TASK + 1), rank), "spelling_keys")
    word = F.struct("word", "n")
    asked = keys.filter("pivot").select("key", word.alias("a"))
    found = keys.filter("NOT pivot").select("key", word.alias("b"))
    pairs = (asked.join(found, "key").filter((F.col("a.word") != F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    both = F.array(*[F.struct(f"{x}.*", F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")])
    return pairs.select(F.inline(both))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of `docs` that is long and frequent enough, with the word it is probably a variant of.

    Words are near if one inserted, deleted or replaced character tells them
    apart. `form` is the near word with the largest count (ties: the smallest)
    if it occurs at least `ratio` times as often as the word; `root` follows
    forms to the last one, and is the word itself without any. `n`, `n_near`
    and `form_n` are the word's count, its near words and the form's count.
    Null texts have no words; texts without words give an empty result.
    """
    if min_length < _PREFIX + 1 or ratio < 2:
        raise ValueError("words need at least four characters, and forms twice their variants' count")
    words = stored(count_words(docs, min_length, min_count), "spelling_words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    frequent = F.col("n") * ratio <= -F.col("best.less")
    now = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "spelling_forms")
    forms = now.filter("form IS NOT NULL").select("word", "form")
    # Each round doubles the steps taken; counts grow tenfold with a step, so there are few.
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(roots.join(ahead, "root", "left").select("word", "root", "further"), "spelling_roots")
        roots = further.select("word", F.coalesce("further", "root").alias("root"))
        if further.filter("further IS NOT NULL").isEmpty():
            break
    return now.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
