"""Fingerprints, secrets, tokens, toxicity and benchmark items against plain versions."""

import os
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.llm import simhash
from oddsmith.llm.common import unseen_texts
from oddsmith.llm.decontamination import drop_contaminated, find_benchmark_items
from oddsmith.llm.secret_scan import RULES, scan_secrets, secret_finder
from oddsmith.llm.token_counts import count_tokens, text_counter
from oddsmith.llm.toxicity import FtrlSettings, drop_toxic, score_toxicity, train_toxicity
from pyspark.sql import functions as F

from tests.llm.documents import table, words


def plain_fingerprint(text: str) -> int:
    parts = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet="aB Cé\t\n\x1c\xa0", max_size=60))
@settings(max_examples=200, deadline=None)
def test_fingerprint_equals_plain_version(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def components(values: list[int], ids: list[int], most: int) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, i in zip(values, ids):
            for b, j in zip(values, ids):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= most and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("run_limit", [2, 4096])
@pytest.mark.parametrize("most", [1, 2])
def test_links_connect_what_lies_within_the_distance(spark, run_limit, most):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**62, 2**62, 6)
    values = sorted({int(c) ^ int(sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(0, 4)))))
                     for c in centres for _ in range(12)})
    found = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most, run_limit)
    labels = {r.node: r.component for r in simhash.component_labels(found).collect()}
    assert {v: labels.get(v, v) for v in values} == components(values, values, most)


def test_near_duplicates_with_odd_rows(spark):
    text = words(1, 400)
    texts = [text, None, "", text + " end", "one two", text, "\n\t", "one two"]
    docs = table(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert {i: f for i, (f, _) in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {i: c for i, (_, c) in got.items()} == components(prints, list(range(len(texts))), 2)
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got.values()})
    assert kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_removal_keeps_columns_of_any_name(spark):
    texts = [words(1, 60), words(1, 60), words(2, 60)]
    docs = table(spark, texts).withColumns({"key": F.lit(1), "row": F.lit("x"), "gone": F.lit(None).cast("int")})
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]
    left = drop_contaminated(docs, spark.createDataFrame([(1, texts[2])], "item_id long, text string"))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 1]


def test_near_copies_go_by_row(spark):
    first, other, third = (words(n, 60) for n in range(3))
    docs = table(spark, [first, first, other, third, third]).withColumn("doc_id", F.expr("element_at(array(1, 2, 2, NULL, NULL), int(doc_id) + 1)"))
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, first), (2, other), (0, third)])


def test_secrets_by_content_and_ledger(spark, scratch_dir):
    # These credentials are made up for the test.
    texts = ["password = abcdefgh12", None, "", "token: short", "é API_KEY='" + "0123456789abcdef" * 2 + "'",
             "password=token=abcdefghijk", "AKIA" + "A" * 12 + " " + "AKIA123", "password = abcdefgh12"]
    docs = table(spark, texts)
    spans = {r.doc_id: [tuple(f) for f in r.findings] for r in scan_secrets(docs, f"{scratch_dir}/ledger").collect()}
    assert spans == {0: [("assign", 0, 21)], 1: [], 2: [], 3: [], 4: [("assign", 2, 43), ("hex", 11, 43)],
                     5: [("assign", 0, 26)], 6: [("access", 0, 16)], 7: [("assign", 0, 21)]}
    more = docs.unionByName(table(spark, ["secret:zzzzzzzzz"]))
    again = scan_secrets(more, f"{scratch_dir}/ledger").collect()
    assert len(again) == 9 and sum(len(r.findings) for r in again) == 7
    ledger = spark.read.parquet(f"{scratch_dir}/ledger")
    assert ledger.count() == ledger.select("digest").distinct().count() == 7
    assert scan_secrets(docs.limit(0), f"{scratch_dir}/ledger").collect() == []


@given(st.text(alphabet="aA0 =:'\"passwordtoken-_AKI", max_size=80))
@settings(max_examples=200, deadline=None)
def test_secret_spans_equal_the_untrimmed_patterns(text):
    plain = [("assign", RULES[0].pattern, 2, 8, re.I), ("access", "AKIA[A-Z0-9]+", 0, 16, 0), ("hex", "[0-9a-f]+", 0, 32, 0)]
    found = sorted((m.start(), n, m.end()) for n, (_, p, g, least, flags) in enumerate(plain)
                   for m in re.finditer(p, text, re.A | flags) if len(m[g]) >= least)
    assert secret_finder(RULES)(text) == [(plain[n][0], a, b) for a, n, b in found]


def tokenizer_path(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@given(st.text(alphabet="ab 's\n\t\xa0 　\x1c\x85,.é1<|endoftext|>", max_size=60))
@settings(max_examples=300, deadline=None)
def test_counts_by_piece_equal_counts_of_whole_texts(text):
    path = tokenizer_path("byte_bpe_50k.json")
    for t in (text, text + "<|endoftext|>" + text):
        assert text_counter(path)([t]) == [len(whole_tokenizer(path).encode(t, add_special_tokens=False))]


@lru_cache
def whole_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_token_cache_counts_each_content_once(spark, scratch_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = table(spark, ["a b", None, "", "a b", "é" * 600])
    first = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path, f"{scratch_dir}/cache").collect()}
    assert first[0] == first[3] == (3, 2, False) and first[1] == first[2] == (0, 0, False)
    assert first[4][0] == 1200
    again = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path, f"{scratch_dir}/cache").collect()}
    assert again == first
    assert spark.read.parquet(f"{scratch_dir}/cache").count() == 3


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_copies_are_merged_before_texts_move(spark, broadcast):
    """A third of all rows has one text, and each task hands on one copy of it."""
    docs = table(spark, ["same"] * 100 + [words(n, 3) for n in range(200)]).repartition(4)
    texts = docs.select(F.col("text").alias("digest"), "text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = unseen_texts(texts, texts.filter("text < 'h'"))
        assert sorted(r.text for r in found.collect()) == sorted({r.text for r in texts.collect() if r.text >= "h"})
        plan = found._jdf.queryExecution().sparkPlan().toString()
        first = plan.index("partial_min(text")
        assert (plan.index("LeftSemi") > first) == (broadcast == "10MB")  # few wanted digests filter the texts before that
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_toxicity_on_held_out_rows(spark):
    texts = [words(n, 30) + (" vile scum " if n % 3 == 0 else " ") + words(-n, 30) for n in range(300)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(n, int(n % 3 == 0), None) for n in range(300)] + [(300, None, 1)],
                                   "doc_id long, toxic int, quality int")
    model = train_toxicity(docs, labels, FtrlSettings(max_rows=150), usable="doc_id < 200")
    scored = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(scored) == 302 and scored[300].score == scored[301].score
    assert all(scored[n].predicted == (n % 3 == 0) for n in range(200, 300))
    kept = drop_toxic(docs, model)
    assert {r.doc_id for r in kept.collect()} == {n for n, r in scored.items() if not r.predicted}
    assert kept.schema == docs.schema
    nothing = train_toxicity(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, nothing).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), model).collect() == []


def best_window(text: str, item: str) -> float:
    shingle = lambda t: [tuple(w[i:i + 5]) for w in [re.sub(r"[!-/:-@\[-`{-~]", " ", t.lower()).split()] for i in range(len(w) - 4)]
    doc, own = shingle(text), Counter(shingle(item))
    size = min(len(doc), own.total())
    alike = [(Counter(doc[i:i + size]) & own).total() for i in range(len(doc) - size + 1)] if size else []
    return max((c / (size + own.total() - c) for c in alike), default=0.0)


def test_benchmark_items_equal_every_window(spark):
    items = [words(1000 + n, 12 + 3 * n) for n in range(8)] + ["too short", None, words(1000, 12)]
    texts = [None, "", words(7, 500), items[3], "Title: " + items[5].upper().replace(" ", ", ") + " " + words(8, 40)]
    for n in range(8):  # near-copies: words cut from the ends, or one changed
        part = items[n].split()
        texts += [words(20 + n, 30) + " " + " ".join(part[n % 4:]) + " " + words(40 + n, 30),
                  words(60 + n, 10) + " " + " ".join([*part[:2], "changed", *part[3:]]), " ".join(part * 3)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts)
    expected = {(d, i): s for d, t in enumerate(texts) for i, item in enumerate(items)
                if (s := best_window(t or "", item or "")) >= 0.8}
    for block_bytes in (1 << 20, 300):
        found = find_benchmark_items(docs, benchmark, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in found} == expected
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert find_benchmark_items(docs, benchmark.limit(0)).collect() == []


def test_short_benchmark_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Quick answer?"), (2, "yes"), (3, "?!"), (4, "a b c d")], "item_id long, text string")
    docs = table(spark, ["the quick, answer", "answer quick", "yes and yes", "x a b c d e f", "", None])
    found = find_benchmark_items(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2, 1.0), (2, 2, 0, 1, 1.0), (3, 4, 1, 4, 1.0)]
    assert drop_contaminated(docs, benchmark).count() == 6
    assert {r.doc_id for r in drop_contaminated(docs, benchmark, least_words=2).collect()} == {1, 2, 4, 5}


def test_window_at_the_similarity_is_found_over_twenty_bits_away(spark):
    parts = words(10432, 24).split()
    benchmark = spark.createDataFrame([(1, " ".join(parts[:22]))], "item_id long, text string")
    docs = table(spark, [" ".join(parts[:20] + parts[22:])])
    assert [r.similarity for r in find_benchmark_items(docs, benchmark).collect()] == [0.8]


def test_contaminated_rows_go_without_an_id_too(spark):
    item, clean = words(1, 20), words(2, 50)
    docs = table(spark, [item, clean, item, clean]).withColumn("doc_id", F.expr("IF(doc_id < 2, NULL, 7)"))
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, clean), (7, clean)]
    assert kept.columns == docs.columns
