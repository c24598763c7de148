"""Merkle proofs, packed sequences and spelling variants against plain versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsmith.llm.merkle import build_manifest, folded_root, inclusion_proofs, proof_text, row_digest
from oddsmith.llm.packing import pack_pieces, plan_sequences, token_pieces
from oddsmith.llm.spelling import spelling_variants

from tests.llm.documents import table, words

FIELDS = ["doc_id", "source", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and per node all siblings on its way up."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for n, i in enumerate(at):
            siblings[n] += "".join(nodes[i - i % 16:i] + nodes[i + 1:i - i % 16 + 16])
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 300, None: 17, "b": 1, "é": 16, "": 2}, {f"s{n:02}": 1 + n % 3 for n in range(20)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(1000 * n + i, source, None if i % 7 == 3 else f"tëxt {i}") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"tree": F.lit(1), "key": F.lit("x")})
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    manifest = build_manifest(docs, FIELDS, "source", "doc_id", keep=[F.col("doc_id"), row_digest([*FIELDS[:2], changed]).alias("other")])
    got = {r.doc_id: r for r in inclusion_proofs(manifest).select(
        "*", proof_text(F.col("steps")).alias("siblings"), folded_root(F.col("leaf"), F.col("steps")).alias("own"),
        folded_root(F.col("other"), F.col("steps")).alias("changed")).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = [(s, [r for r in rows if r[1] == s]) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    plain = [plain_tree([sha(*map(field, r)) for r in members]) for _, members in trees]
    root, upper = plain_tree([subroot for subroot, _ in plain])
    assert manifest.root == root and len(got) == len(rows)
    for (_, members), (subroot, siblings), above in zip(trees, plain, upper):
        for row, own in zip(members, siblings):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root, r.siblings) == (sha(*map(field, row)), subroot, root, own + above)
            assert r.own == root and (r.changed != root) == (row[0] % 5 == 0 and row[2] is not None)


def test_manifest_of_odd_tables(spark):
    docs = table(spark, ["a", "a", None]).withColumn("doc_id", F.lit(None).cast("long"))
    manifest = build_manifest(docs.unionByName(docs), FIELDS, "source", "doc_id", keep=[F.col("text")])
    proofs = inclusion_proofs(manifest).select(folded_root(F.col("leaf"), F.col("steps")).alias("root")).collect()
    assert len(proofs) == 6 and {r.root for r in proofs} == {manifest.root}
    empty = build_manifest(docs.limit(0), FIELDS, "source", "doc_id", keep=[F.col("text")])
    assert empty.root is None and inclusion_proofs(empty).collect() == []


def test_plan_uses_every_length_and_fills_sequences():
    rng = np.random.default_rng(5)
    for lengths, most in ((rng.integers(1, 101, 5000), 1.01), (rng.integers(1, 30, 3000), 1.001), (np.full(700, 60), 2), (np.ones(250, int), 1.2)):
        counts = np.bincount(lengths, minlength=101)
        used, sequences = Counter(), 0
        for parts, times in plan_sequences(counts):
            assert sum(parts) <= 100 and times > 0
            sequences += times
            used.update({n: times * k for n, k in Counter(parts).items()})
        assert used == Counter(lengths.tolist()) and sequences <= most * -(-lengths.sum() // 100)
    assert plan_sequences(np.zeros(101, int)) == []


def test_packed_pieces_hold_all_tokens(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    texts = [None, "", "a", " " * 3000, "é😀 <|endoftext|> x\n\n y", "it's 12345 o'clock  now"] + ["same text"] * 30 + [words(n, 7 * n) for n in range(40)]
    docs = table(spark, texts).withColumns({"length": F.lit("x"), "task": F.lit(1)})
    pieces = token_pieces(docs, path, end_id=2, capacity=64)
    packed = pack_pieces(pieces.withColumn("task", F.lit("own")), capacity=64)
    assert packed.columns == [*pieces.columns, "task", "sequence_id", "offset"]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for n, text in enumerate(texts):
        own, ids = sorted(by_doc[n], key=lambda r: r.piece), plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and all(r.length == 64 for r in own[1:])
        assert len(own) == -(-len(ids) // 64)
    for members in by_sequence.values():
        offsets, lengths = zip(*sorted(members))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 64
    assert pack_pieces(pieces.limit(0), capacity=64).collect() == []


def plain_variants(texts: list[str], least: int) -> dict:
    letter = lambda c: c.isascii() and c.isalpha() or "À" <= c <= "ÿ"
    low = lambda c: c.lower() if c.isascii() else c
    n = Counter(w for t in texts for w in "".join(low(c) if letter(c) else " " for c in t or "").split(" ") if len(w) >= least)
    n = {w: k for w, k in n.items() if k >= 2}

    def one_edit(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]

    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), k, len(near[w]), n[form[w]] if w in form else None) for w, k in n.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", "?!", "Ābcdefgh Bcdefgh bcdefgh"]
    # Words over few letters, so that bigrams repeat and many words are near each other.
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    for n, stem in enumerate(stems):
        for _ in range(6):
            at = rng.randrange(len(stem) + 1)
            other = stem[:at] + rng.choice(["", "a", "b", "é"]) + stem[at + rng.randint(0, 1):]
            texts.append(f"{other}, " * rng.choice([1, 2, 3, 25, 300]))
        texts.append(f"{stem.upper() if n % 2 else stem} 1")
    docs = table(spark, texts).withColumn("word", F.lit("x"))
    for least in (4, 6):
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, min_length=least).collect()}
        want = plain_variants(texts, least)
        assert got == want and any(form for form, *_ in want.values())
        assert least > 4 or any(form and form != root for form, root, *_ in want.values())
    assert spelling_variants(docs.limit(0)).collect() == []
