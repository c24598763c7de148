"""Columns of the corpus queries against plain versions, over the smallest tables and their odd copies."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from oddsmith.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": (re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secret_spans_and_digests(spark, folder, docs):
    got = {r.doc_id: r for r in queries.secret_findings(spark, folder).collect()}
    assert got.keys() == docs.keys()
    for doc, r in got.items():
        spans = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                       for m in pattern.finditer(docs[doc].text or "") if len(m[group]) >= least)
        text = ",".join(s for *_, s in spans)
        assert (r.spans, r.base_sha256) == (text, hashlib.sha256(text.encode()).hexdigest())
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]


def test_shard_sizes_and_checksums(spark, folder, docs):
    slots = defaultdict(list)
    for r in queries.document_shards(spark, folder).collect():
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and sum(map(len, slots.values())) == len(docs)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mixture_comes_near_its_targets(spark, folder, docs):
    size = {i: len(WORD.findall(r.text or "")) for i, r in docs.items()}
    by_source = defaultdict(int)
    for i, r in docs.items():
        by_source[r.source] += size[i]
    taken, target = defaultdict(int), {}
    for r in queries.source_mixture(spark, folder).collect():
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], by_source[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
        target[source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * by_source[s] + 1e-6 for s in target)
    assert sum(abs(taken[s] - target[s]) for s in target) <= 0.1 * sum(size.values())


def test_toxicity_folds_and_scores(spark, folder, docs):
    rows = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id for r in rows} == docs.keys() and len(rows) == len(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_tokens_and_packed_pieces(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = {i: tokenizer.encode(r.text or "", add_special_tokens=False).ids for i, r in docs.items()}
    for r in queries.document_tokens(spark, folder).collect():
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (
            len((docs[r.doc_id].text or "").encode()), len(ids[r.doc_id]), len(ids[r.doc_id]) > 512)
    packed, filled = defaultdict(int), defaultdict(int)
    for r in queries.packed_documents(spark, folder).collect():
        own = [*ids[r.doc_id], 2][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in own))
        packed[r.doc_id] += r.length
        filled[r.sequence_id] += r.length
    assert packed == {i: len(own) + 1 for i, own in ids.items()}
    assert max(filled.values()) <= 1024 and len(filled) <= 1.05 * -(-sum(packed.values()) // 1024)
