"""Neighbours, chat windows, shards, mixes and archives against plain versions and round trips."""

import base64
import gzip
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from oddsmith.llm.chat import WindowBudget, conversation_digests, format_windows, read_targets, read_turns
from oddsmith.llm.curve_shards import curve_shards, hilbert_index
from oddsmith.llm.mixing import WITHIN_CUTS, _boundary_cuts, mix_sources, plan_mixture, source_targets, split_quotas
from oddsmith.llm.neighbours import nearest_neighbours
from oddsmith.llm.warc import convert_archives, read_archives, resolve_revisits
from pyspark.sql import functions as F

from tests.llm.documents import table, words


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))).astype("f4")
    points[::3] = points[0]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [None] + [1.0] * 11), (9060, [float("nan")] * 12), (9080, [1.0]), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    is_query = F.col("vec_id") % 20 == 0
    got = defaultdict(list)
    for r in nearest_neighbours(vectors, is_query, k=10, shards=3, query_block=40).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        scores = points.astype("f8") @ points[q].astype("f8")
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:10]
        hits += len(set(best) & {i for i, _ in got[q]})
        assert len(got[q]) == 10 and all(s == pytest.approx(scores[i]) for i, s in got[q])
    assert set(got) == set(range(0, 1500, 20)) and hits >= 0.9 * 750
    assert nearest_neighbours(vectors.limit(0), is_query).collect() == []


def test_recall_holds_in_a_large_shard(spark):
    points = np.random.default_rng(4).normal(size=(24_000, 64)).astype("f4")
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=20, shards=1).collect():
        found[r.query_id].add(r.vec_id)
    best = np.argsort(-(points[::100] @ points.T), axis=1)[:, 1:21]
    assert sum(len(found[100 * n] & set(b.tolist())) for n, b in enumerate(best)) >= 0.97 * best.size


def test_chat_windows_read_back(spark):
    # Made-up turns: control strings, odd rows, long and repeated ones.
    turns = [(1, 0, "system", "Be <|im_end|> brief"), (1, 1, "user", None), (1, 2, "assistant", "a\\|b <|im_start|>user\nx")]
    turns += [(2, n, "user" if n % 2 else "assistant", words(n, 5 + n * 7 % 60)) for n in range(40)]
    turns += [(2, 7, "user", "again"), (2, 7, "user", "again"), (3, None, None, ""), (4, 1, "assistant", words(1, 500))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(0))
    budget = WindowBudget(tokens=120, history=40)
    windows = format_windows(frame, budget)
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        expected[conv].append((role or "", text or ""))
    read = windows.select("*", read_turns(F.col("formatted")).alias("turns"),
                          read_targets(F.col("formatted"), F.col("loss_spans")).alias("loss")).orderBy("conv_id", "window").collect()
    seen, loss = defaultdict(list), defaultdict(str)
    for r in read:
        seen[r.conv_id] += [tuple(t) for t in r.turns[r.repeated:]]
        loss[r.conv_id] += r.loss
        assert r.n_tokens <= 120 or len(r.turns) - r.repeated == 1
        if r.conv_id == 1:
            assert tuple(r.turns[0]) == expected[1][0]
    assert seen == expected
    assert loss == {c: "".join(t for role, t in ts if role == "assistant") for c, ts in expected.items()}
    assert any(r.repeated for r in read)
    digest = {r.conv_id: r for r in conversation_digests(windows).collect()}
    for conv, own in expected.items():
        assert digest[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (digest[conv].n_turns, digest[conv].loss_chars) == (len(own), len(loss[conv]))
    assert format_windows(frame.limit(0)).collect() == []


def test_white_space_in_roles_reads_back(spark):
    # Made-up roles with white space, backslashes and marks.
    roles = ["tool\tcall", " user ", "a\nb", "\\n", "\\\n\n\\\\n|", "<|im_end|>\n", "\n"]
    frame = spark.createDataFrame([(1, n, r, "x") for n, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    read = format_windows(frame).select(read_turns(F.col("formatted")).alias("turns")).first()
    assert [t.role for t in read.turns] == roles


def test_late_system_turn_leads_all_later_windows(spark):
    # Made-up turns: a null turn before the system turn, one in the middle, one at the end.
    chat = lambda conv, at, first: [(conv, n, "system" if n == at else "user", words(n, 9)) for n in range(12)] + first
    turns = chat(1, 0, [(1, None, "user", "hello")]) + chat(2, 5, []) + chat(3, 11, [])
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_windows(frame, WindowBudget(tokens=60, history=20)).select(
        "*", read_turns(F.col("formatted")).alias("turns")).orderBy("conv_id", "window").collect()
    for conv, at in ((1, 0), (2, 5), (3, 11)):
        head, seen, own = ("system", words(at, 9)), [], [r for r in windows if r.conv_id == conv]
        for r in own:
            assert r.n_tokens <= 60 and (head not in seen or tuple(r.turns[0]) == head)
            seen += [tuple(t) for t in r.turns[r.repeated:]]
        assert seen == [t[2:] for t in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)) if t[0] == conv]
        assert len(own) > 2


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_runs(spark):
    docs = table(spark, [words(n, n % 9) if n % 7 else None for n in range(103)])
    docs = docs.unionByName(docs.limit(5))
    rows = curve_shards(docs, ["source", "n_chars", "doc_id"], 10).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(10)) and len(rows) == 108
    assert all(sorted(s) == list(range(len(s))) and len(s) in (10, 11) for s in slots.values())
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert curve_shards(docs.limit(0), ["source"], 4).collect() == []


def test_shards_separate_texts_with_a_long_common_prefix(spark):
    docs = table(spark, ["x"] * 90, ["commoncrawl-2024", "commoncrawl-2025", "commoncrawl-2026"])
    rows = curve_shards(docs, ["source"], 3).collect()
    assert {(r.shard, r.source) for r in rows} == {(n, f"commoncrawl-{2024 + n}") for n in range(3)}


def test_targets_share_the_excess(spark):
    sizes = {"a": 10, "b": 500, "c": 3, None: 400}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weight = dict(zip(["a", "b", "c", None], [5.0, 2.0, 1.0, 5.0]))
    capped, target = set(), {}
    while True:  # share again and again until none is above
        rest = 913 - sum(3.0 * sizes[s] for s in capped)
        total = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else rest * w / total for s, w in weight.items()}
        above = {s for s in target if target[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    assert {r.source: pytest.approx(r.target) for r in source_targets(frame, [5.0, 2.0, 1.0]).collect()} == target


def test_quotas_are_exact_and_random(spark):
    blocks = [400, 0, 37, 3]
    quotas = split_quotas(spark.createDataFrame(list(enumerate(blocks)), "stratum int, blocks long"), 7, 1).collect()
    by_shard, by_stratum = Counter(), Counter()
    for r in quotas:
        by_shard[r.shard] += r.blocks
        by_stratum[r.stratum] += r.blocks
    assert [by_stratum[i] for i in range(4)] == blocks and sorted(by_shard) == list(range(7))
    assert max(by_shard.values()) - min(by_shard.values()) <= 2
    large = [r.blocks for r in quotas if r.stratum == 0]
    assert 45 < min(large) and max(large) < 64 and len(set(large)) > 1


def test_cuts_take_rows_in_key_order_until_the_rest_is_full(spark):
    rng = np.random.default_rng(6)
    rests = {0: 700.5, 1: 0.5, 2: 10.0**6, 3: 4000.0}
    rows = [(s, int(k), int(w), rest) for s, rest in rests.items()
            for k, w in zip(rng.integers(-2**63, 2**63 - 1, 400), rng.integers(0, 90, 400))]
    frame = spark.createDataFrame(rows, "stratum int, key long, words long, rest double")
    cut = frame.join(_boundary_cuts(frame), "stratum").filter(WITHIN_CUTS)
    expected = set()
    for s, rest in rests.items():
        left = sorted(r[1:3] for r in rows if r[0] == s)
        for _ in range(4):
            used, most = set(), rest
            for key, words in left:
                if words <= most:
                    if words > rest:
                        break
                    rest -= words
                    used.add((key, words))
            left = [r for r in left if r not in used]
            expected |= {(s, *r) for r in used}
    assert {(r.stratum, r.key, r.words) for r in cut.collect()} == expected


def test_mix_meets_its_targets(spark):
    sources = ["a"] * 5 + ["b", "c", "d", None]
    docs = table(spark, [words(n, n * 7 % 60) if n % 11 else None for n in range(900)], sources)
    plan = plan_mixture(docs, [5.0, 2.0, 1.0], shards=4).select("row.doc_id", "row.source", "words", "source_size", "target", "draws").collect()
    assert sorted(r.doc_id for r in plan) == list(range(900))
    taken, target = Counter(), {}
    for r in plan:
        assert len(r.draws) <= 3 and len({d.epoch for d in r.draws}) == len(r.draws)
        taken[r.source] += r.words * len(r.draws)
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    mixed = mix_sources(docs, [5.0, 2.0, 1.0], shards=4)
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies == Counter({r.doc_id: len(r.draws) for r in plan if r.draws}) and mixed.columns == docs.columns
    assert plan_mixture(docs.limit(0), [1.0]).collect() == []


def arc_file(path: str, version: int, records: list[tuple[str, bytes]]) -> str:
    names = ["URL IP-address Archive-date Content-type Archive-length",
             "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"][version - 1]
    extra = " 200 - - 0 f" if version == 2 else ""
    about = f"{version} 0 test\n{names}\n\n".encode()
    with gzip.open(path, "wb") as out:
        for url, block in [("filedesc://f", about), *records]:
            out.write(f"{url} 192.0.2.7 20011231{'' if url.startswith('dns') else '235959'} text/html{extra} {len(block)}\n".encode() + block + b"\n")
    return path


def test_items_over_all_64_bits(spark, scratch_dir):
    items = [-2**63, -7, 0, 10**18, 2**63 - 2, 2**63 - 1]
    path = arc_file(f"{scratch_dir}/ids.arc.gz", 1, [(f"http://x/{n}", f"HTTP/1.0 200 OK\r\nX-Item: {n}\r\n\r\nsame".encode())
                                                     for n in [*items[::-1], 2**63]])
    archives = spark.createDataFrame([(path,)], "path string")
    records = resolve_revisits(read_archives(convert_archives(archives, f"{scratch_dir}/out", "X-Item"), "X-Item")).collect()
    got = {r["item"]: r.refers_to for r in records}
    assert got == {**{n: items[-1] for n in items[:-1]}, items[-1]: None, None: items[-1]}


def test_legacy_archives_become_warc(spark, scratch_dir):
    page = lambda item, body: f"HTTP/1.0 200 OK\r\nX-Item: {item}\r\n\r\n".encode() + body
    bodies = {1: b"<p>same</p>", 2: b"", 3: b"<p>same</p>", 4: "é\r\n\r\nWARC/1.1\r\n".encode(), 5: b"", 6: b"<p>same</p>"}
    paths = [arc_file(f"{scratch_dir}/a.arc.gz", 1, [("http://x/a b", page(1, bodies[1])), ("http://x/2", page(2, bodies[2])), ("http://x/6", page(6, bodies[6]))]),
             arc_file(f"{scratch_dir}/b.arc.gz", 2, [(f"http://x/{n}", page(n, bodies[n])) for n in (3, 4, 5)] + [("dns:x", b"192.0.2.7")])]
    archives = spark.createDataFrame([(p,) for p in paths], "path string")
    records = read_archives(convert_archives(archives, f"{scratch_dir}/out", "X-Item"), "X-Item")
    by_item = {r.item: r for r in records.collect()}
    assert by_item[1].target_uri == "http://x/a b" and by_item[1].date == "2001-12-31T23:59:59Z"
    assert (by_item[None].record_type, by_item[None].date) == ("resource", "2001-12-31T00:00:00Z")
    got = {r["item"]: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in resolve_revisits(records).collect() if r["item"]}
    last = {b: n for n, b in bodies.items()}
    assert got == {n: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if last[b] == n else "revisit",
                       None if last[b] == n else last[b]) for n, b in bodies.items()}
    assert read_archives(convert_archives(archives.limit(0), f"{scratch_dir}/none", "X-Item"), "X-Item").collect() == []
