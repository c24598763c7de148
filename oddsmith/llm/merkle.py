"""A Merkle manifest of a table, with proofs rebuilt from a few stored levels.

Every row is a leaf. Leaves of one group (such as a source) form a tree in the
order of their key, and the trees' roots form one more tree, in the order of
the groups. Only every `STRIDE`th level is stored. A proof needs the levels
between too: they are made again from the stored nodes of one aligned subtree,
give their siblings, and are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.llm.common import stored

FANOUT = 16
#: Levels from one stored level to the next; a subtree has FANOUT**STRIDE nodes at most.
STRIDE = 2
SUBTREE = FANOUT**STRIDE


def row_digest(fields: list[str | Column]) -> Column:
    """The SHA-256 (lowercase hex) of a row's fields, each `-` if null, else
    its length in UTF-8 bytes, a colon and its value as text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees and of the tree above them, leaves first.

    A level holds `tree`, `total` (nodes of the tree at this level), `place`
    (from 0), `digest` and, for leaves, the `kept` columns.
    """

    groups: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The digest of the whole table; None if it has no rows."""
        row = self.top[-1].first()
        return row and row.digest


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` (`group`, `digest`, `kept` and the columns of `order`) as leaves.

    A tree is named by the place of its first leaf among all, so trees ascend
    as their groups do. A group of any size is sorted and numbered by as many
    tasks as its rows need.
    """
    keys = ["group", *order, "digest"]
    # The upper bits of the number tell the sorted partition, the lower 33 the row in it.
    ranked = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .select("group", "digest", "kept", F.monotonically_increasing_id().alias("at")), "manifest_order")
    part = F.shiftright("at", 33).alias("part")
    runs = stored(ranked.groupBy("group", part).agg(F.min("at").alias("first"), F.count("*").alias("rows")), "manifest_runs")
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("group").alias("of"), F.col("part").alias("run"), "first", F.min("first").over(group).alias("tree"),
                       F.sum("rows").over(group).alias("total"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    return (ranked.join(runs, (part == F.col("run")) & F.col("group").eqNullSafe(F.col("of")))
            .select("tree", "total", (F.col("before") + F.col("at") - F.col("first")).alias("place"), "digest", "kept"))


def _parents(digests: Column, total: Column) -> Column:
    """The level above `digests`, which start a run; a tree's only node stays as it is."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.when(total > 1, F.transform(runs, lambda i: F.sha2(F.array_join(
        F.slice(digests, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))).otherwise(digests)


def _above(total: Column, levels: int) -> Column:
    """How many nodes a tree has `levels` above one with `total`."""
    return F.ceil(total / FANOUT**levels)


def _subtrees(level: DataFrame) -> DataFrame:
    """One row per subtree, with its stored nodes in order and the levels between as `level_0`, `level_1`, ..."""
    rows = level.groupBy("tree", "total", F.expr(f"place div {SUBTREE}").alias("place")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "digest", *[c for c in level.columns if c == "kept"]))).alias("nodes"))
    rows = rows.withColumn("level_0", F.col("nodes.digest"))
    for n in range(1, STRIDE):
        rows = rows.withColumn(f"level_{n}", _parents(F.col(f"level_{n - 1}"), _above(F.col("total"), n - 1)))
    return rows


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The stored levels of all trees of `leaves`, up to the one where each is a single node."""
    levels = [stored(leaves, f"{name}_0")]
    while (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        top = _parents(F.col(f"level_{STRIDE - 1}"), _above(F.col("total"), STRIDE - 1))
        levels.append(stored(_subtrees(levels[-1]).select(
            "tree", _above(F.col("total"), STRIDE).alias("total"), "place", top[0].alias("digest")), f"{name}_{len(levels)}"))
    return levels


def build_manifest(docs: DataFrame, fields: list[str], group: str, key: str, keep: list[Column]) -> Manifest:
    """The manifest of `docs`: a leaf per row from `fields`, trees by `group`, leaves by `key`.

    Nulls are a group of their own and come first, as do null keys; rows with
    equal keys follow their digests, and repeated rows are leaves of their own.
    `keep` holds named columns of a row that its proof shall carry. An empty
    table has no root.
    """
    # Digests are stored before the sort, which reads its input twice.
    rows = stored(docs.select(F.col(group).alias("group"), F.col(key).alias("key"), row_digest(fields).alias("digest"),
                              F.struct(*keep).alias("kept")), "manifest_digests")
    groups = _levels(_placed(rows, ["key"]), "manifest_groups")
    subroots = groups[-1].select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("kept"))
    return Manifest(groups, _levels(_placed(subroots, ["key"]), "manifest_top"))


def _siblings(digests: Column, at: Column) -> Column:
    """The other nodes in the run of the node at `at`, joined before and after it."""
    start = at - at % FANOUT
    return F.struct(F.array_join(F.slice(digests, start + 1, at - start), "").alias("before"),
                    F.array_join(F.slice(digests, at + 2, F.lit(FANOUT - 1) - at % FANOUT), "").alias("after"))


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the leaves of `levels`; `above` holds the `steps` over each tree's root, and `known` columns."""
    path = levels[-1].join(above, "tree")
    if len(levels) == 1:
        return path
    path = path.select("tree", "place", "steps", "known")
    for level in reversed(levels[:-1]):
        at = F.col("at").cast("int")
        own = [F.when(_above(F.col("total"), n) > 1, _siblings(F.col(f"level_{n}"), F.floor(at / FANOUT**n).cast("int")))
               for n in range(STRIDE)]
        path = (_subtrees(level).join(path, ["tree", "place"])
                .select("*", F.posexplode("nodes").alias("at", "node"))
                .select("tree", "node.*", F.concat(F.array_compact(F.array(*own)), "steps").alias("steps"), "known")
                .withColumnRenamed("at", "place"))
    return path


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """The `kept` columns, `leaf`, `subroot`, `root` and `steps` of every leaf.

    A step holds the digests `before` and `after` the node in its run, from the
    leaf up to the root. Each task makes the proofs of whole subtrees; the part
    of the path above a subtree is made once for all its leaves.
    """
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    root = manifest.top[-1].select("tree", F.col("digest").alias("root"))
    tops = _descend(manifest.top, root.select("tree", no_steps.alias("steps"), F.struct("root").alias("known")))
    above = stored(tops.select("kept.tree", "steps", F.struct(F.col("digest").alias("subroot"), "known.root").alias("known")),
                   "manifest_subroots")
    return _descend(manifest.groups, above).select(
        "kept.*", F.col("digest").alias("leaf"), "known.subroot", "known.root", "steps")


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that a row with `digest` gives with the siblings in `steps`."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(steps: Column) -> Column:
    """All siblings of a proof, joined from the leaf's level up to the root, each level from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
