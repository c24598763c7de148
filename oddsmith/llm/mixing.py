"""Mix sources to target weights, spread over output shards as one global shuffle would.

Every source is cut into blocks of rows. A splitting tree divides the exact
number of blocks that each source gives among the output shards: at each node,
the left half's counts are drawn as if blocks were taken at random without
replacement. Each shard then takes the next blocks of every source's
permutation, so blocks are disjoint, and shuffles its rows locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.llm.common import stored, text_or_empty

#: Blocks after the last whole one whose rows may fill the rest of a source's target.
RESERVE_BLOCKS = 8
WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """`source`, `source_size` and `target` from `source` and `source_size`.

    Sources in code-point order, null last, take `weights` in turn and share
    the total size by weight. A target stops at `most` times its source's size
    and the others share the excess by weight until none is above. That ends
    with one common share per weight: sources are capped in the order of their
    size per weight. The share of those that remain grows as long as sources
    must be capped and shrinks after that, so the greatest share is the common one.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    rows = rows.withColumn("share", (F.sum("source_size").over(whole) - capped) / open_weight)
    common = F.max("share").over(whole)
    return rows.select("source", "source_size", F.least("cap", common * F.col("weight")).alias("target"))


def split_quotas(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """`shard`, `stratum` and `blocks`: how many of each stratum's blocks each shard gets.

    `counts` has one row per `stratum` with its number of `blocks`; pairs
    without a block are left out. Shards get block totals that differ by one
    at most at each split. The quotas of a node's left half are those of blocks
    drawn from the node without replacement, which is the multivariate
    hypergeometric distribution; the right half keeps the rest.
    """
    nodes = counts.select(F.lit(0).alias("node"), F.lit(shards).alias("shards"), "stratum", "blocks")
    half, node = F.expr("shards div 2"), Window.partitionBy("node")
    place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), "node", "shards", "stratum", "block"), "stratum", "block"))
    for _ in range((shards - 1).bit_length()):
        blocks = nodes.filter("blocks > 0").withColumn("block", F.explode(F.expr("sequence(1L, blocks)")))
        drawn = blocks.withColumn("left", place <= F.round(F.count("*").over(node) * half / F.col("shards")))
        nodes = drawn.groupBy(F.when(F.col("left"), F.col("node")).otherwise(F.col("node") + half).alias("node"),
                              F.when(F.col("left"), half).otherwise(F.col("shards") - half).cast("int").alias("shards"),
                              "stratum").agg(F.count("*").alias("blocks"))
    return nodes.select(F.col("node").alias("shard"), "stratum", "blocks")


#: Whether one of a source's `cuts` takes a row.
WITHIN_CUTS = "exists(cuts, c -> coalesce(words <= c.most AND key <= c.last, false))"


def _boundary_cuts(rows: DataFrame, passes: int = 4) -> DataFrame:
    """Which rows of partly taken blocks fill a source's `rest`: `stratum` and `cuts`.

    `rows` has `stratum`, `key`, `words` and `rest`. In key order, each pass
    takes rows that fit until the next would exceed what's left. A pass is told
    by the most words a row may have and the last key taken, so a row belongs
    to the part if any pass admits it.

    A pass adds up ranges of keys first. Only the range in which the rest is
    used up is gone through row by row, so a source of any size is spread.
    """
    rows = stored(rows.withColumn("span", F.shiftright("key", 56)), "mix_parts")
    now = rows.groupBy("stratum").agg(F.any_value("rest").cast("double").alias("rest")).withColumn(
        "cuts", F.array().cast("array<struct<most:double,last:bigint>>"))
    spans, keys = (Window.partitionBy("stratum").orderBy(c).rowsBetween(Window.unboundedPreceding, 0) for c in ("span", "key"))
    for _ in range(passes):
        fitting = rows.drop("rest").join(now, "stratum").filter(f"words <= rest AND NOT {WITHIN_CUTS}")
        totals = (fitting.groupBy("stratum", "span", "rest").agg(F.sum("words").alias("words"), F.max("key").alias("last"))
                  .withColumn("upto", F.sum("words").over(spans)))
        edge = totals.filter("upto > rest AND upto - words <= rest").select("stratum", "span", F.expr("rest - upto + words").alias("room"))
        within = (fitting.select("stratum", "span", "words", F.col("key").alias("last"), "key").join(edge, ["stratum", "span"])
                  .withColumn("upto", F.sum("words").over(keys)).filter("upto <= room"))
        taken = (totals.filter("upto <= rest").select("stratum", "words", "last").unionByName(within.select("stratum", "words", "last"))
                 .groupBy("stratum").agg(F.sum("words").alias("taken"), F.max("last").alias("last")))
        now = stored(now.join(taken, "stratum", "left").select(
            "stratum", (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("rest"),
            F.concat("cuts", F.array(F.struct(F.col("rest").alias("most"), "last"))).alias("cuts")), "mix_cuts")
    return now.select("stratum", "cuts")


def plan_mixture(docs: DataFrame, weights: list[float], shards: int = 16, most: float = 3.0,
                 blocks_per_shard: int = 32, seed: int = 17) -> DataFrame:
    """All rows of `docs` as `row`, with what the mix takes of each.

    `words`, `source_size` and `target` (its source's) go with `draws`, one
    entry (`epoch`, `shard`) per copy that the mix takes: none, or up to
    `most`. A source whose target exceeds its size is repeated whole as often
    as it fits; the rest comes from whole blocks and parts of a few more. Ties
    and repeated rows are decided by a hash of id and text, so reruns agree.
    Rows without words are never needed and come with the block they lie in;
    an empty table gives an empty result.
    """
    keyed = docs.select(F.struct("*").alias("row"), "source", word_count().alias("words"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    measured = stored(keyed.select("source", "words", "key"), "mix_sizes")
    sizes = measured.groupBy("source").agg(F.sum("words").alias("source_size"))
    whole = Window.partitionBy()
    # One row per source, and at most shards * blocks_per_shard blocks more than sources.
    block_words = F.sum("source_size").over(whole) / F.lit(float(shards * blocks_per_shard))
    sources = stored(source_targets(sizes, weights, most).select(
        "*", (F.row_number().over(Window.orderBy("source")) - 1).alias("stratum"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).alias("n_blocks"),
        F.coalesce(F.floor(F.expr("try_divide(target, source_size)")), F.lit(0)).cast("int").alias("epochs"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_sources")

    def placed(rows: DataFrame) -> DataFrame:
        own = sources.withColumnRenamed("source", "of_source")
        return rows.join(own, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
            "block", F.pmod("key", "n_blocks"))

    permuted = Window.partitionBy("stratum").orderBy(F.xxhash64(F.lit(seed), "stratum", "block"), "block")
    within = Window.partitionBy("stratum")
    blocks = (placed(measured).groupBy("stratum", "block")
              .agg(F.sum("words").alias("words"), F.any_value("epochs").alias("epochs"), F.any_value("rest").alias("rest"))
              .withColumn("number", F.row_number().over(permuted))
              .withColumn("whole", F.sum("words").over(permuted) <= F.col("rest"))
              .withColumn("left", F.col("rest") - F.coalesce(F.sum(F.when(F.col("whole"), F.col("words"))).over(within), F.lit(0)))
              .withColumn("behind", F.col("number") - F.sum(F.col("whole").cast("int")).over(within))
              .withColumn("part", ~F.col("whole") & (F.col("left") > 0) & (F.col("behind") <= RESERVE_BLOCKS)))
    blocks = stored(blocks, "mix_blocks")
    partly = blocks.filter("part").select(F.col("stratum").alias("in_stratum"), F.col("block").alias("in_block"), "left")
    cuts = _boundary_cuts(placed(measured).join(
        partly, (F.col("stratum") == F.col("in_stratum")) & (F.col("block") == F.col("in_block")))
        .select("stratum", "key", "words", F.col("left").alias("rest")))
    drawn = (blocks.join(cuts, "stratum", "left").select(
        "stratum", "block", F.when(F.col("part"), F.col("cuts")).alias("cuts"),
        F.explode(F.expr("filter(sequence(0, epochs), e -> e < epochs OR whole OR part)")).alias("epoch"), "epochs")
        .withColumn("cuts", F.when(F.col("epoch") == F.col("epochs"), F.col("cuts")))
        .withColumn("position", F.row_number().over(Window.partitionBy("stratum").orderBy(
            "epoch", F.xxhash64(F.lit(seed + 1), "stratum", "block", "epoch"), "block"))))
    drawn = stored(drawn.drop("epochs"), "mix_draws")
    counts = drawn.groupBy("stratum").agg(F.count("*").alias("blocks"))
    upto = F.sum("blocks").over(Window.partitionBy("stratum").orderBy("shard"))
    slots = (split_quotas(counts, shards, seed).withColumn("upto", upto)
             .select("stratum", "shard", F.explode(F.expr("sequence(upto - blocks + 1, upto)")).alias("position")))
    plan = stored(drawn.join(slots, ["stratum", "position"]).groupBy("stratum", "block").agg(
        F.sort_array(F.collect_list(F.struct("epoch", "shard", "cuts"))).alias("planned")), "mix_plan")
    plan = plan.select(F.col("stratum").alias("in_stratum"), F.col("block").alias("in_block"), "planned")
    admitted = F.expr(f"""transform(
        filter(coalesce(planned, array()), d -> d.cuts IS NULL OR {WITHIN_CUTS.replace("cuts", "d.cuts")}),
        d -> named_struct('epoch', d.epoch, 'shard', d.shard))""")
    return placed(keyed).join(
        plan, (F.col("stratum") == F.col("in_stratum")) & (F.col("block") == F.col("in_block")), "left").select(
        "row", "words", "source_size", "target", "key", admitted.alias("draws"))


def mix_sources(docs: DataFrame, weights: list[float], shards: int = 16, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: the columns of `docs`, a row per copy taken, in output shards shuffled locally.

    See `plan_mixture` for the settings and for what is taken.
    """
    copies = plan_mixture(docs, weights, shards, seed=seed, **settings).select(
        "row", "key", F.explode("draws").alias("draw"))
    return (copies.repartition(shards, "draw.shard")
            .sortWithinPartitions("draw.shard", F.xxhash64(F.lit(seed), "key", "draw.epoch"))
            .select("row.*"))
