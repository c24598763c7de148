"""Properties: updates keep row counts, reruns change nothing, issuing respects
quotas and never repeats a held pick, ids are dense, results do not depend on
partitioning, and plans stay free of Python UDFs and cartesian products."""

import pytest
from pyspark.sql import functions as F

from oddsmith.operators import odds, picks
from oddsmith.plans import queries as q
from oddsmith.sources import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_buckets_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    base = odds.odds_buckets(t.market_results)
    shuffled = odds.odds_buckets(t.market_results.repartition(13, "home_team"))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def _scan_schemas(df) -> list[str]:
    """Column names read by every file scan of the plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    names = []
    for i in range(leaves.size()):
        node = leaves.apply(i)
        if node.nodeName().startswith("Scan"):
            names.append(node.requiredSchema().simpleString())
    return names


def test_history_scan_reads_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    schemas = _scan_schemas(odds.odds_buckets(t.market_results))
    assert len(schemas) == 1, schemas
    assert "game_result" in schemas[0] and "home_team" not in schemas[0]
    assert "game_date" not in schemas[0]


def test_market_analysis_reads_history_once(spark, sf001):
    t = Tables(spark, sf001)
    for job in (odds.market_analysis, odds.expected_value):
        plan = _plan(job(t.markets, t.market_results))
        assert plan.count("market_results.parquet") == 1, plan


def _open_and_plain(t):
    signals = picks.pick_signals(odds.market_analysis(t.markets, t.market_results))
    quota = picks.remaining_quota(t.payments, t.products, t.picks, "v2")
    plain = picks.exclude_issued(picks.pick_candidates(quota, t.products, signals), t.picks)
    return picks.open_candidates(quota, t.products, signals, t.picks), plain


def test_in_task_exclusion_equals_anti_join(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        fast, plain = _open_and_plain(Tables(spark, folder))
        cols = picks.CANDIDATE_COLUMNS + ["next_seq"]
        assert fast.select(cols).exceptAll(plain.select(cols)).count() == 0, folder
        assert plain.select(cols).exceptAll(fast.select(cols)).count() == 0, folder


def test_pairs_are_reduced_before_any_shuffle(spark, sf001):
    fast, _ = _open_and_plain(Tables(spark, sf001))
    plan = _plan(picks.one_per_user(fast, "s"))
    lines = plan.splitlines()
    above_pairs = [i for i, line in enumerate(lines) if "array_contains(_held" in line]
    assert above_pairs, plan
    exchanges = [i for i, line in enumerate(lines[:above_pairs[0]]) if "Exchange" in line]
    assert exchanges, plan
    assert "partial_min" in lines[exchanges[-1] + 1] or "partial_min" in lines[exchanges[-1] + 2], plan


def test_pair_tasks_grow_with_the_pair_bound():
    assert picks.pair_partitions(0, 10, minimum=8) == 8
    assert picks.pair_partitions(1_000, 1_000, minimum=8, pairs_per_task=1_000) == 1_000
    assert picks.pair_partitions(1_001, 1_000, minimum=8, pairs_per_task=1_000) == 1_001
    # A thousandfold larger input spreads over a thousandfold more tasks.
    small = picks.pair_partitions(20_000, 5_000, minimum=1)
    large = picks.pair_partitions(20_000_000, 5_000, minimum=1)
    assert large == 1_000 * small


def test_pair_task_bound_counts_paid_purchases_and_open_pickable_markets(spark, sf0001):
    t = Tables(spark, sf0001)
    n = picks.pair_partitions_for(t.payments, t.markets)
    purchases = picks.paid_payments(t.payments).count()
    assert n == max(8, -(-purchases * q.open_markets(spark, sf0001)
                         .filter(F.col("bet_option").isin("핸디캡", "일반")).count()
                         // picks.PAIRS_PER_TASK))


def test_two_pass_draw_equals_grouped_minimum(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        t = Tables(spark, folder)
        signals = picks.pick_signals(odds.market_analysis(t.markets, t.market_results))
        quota = picks.remaining_quota(t.payments, t.products, t.picks, "v2")
        grouped = picks.one_per_user(picks.open_candidates(quota, t.products, signals, t.picks), "s")
        two_pass = picks.draw_per_user(quota, t.products, signals, t.picks, "s").select(grouped.columns)
        assert grouped.count() > 0, folder
        assert grouped.exceptAll(two_pass).count() == 0 and two_pass.exceptAll(grouped).count() == 0, folder


def test_digest_prefix_orders_like_the_digest(spark):
    digests = ["0" * 32, "0" * 14 + "1" + "f" * 17, "7fffffffffffffff" + "0" * 16, "f" * 32]
    df = spark.createDataFrame([(x,) for x in digests], "d string")
    got = [r.p for r in df.select(picks.digest_prefix(F.col("d")).alias("p")).collect()]
    assert got == sorted(got) and len(set(got)) == len(got) and got[-1] == 2 ** 60 - 1


def test_hot_user_holding_a_third_of_purchases(spark, sf001):
    t = Tables(spark, sf001)
    hot = F.when(F.abs(F.xxhash64("pay_id")) % 3 == 0, F.lit("hot-user")).otherwise(F.col("user_id"))
    payments = t.payments.withColumn("user_id", hot)
    owned = t.picks.join(payments.select("pay_id", F.col("user_id").alias("_u")), "pay_id", "left")
    held = owned.withColumn("user_id", F.coalesce("_u", "user_id")).drop("_u")
    signals = picks.pick_signals(odds.market_analysis(t.markets, t.market_results))
    quota = picks.remaining_quota(payments, t.products, held, "v2")
    assert quota.filter(F.col("user_id") == "hot-user").count() * 4 > quota.count()
    plain = picks.exclude_issued(picks.pick_candidates(quota, t.products, signals), held)
    fast = picks.open_candidates(quota, t.products, signals, held)
    cols = picks.CANDIDATE_COLUMNS
    assert fast.select(cols).exceptAll(plain.select(cols)).count() == 0
    assert plain.select(cols).exceptAll(fast.select(cols)).count() == 0
    grouped = picks.one_per_user(plain, "s")
    two_pass = picks.draw_per_user(quota, t.products, signals, held, "s").select(grouped.columns)
    assert grouped.exceptAll(two_pass).count() == 0 and two_pass.exceptAll(grouped).count() == 0
    assert two_pass.filter(F.col("user_id") == "hot-user").count() == 1


def test_cluster_conf_scales_shuffle_partitions_with_cores():
    from oddsmith.session import cluster_conf
    assert cluster_conf(10) == {"spark.sql.shuffle.partitions": "200"}
    assert cluster_conf(4000) == {"spark.sql.shuffle.partitions": "12000"}


def test_two_pass_draw_never_sorts_the_pairs(spark, sf001):
    t = Tables(spark, sf001)
    signals = picks.pick_signals(odds.market_analysis(t.markets, t.market_results))
    quota = picks.remaining_quota(t.payments, t.products, t.picks, "v2")
    plan = _plan(picks.draw_per_user(quota, t.products, signals, t.picks, "s"))
    lines = plan.splitlines()
    prefix_mins = [line for line in lines if "HashAggregate" in line and "partial_min(" in line
                   and "conv(" in line]
    assert prefix_mins, plan
    for i, line in enumerate(lines):
        if "SortAggregate" in line and "partial_min" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "_best_prefix" in below, plan


@pytest.mark.parametrize("hot", ["prod_id", "user_id"])
def test_pairs_spread_without_broadcasts(spark, sf001, hot):
    """A third of the purchases on one product or user still divides over the tasks."""
    t = Tables(spark, sf001)
    quota = picks.remaining_quota(t.payments, t.products, t.picks, "v2")
    first = quota.select(hot).filter(f"{hot} IS NOT NULL").orderBy(hot).first()[0]
    quota = quota.withColumn(hot, F.when(F.col("pay_id") % 3 == 0, F.lit(first)).otherwise(F.col(hot)))
    signals = picks.pick_signals(odds.market_analysis(t.markets, t.market_results))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    expected = picks.pick_candidates(quota, t.products, signals).count()
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        pairs = picks.pick_candidates(quota, t.products, signals, spread=16)
        counts = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(counts) == expected
    assert len(counts) >= 8 and max(counts) < expected / 4
