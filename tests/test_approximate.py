"""The approximate reports against exact brute-force answers.

Distinct bettors must be within 5 % of the exact distinct count (with one
user of slack for tiny groups); each price quantile must be a value whose rank
lies within 1 % of the group's row count of the exact rank.
"""

import math

from pyspark.sql import functions as F

from oddsmith.plans import queries as q
from oddsmith.sources import Tables


def _key(row, cols):
    return tuple(row[c] for c in cols)


def test_distinct_bettors_close_to_exact(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        picks = Tables(spark, folder).picks
        exact = {_key(r, ["league", "bet_option"]): r["n"] for r in
                 picks.groupBy("league", "bet_option").agg(F.count_distinct("user_id").alias("n")).collect()}
        got = {_key(r, ["league", "bet_option"]): r["users"] for r in
               q.approx_distinct_bettors(spark, folder).collect()}
        assert got.keys() == exact.keys(), folder
        for k, n in exact.items():
            assert abs(got[k] - n) <= max(1, 0.05 * n), (folder, k, got[k], n)


def test_price_quantiles_within_one_percent_of_rank(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        history = Tables(spark, folder).market_results
        groups = {}
        for r in history.filter(F.col("odds_win") > 0).select(
                "sport_type", "bet_option", "odds_win").collect():
            groups.setdefault((r["sport_type"], r["bet_option"]), []).append(r["odds_win"])
        rows = q.approx_price_quantiles(spark, folder).collect()
        assert len(rows) == len(groups), folder
        for r in rows:
            values = groups[(r["sport_type"], r["bet_option"])]
            n = len(values)
            slack = 0.01 * n
            for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
                target = math.ceil(p * n)
                below = sum(v < got for v in values)
                at_most = sum(v <= got for v in values)
                # Some rank in [below + 1, at_most] is within the slack of the target.
                assert below + 1 - slack <= target <= at_most + slack, (folder, r, p)
