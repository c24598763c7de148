"""Properties checked on generated inputs (hypothesis). Each example is a
batch of rows evaluated in one Spark job; all values are made up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import ratio
from oddsmith.operators import picks
from tests.builders import pick, result

SLOW = settings(max_examples=10, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _half_up(h: int, n: int, places: int) -> int:
    """round(h / n, places) * 10**places, half away from zero, for h, n >= 0."""
    scale = 10 ** places
    return (2 * scale * h + n) // (2 * n)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=200),
       st.sampled_from([1, 2, 3]))
def test_ratio_rounds_exactly_half_up(spark, pairs, places):
    df = spark.createDataFrame(pairs, "h long, n long")
    got = [(r.h, r.n, r.q) for r in df.select("h", "n", ratio("h", "n", places).alias("q")).collect()]
    for h, n, q in got:
        assert q * 10 ** places == _half_up(h, n, places), (h, n, q)


@SLOW
@given(st.lists(st.text("0123456789abcdef", min_size=32, max_size=32), min_size=2, max_size=100,
                unique=True))
def test_digest_prefix_never_reorders_digests(spark, digests):
    df = spark.createDataFrame([(x,) for x in digests], "d string")
    rows = df.select("d", picks.digest_prefix(F.col("d")).alias("p")).collect()
    for a in rows:
        for b in rows:
            if a.d < b.d:
                assert a.p <= b.p
            if a.d[:15] != b.d[:15]:
                assert (a.p < b.p) == (a.d < b.d)


RESULTS = ["승", "패", "무", "취소", "경기전", "경기 전", "", "승 ", None]
STATES = ["경기 전", "경기 전", "적중", "비적중", "취소"]


def _expected(p, matching):
    """Plain model of one pick's settlement."""
    eligible = p["pick_result"] == config.PICK_PENDING and p["pick_id"] >= config.MIN_SETTLE_PICK_ID
    settling = sorted(r for r in matching if r is not None and r != config.RESULT_NOT_PLAYED)
    if not eligible or not settling:
        return p["pick_result"], p["game_result"]
    res = settling[0]
    if res.rstrip() == config.RESULT_CANCELLED:
        return config.PICK_CANCELLED, res
    return (config.PICK_HIT if p["selection"] is not None and res.rstrip() == p["selection"]
            else config.PICK_MISS), res
