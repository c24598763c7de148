"""Baseball team strength: six factors per team and a forecast multiplier.

Every factor is computed for all teams at once, grouped by team, instead of
one team per statement. Group sizes are bounded by a team's games, and each
aggregate is partially combined before its shuffle.

Factors and scores:
  recent_form   wins among the 10 latest home fixtures, times 10
  batting       opponents' hits / at-bats over recent games, times 330
  era           earned runs per 9 innings over recent games: 100 - (era - 3.85) * 15
  head_to_head  share of season meetings won against today's opponent, times 100
  runs_scored   season runs scored per game, capped at 10, times 10
  runs_allowed  season runs conceded per game, capped at 10, times -10
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import (cap, date_literal, decimal_ratio, first_token,
                                        parse_day, ratio, yyyymmdd, yyyymmdd_to_date)

FACTORS = ("recent_form", "batting", "era", "head_to_head", "runs_scored", "runs_allowed")
FACTOR_TYPE = "decimal(12,3)"


def _day(as_of: _dt.date | _dt.datetime) -> _dt.date:
    return as_of.date() if isinstance(as_of, _dt.datetime) else as_of


def recent_home_form(games: DataFrame, teams: DataFrame, n: int = config.FORM_WINDOW) -> DataFrame:
    """Home wins among each team's `n` latest home fixtures, and that times 10.

    Unplayed fixtures count as non-wins; undated rows sort last; ties on the
    date are broken by away team, then winner. The per-team top-n is a
    row_number filter, which the planner turns into a per-partition group
    limit before the shuffle, so a team with many games ships only n rows
    from each partition.
    """
    w = Window.partitionBy("home_team_code").orderBy(
        parse_day("game_date").desc_nulls_last(), F.col("away_team_code").asc(), F.col("winner").asc())
    recent = (games.select("home_team_code", "away_team_code", "winner", "game_date")
              .withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") <= n))
    wins = recent.groupBy(F.col("home_team_code").alias("team_code")).agg(
        F.count_if(F.col("winner") == "HOME").alias("wins"))
    return (wins.join(teams.select("team_code"), "team_code", "left_semi")
            .withColumn("score", F.col("wins") * 10))


def latest_snapshots(snapshots: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF.date(),
                     days: int = config.SNAPSHOT_DAYS) -> DataFrame:
    """Highest snapshot id per (date, away, home) over the last `days` + 1 days."""
    day = _day(as_of)
    lo = yyyymmdd(day - _dt.timedelta(days=days))
    hi = yyyymmdd(day)
    return (snapshots.filter(F.col("gdate").between(lo, hi))
            .groupBy("gdate", "a_code", "h_code").agg(F.max("id").alias("id")))


def pitching_lines(latest: DataFrame, links: DataFrame, pitching: DataFrame) -> DataFrame:
    """One row per pitching line of each recent game: the home line (thrown by
    the home team against the away team) and the away line."""
    games = latest.join(links, latest.id == links.game_info_id).select(
        F.col("id").alias("snapshot_id"), "a_code", "h_code", "home_line_id", "away_line_id")
    sides = games.select("snapshot_id", F.inline(F.array(
        F.struct(F.lit("HOME").alias("side"), F.col("h_code").alias("team_code"),
                 F.col("a_code").alias("opponent_code"), F.col("home_line_id").alias("line_id")),
        F.struct(F.lit("AWAY").alias("side"), F.col("a_code").alias("team_code"),
                 F.col("h_code").alias("opponent_code"), F.col("away_line_id").alias("line_id")),
    )))
    return (sides.join(pitching, sides.line_id == pitching.id)
            .select("snapshot_id", "side", "team_code", "opponent_code", "line_id",
                    "hit", "ab", "er", "inn"))


def _batting_avg(hits: Column, at_bats: Column) -> Column:
    return ratio(hits, at_bats, 3).cast("decimal(4,3)")


def _batting_score(avg: Column) -> Column:
    return (avg * F.lit(330)).cast("decimal(10,3)")


def _era(earned: Column, innings: Column) -> Column:
    return decimal_ratio(earned.cast("decimal(20,0)") * F.lit(9), innings, 2).cast("decimal(6,2)")


def _era_score(era: Column) -> Column:
    return (F.lit(100) - (era - F.lit(Decimal("3.85"))) * F.lit(15)).cast("decimal(10,2)")


def batting_factor(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Batting average against each team's opponents' pitching, times 330."""
    agg = lines.groupBy(F.col("opponent_code").alias("team_code")).agg(
        F.sum("hit").alias("_h"), F.sum("ab").alias("_ab"))
    return (teams.select("team_code").join(agg, "team_code", "left")
            .select("team_code", _batting_avg(F.col("_h"), F.col("_ab")).alias("avg"))
            .withColumn("score", _batting_score(F.col("avg"))))


def era_factor(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Earned run average over each team's own lines, scored around 3.85."""
    agg = lines.groupBy("team_code").agg(F.sum("er").alias("_er"), F.sum("inn").alias("_inn"))
    return (teams.select("team_code").join(agg, "team_code", "left")
            .select("team_code", _era(F.col("_er"), F.col("_inn")).alias("era"))
            .withColumn("score", _era_score(F.col("era"))))


def pitching_factors(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """The batting and ERA factors as long rows (team_code, factor, raw_value,
    score), from one aggregation of the pitching lines.

    Each line counts for its opponent's batting and for its own team's ERA;
    emitting both roles from one pass lets the two factors share the join
    chain behind the lines and a single shuffle.
    """
    roles = lines.select(F.inline(F.array(
        F.struct(F.col("opponent_code").alias("team_code"), F.lit(True).alias("_batting"),
                 F.col("hit"), F.col("ab"), F.lit(None).cast("int").alias("er"),
                 F.lit(None).cast(lines.schema["inn"].dataType).alias("inn")),
        F.struct(F.col("team_code"), F.lit(False).alias("_batting"),
                 F.lit(None).cast("int").alias("hit"), F.lit(None).cast("int").alias("ab"),
                 F.col("er"), F.col("inn")),
    )))
    agg = roles.groupBy("team_code").agg(
        F.sum(F.when(F.col("_batting"), F.col("hit"))).alias("_h"),
        F.sum(F.when(F.col("_batting"), F.col("ab"))).alias("_ab"),
        F.sum(F.when(~F.col("_batting"), F.col("er"))).alias("_er"),
        F.sum(F.when(~F.col("_batting"), F.col("inn"))).alias("_inn"))
    avg = _batting_avg(F.col("_h"), F.col("_ab"))
    era = _era(F.col("_er"), F.col("_inn"))
    return (teams.select("team_code").join(agg, "team_code", "left")
            .select("team_code", F.inline(F.array(
                F.struct(F.lit("batting").alias("factor"), avg.cast(FACTOR_TYPE).alias("raw_value"),
                         _batting_score(avg).cast(FACTOR_TYPE).alias("score")),
                F.struct(F.lit("era").alias("factor"), era.cast(FACTOR_TYPE).alias("raw_value"),
                         _era_score(era).cast(FACTOR_TYPE).alias("score"))))))


def todays_fixtures(games: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF.date()) -> DataFrame:
    """Home and away codes of games dated `as_of` (doubleheaders kept)."""
    return (games.filter(parse_day("game_date") == date_literal(_day(as_of)))
            .select("home_team_code", "away_team_code"))


def season_games(games: DataFrame, start: _dt.date = config.SEASON_START,
                 end: _dt.date = config.SEASON_END) -> DataFrame:
    return games.filter(parse_day("game_date").between(date_literal(start), date_literal(end)))


def _team_perspective(games: DataFrame) -> DataFrame:
    """Two rows per game: (game_date, team, opponent, at_home, won)."""
    return games.select("game_date", F.inline(F.array(
        F.struct(F.col("home_team_code").alias("team_code"), F.col("away_team_code").alias("opponent_code"),
                 F.lit(True).alias("at_home"), (F.col("winner") == "HOME").alias("won")),
        F.struct(F.col("away_team_code").alias("team_code"), F.col("home_team_code").alias("opponent_code"),
                 F.lit(False).alias("at_home"), (F.col("winner") == "AWAY").alias("won")),
    )))


def head_to_head(games: DataFrame, teams: DataFrame,
                 as_of: _dt.date = config.DEFAULT_AS_OF.date(),
                 start: _dt.date = config.SEASON_START,
                 end: _dt.date = config.SEASON_END) -> DataFrame:
    """For each of today's fixtures between known teams: season meetings of the
    two teams at either venue, the home team's wins, and round(wins/meetings, 3) * 100."""
    codes = teams.select("team_code")
    fixtures = (todays_fixtures(games, as_of)
                .join(codes.withColumnRenamed("team_code", "home_team_code"), "home_team_code", "left_semi")
                .join(codes.withColumnRenamed("team_code", "away_team_code"), "away_team_code", "left_semi")
                .select(F.col("home_team_code").alias("team_code"),
                        F.col("away_team_code").alias("opponent_code")))
    pairs = (_team_perspective(season_games(games, start, end))
             .groupBy("team_code", "opponent_code")
             .agg(F.count(F.lit(1)).alias("meetings"), F.count_if("won").alias("wins")))
    share = (ratio("wins", "meetings", 3) * F.lit(100)).cast("decimal(8,1)")
    return (fixtures.join(pairs, ["team_code", "opponent_code"], "left")
            .select("team_code", "opponent_code",
                    F.coalesce("meetings", F.lit(0).cast("bigint")).alias("meetings"),
                    F.coalesce("wins", F.lit(0).cast("bigint")).alias("wins"),
                    share.alias("score")))


def home_away_record(games: DataFrame, teams: DataFrame,
                     start: _dt.date = config.SEASON_START,
                     end: _dt.date = config.SEASON_END) -> DataFrame:
    """Season games and wins of each team at home and away (unplayed count as games)."""
    per = _team_perspective(season_games(games, start, end)).groupBy("team_code").agg(
        F.count_if("at_home").alias("home_games"),
        F.count_if(F.col("at_home") & F.col("won")).alias("home_wins"),
        F.count_if(~F.col("at_home")).alias("away_games"),
        F.count_if(~F.col("at_home") & F.col("won")).alias("away_wins"))
    zero = F.lit(0).cast("bigint")
    return (teams.select("team_code").join(per, "team_code", "left")
            .select("team_code", *[F.coalesce(c, zero).alias(c)
                                   for c in ("home_games", "home_wins", "away_games", "away_wins")]))


def _season_score_rows(scores: DataFrame, season_start: _dt.date) -> DataFrame:
    """Two rows per season score row: (gdate, short_name, at_home, runs_for, runs_against)."""
    allstar = list(config.ALL_STAR_SIDES)
    keep = (F.col("gdate") >= yyyymmdd(season_start)) \
        & ~F.coalesce(F.col("h_name").isin(allstar), F.lit(False)) \
        & ~F.coalesce(F.col("a_name").isin(allstar), F.lit(False))
    return scores.filter(keep).select("gdate", F.inline(F.array(
        F.struct(F.col("h_name").alias("short_name"), F.lit(True).alias("at_home"),
                 F.col("h_score").alias("runs_for"), F.col("a_score").alias("runs_against")),
        F.struct(F.col("a_name").alias("short_name"), F.lit(False).alias("at_home"),
                 F.col("a_score").alias("runs_for"), F.col("h_score").alias("runs_against")),
    )))


def _run_averages(scores: DataFrame, runs: str, season_start: _dt.date) -> DataFrame:
    """Per short name: overall, home and away averages of `runs`, rounded to 0.1.

    The divisor counts rows with NULL runs too (sum over rows / rows)."""
    rows = _season_score_rows(scores, season_start).filter(F.col("short_name").isNotNull())
    r = F.col(runs)
    agg = rows.groupBy("short_name").agg(
        F.sum(r).alias("_s"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("at_home"), r)).alias("_hs"), F.count_if("at_home").alias("_hn"),
        F.sum(F.when(~F.col("at_home"), r)).alias("_as"), F.count_if(~F.col("at_home")).alias("_an"))
    t = "decimal(6,1)"
    return agg.select("short_name",
                      ratio("_s", "_n", 1).cast(t).alias("avg"),
                      ratio("_hs", "_hn", 1).cast(t).alias("home_avg"),
                      ratio("_as", "_an", 1).cast(t).alias("away_avg"))


def _runs_factor(scores: DataFrame, teams: DataFrame, runs: str, sign: int,
                 season_start: _dt.date) -> DataFrame:
    avgs = _run_averages(scores, runs, season_start).select("short_name", "avg")
    named = teams.select("team_code", first_token("team_name").alias("short_name"))
    score = (cap(F.col("avg"), F.lit(10).cast("decimal(6,1)")) * F.lit(sign)).cast("decimal(8,1)")
    return (named.join(avgs, "short_name", "left")
            .select("team_code", "avg", score.alias("score")))


def runs_factors(scores: DataFrame, teams: DataFrame,
                 season_start: _dt.date = config.SEASON_START) -> DataFrame:
    """Runs scored and runs allowed factors as long rows (team_code, factor,
    raw_value, score), from one aggregation of the season's scores."""
    rows = _season_score_rows(scores, season_start).filter(F.col("short_name").isNotNull())
    agg = rows.groupBy("short_name").agg(
        F.sum("runs_for").alias("_for"), F.sum("runs_against").alias("_against"),
        F.count(F.lit(1)).alias("_n"))
    t = "decimal(6,1)"
    ten = F.lit(10).cast(t)
    named = teams.select("team_code", first_token("team_name").alias("short_name"))
    scored = ratio("_for", "_n", 1).cast(t)
    allowed = ratio("_against", "_n", 1).cast(t)
    return (named.join(agg, "short_name", "left")
            .select("team_code", F.inline(F.array(
                F.struct(F.lit("runs_scored").alias("factor"), scored.cast(FACTOR_TYPE).alias("raw_value"),
                         (cap(scored, ten) * F.lit(10)).cast("decimal(8,1)").cast(FACTOR_TYPE).alias("score")),
                F.struct(F.lit("runs_allowed").alias("factor"), allowed.cast(FACTOR_TYPE).alias("raw_value"),
                         (cap(allowed, ten) * F.lit(-10)).cast("decimal(8,1)").cast(FACTOR_TYPE)
                         .alias("score"))))))


def runs_scored_factor(scores: DataFrame, teams: DataFrame,
                       season_start: _dt.date = config.SEASON_START) -> DataFrame:
    """Season runs scored per game (by short team name), capped at 10, times 10."""
    return _runs_factor(scores, teams, "runs_for", 10, season_start)


def runs_allowed_factor(scores: DataFrame, teams: DataFrame,
                        season_start: _dt.date = config.SEASON_START) -> DataFrame:
    """Season runs conceded per game, capped at 10, times -10."""
    return _runs_factor(scores, teams, "runs_against", -10, season_start)


def _ranked(scores: DataFrame, runs: str, ascending: bool, season_start: _dt.date) -> DataFrame:
    avgs = _run_averages(scores, runs, season_start)

    def rank_of(c: str) -> Column:
        order = F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last()
        # One row per team name: a global rank over a table bounded by the league size.
        return F.rank().over(Window.orderBy(order)).cast("int")

    return avgs.select("short_name", "avg", "home_avg", "away_avg",
                       rank_of("avg").alias("avg_rank"),
                       rank_of("home_avg").alias("home_rank"),
                       rank_of("away_avg").alias("away_rank"))


def scoring_ranks(scores: DataFrame, season_start: _dt.date = config.SEASON_START) -> DataFrame:
    """Overall, home and away scoring averages per short name, ranked from highest."""
    return _ranked(scores, "runs_for", False, season_start)


def conceding_ranks(scores: DataFrame, season_start: _dt.date = config.SEASON_START) -> DataFrame:
    """Overall, home and away conceding averages per short name, ranked from lowest."""
    return _ranked(scores, "runs_against", True, season_start)


def team_factors(games: DataFrame, snapshots: DataFrame, links: DataFrame, pitching: DataFrame,
                 scores: DataFrame, teams: DataFrame,
                 as_of: _dt.date = config.DEFAULT_AS_OF.date()) -> DataFrame:
    """Long table (team_code, factor, raw_value, score) of the six factors.

    Every team gets one row per factor (NULL figures when it has none), except
    head_to_head, which has one row per fixture the team hosts today.
    """
    day = _day(as_of)
    lines = pitching_lines(latest_snapshots(snapshots, day), links, pitching)
    codes = teams.select("team_code")
    form = codes.join(recent_home_form(games, teams), "team_code", "left")

    def part(df: DataFrame, name: str, raw: str) -> DataFrame:
        return df.select("team_code", F.lit(name).alias("factor"),
                         F.col(raw).cast(FACTOR_TYPE).alias("raw_value"),
                         F.col("score").cast(FACTOR_TYPE).alias("score"))

    h2h = head_to_head(games, teams, day).withColumn(
        "share", ratio("wins", "meetings", 3))
    return (part(form, "recent_form", "wins")
            .unionByName(pitching_factors(lines, teams))
            .unionByName(part(h2h, "head_to_head", "share"))
            .unionByName(runs_factors(scores, teams)))


def team_strength(factors: DataFrame) -> DataFrame:
    """total = sum of factor scores; multiplier = round((total - 300) / 300, 3) + 1.

    A missing factor adds nothing while the baseline stays 300; rounding comes
    before adding 1, so a total of 299.85 gives 0.999.
    """
    agg = factors.groupBy("team_code").agg(F.sum("score").cast("decimal(12,3)").alias("total"))
    return agg.withColumn("multiplier", multiplier(F.col("total")))


def multiplier(total: Column) -> Column:
    """The forecast multiplier of a strength total."""
    return (F.round(F.try_divide(total - F.lit(300), F.lit(300).cast("decimal(3,0)")), 3)
            + F.lit(1)).cast("decimal(8,3)")


def strength_by_day(days: DataFrame, games: DataFrame, snapshots: DataFrame, links: DataFrame,
                    pitching: DataFrame, scores: DataFrame, teams: DataFrame) -> DataFrame:
    """(day, team_code, multiplier): `team_strength` as it was on each row of `days`.

    A day knows rows dated before it and its own fixtures, not who won them.
    All days are computed at once: events are summed per team and day, and
    windows over a team's days give what was known. A team without any score
    has a NULL multiplier.
    """
    dated = games.withColumn("day", parse_day("game_date")).filter(F.col("day").isNotNull())
    latest_last = Window.partitionBy("home_team_code").orderBy("day", F.desc("away_team_code"), F.desc("winner"))
    won = F.coalesce((F.col("winner") == "HOME").cast("int"), F.lit(0))
    home = (dated.withColumns({"_n": F.row_number().over(latest_last),
                               "_won": F.collect_list(won).over(latest_last.rowsBetween(1 - config.FORM_WINDOW, 0))})
            .groupBy(F.col("home_team_code").alias("team_code"), "day")
            .agg(F.count(F.lit(1)).alias("hosted"), F.max_by("_won", "_n").alias("form")))
    latest = snapshots.groupBy("gdate", "a_code", "h_code").agg(F.max("id").alias("id"))
    lines = (pitching_lines(latest, links, pitching)
             .join(latest.select(F.col("id").alias("snapshot_id"), yyyymmdd_to_date("gdate").alias("day")), "snapshot_id"))
    thrown = lines.groupBy("team_code", "day").agg(F.sum("er").alias("er"), F.sum("inn").alias("inn"))
    faced = lines.groupBy(F.col("opponent_code").alias("team_code"), "day").agg(F.sum("hit").alias("hit"), F.sum("ab").alias("ab"))
    runs = (_season_score_rows(scores, config.SEASON_START)
            .groupBy("short_name", yyyymmdd_to_date("gdate").alias("day"))
            .agg(F.sum("runs_for").alias("scored"), F.sum("runs_against").alias("allowed"), F.count(F.lit(1)).alias("played"))
            .join(teams.select("team_code", first_token("team_name").alias("short_name")), "short_name").drop("short_name"))
    events = days.select("day", "team_code").distinct().withColumn("asked", F.lit(True))
    for part in (home, thrown, faced, runs, _meeting_scores(dated, teams)):
        events = events.unionByName(part.filter(F.col("day").isNotNull()), allowMissingColumns=True)
    sums = ("hosted", "er", "inn", "hit", "ab", "scored", "allowed", "played", "met_score")
    by_day = events.groupBy("team_code", "day").agg(
        F.max("asked").alias("asked"), F.max("form").alias("form"), *[F.sum(c).alias(c) for c in sums])
    in_order = Window.partitionBy("team_code").orderBy(F.unix_date("day"))
    before = in_order.rangeBetween(Window.unboundedPreceding, -1)
    recent = in_order.rangeBetween(-config.SNAPSHOT_DAYS, -1)
    # Today's fixtures are the latest of the form window and count as not won.
    earlier = F.greatest(F.lit(0), config.FORM_WINDOW - F.coalesce("hosted", F.lit(0))).cast("int")
    form = F.coalesce(F.last("form", ignorenulls=True).over(before), F.array().cast("array<int>"))
    kept = F.slice(form, F.greatest(F.lit(1), F.size(form) - earlier + 1), earlier)
    wins = F.aggregate(kept, F.lit(0), lambda total, x: total + x)
    known = F.col("hosted").isNotNull() | (F.size(form) > 0)

    def per_game(c: str) -> Column:
        mean = ratio(F.sum(c).over(before), F.sum("played").over(before), 1).cast("decimal(6,1)")
        return cap(mean, F.lit(10).cast("decimal(6,1)")) * 10

    scored = by_day.select(
        "team_code", "day", "asked",
        F.array(*[c.cast(FACTOR_TYPE) for c in (
            F.when(known, wins * 10),
            _batting_score(_batting_avg(F.sum("hit").over(recent), F.sum("ab").over(recent))),
            _era_score(_era(F.sum("er").over(recent), F.sum("inn").over(recent))),
            F.col("met_score"), per_game("scored"), -per_game("allowed"))]).alias("scores"))
    present = F.array_compact("scores")
    total = F.aggregate(present, F.lit(0).cast("decimal(12,3)"), lambda s, x: (s + x).cast("decimal(12,3)"))
    return scored.filter("asked").select("day", "team_code", F.when(F.size(present) > 0, multiplier(total)).alias("multiplier"))


def _meeting_scores(dated: DataFrame, teams: DataFrame) -> DataFrame:
    """(team_code, day, met_score): the head-to-head scores of the fixtures a team hosts that day, summed."""
    before = Window.partitionBy("team_code", "opponent_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = teams.select(F.col("team_code").alias("opponent_code"))
    met = (_team_perspective(season_games(dated)).withColumn("day", parse_day("game_date"))
           .join(known, "opponent_code", "left_semi")
           .groupBy("team_code", "opponent_code", "day")
           .agg(F.count(F.lit(1)).alias("_n"), F.count_if("won").alias("_w"), F.count_if("at_home").alias("_hosted"))
           .withColumns({"_wins": F.coalesce(F.sum("_w").over(before), F.lit(0)),
                         "_met": F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.col("_n")}))
    score = (ratio("_wins", "_met", 3) * 100).cast("decimal(8,1)") * F.col("_hosted")
    return met.filter(F.col("_hosted") > 0).groupBy("team_code", "day").agg(F.sum(score).alias("met_score"))


def team_strength_wide(factors: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per team: the six factor scores (head-to-head summed over today's
    fixtures), total and multiplier."""
    names = {"recent_form": "form_score", "batting": "batting_score", "era": "era_score",
             "head_to_head": "h2h_score", "runs_scored": "scored_score",
             "runs_allowed": "allowed_score"}
    wide = factors.groupBy("team_code").agg(
        *[F.sum(F.when(F.col("factor") == f, F.col("score"))).cast(FACTOR_TYPE).alias(n)
          for f, n in names.items()])
    return (teams.select("team_code")
            .join(wide, "team_code", "left")
            .join(team_strength(factors), "team_code", "left")
            .select("team_code", *names.values(), "total", "multiplier"))
