"""Betting markets linked to the baseball games they are about.

Markets write team names with additions, old names and any spacing, games hold
team codes. A name means the team most of whose two-character pieces it holds.
Pieces are joined by equality, so a name only meets teams it shares a piece with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith import config
from oddsmith.functions.columns import parse_day

FIXTURE = ["game_day", "home_team", "away_team"]


def plain_name(name: str) -> Column:
    """The name in lower case, without white space."""
    return F.lower(F.regexp_replace(name, r"(?U)\s", ""))


def name_pieces(name: str) -> Column:
    """The distinct pieces of two characters in a text."""
    return F.array_distinct(F.expr(f"transform(sequence(1, greatest(length({name}) - 1, 1)), i -> substring({name}, i, 2))"))


def named_teams(names: DataFrame, teams: DataFrame, final_names: DataFrame, least: float = 0.8) -> DataFrame:
    """`name` and the `team_code` it means, for each of the distinct `names` that means a team.

    `final_names` (`old_name`, `final_name`) replace old names first. Of equally
    likely teams the smallest code counts.
    """
    current = (final_names.select(plain_name("old_name").alias("plain"), "final_name")
               .groupBy("plain").agg(F.min("final_name").alias("final_name")))
    known = (names.withColumn("plain", plain_name("name")).join(current, "plain", "left")
             .select("name", F.coalesce(plain_name("final_name"), "plain").alias("plain"))
             .select("name", F.explode(name_pieces("plain")).alias("piece")))
    pieces = (teams.select("team_code", plain_name("team_name").alias("plain")).filter(F.length("plain") > 1)
              .withColumn("pieces", name_pieces("plain"))
              .select("team_code", F.col("plain").alias("team"), F.size("pieces").alias("total"), F.explode("pieces").alias("piece")))
    alike = (known.join(pieces, "piece").groupBy("name", "team_code", "team", "total").agg(F.count("*").alias("common"))
             .withColumn("likeness", F.col("common") / F.col("total")).filter(F.col("likeness") >= least))
    return alike.groupBy("name").agg(F.min(F.struct(-F.col("likeness"), "team_code")).alias("best")).select("name", "best.team_code")


def link_markets_to_games(markets: list[DataFrame], games: DataFrame, teams: DataFrame, final_names: DataFrame,
                          sport: str = config.FORECAST_SPORT) -> DataFrame:
    """Each fixture on offer in `markets` that was or will be played: team codes, games that day and their winner.

    A fixture is a day and two names as stored. Doubleheaders count as several
    games; `winner` is null unless all of them have the same one.
    """
    fixtures = reduce(DataFrame.unionByName, [
        m.filter(F.col("sport_type") == sport).select(F.to_date("game_date").alias("game_day"), "home_team", "away_team")
        for m in markets]).dropna().distinct()
    names = fixtures.select(F.explode(F.array("home_team", "away_team")).alias("name")).distinct()
    means = named_teams(names, teams.filter(F.col("sport_type") == sport), final_names)
    of = lambda side: means.select(F.col("name").alias(f"{side}_team"), F.col("team_code").alias(f"{side}_team_code"))
    played = (games.select(parse_day("game_date").alias("game_day"), "home_team_code", "away_team_code", "winner")
              .groupBy("game_day", "home_team_code", "away_team_code")
              .agg(F.count("*").alias("games"), F.count("winner").alias("decided"), F.min("winner").alias("first"), F.max("winner").alias("last")))
    one = (F.col("decided") == F.col("games")) & (F.col("first") == F.col("last"))
    return (fixtures.join(of("home"), "home_team").join(of("away"), "away_team")
            .join(played, ["game_day", "home_team_code", "away_team_code"])
            .select(*FIXTURE, "home_team_code", "away_team_code", "games", F.when(one, F.col("first")).alias("winner")))
