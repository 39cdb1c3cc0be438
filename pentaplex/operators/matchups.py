"""How champions fare against their direct opponents, and how line-ups of registered teams fare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaplex.operators.match_stats import TEAMS, gold_at, last_second, participants
from pentaplex.operators.player_stats import kda


def lane_matchups(matches: DataFrame, at_s: int = 900) -> DataFrame:
    """Games, wins and mean gold lead at ``at_s`` seconds of each champion against each opponent in its position.

    Opponents are found inside the match row, so only sums per pair of champions are shuffled. A game that ended
    before ``at_s``, or lacks either player's gold, counts as a game but not for the lead.
    """
    frames = F.col("timeline.frames")
    rows = matches.select(
        F.col("summary.winning_team").alias("winning_team"),
        F.when(last_second(F.col("timeline")) >= at_s, gold_at(frames, F.lit(at_s))).alias("gold"),
        F.transform("summary.participants", lambda p: F.struct(
            p["team"].alias("team"), p["position"].alias("position"), p["champion_id"].alias("champion_id"),
            p["slot"].alias("slot"))).alias("players"))

    def meetings(own: int, other: int) -> Column:
        """Each player of team ``own`` beside each of the other team in the same position."""
        return F.flatten(F.transform(F.filter("players", lambda p: p["team"] == own), lambda p: F.transform(
            F.filter("players", lambda q: (q["team"] == other) & (q["position"] == p["position"])),
            lambda q: F.struct(p.alias("own"), q.alias("other")))))

    games = rows.select("winning_team", "gold", F.explode(F.concat(meetings(*TEAMS), meetings(*TEAMS[::-1]))).alias("m"))
    lead = F.get("gold", F.col("m.own.slot") - 1) - F.get("gold", F.col("m.other.slot") - 1)
    return games.select(
        F.col("m.own.position").alias("position"), F.col("m.own.champion_id").alias("champion_id"),
        F.col("m.other.champion_id").alias("opponent_id"),
        (F.col("m.own.team") == F.col("winning_team")).alias("win"), lead.alias("lead"),
    ).groupBy("position", "champion_id", "opponent_id").agg(
        F.count("*").alias("games"), F.count_if("win").alias("wins"), F.avg("lead").alias("gold_lead"))


def team_lineups(matches: DataFrame, rosters: DataFrame, min_members: int = 3) -> DataFrame:
    """Matches, wins and KDA of each line-up that a registered team fielded.

    A side plays for every team that has at least ``min_members`` of its players on the roster. Those players,
    in ascending order, are the line-up; stand-ins are left out.
    """
    players = participants(matches).filter(F.col("team").isin(*TEAMS)).groupBy("match_id", "team", "puuid").agg(
        F.any_value("win").alias("win"), *[F.sum(c).alias(c) for c in ("kills", "deaths", "assists")])
    sides = players.join(rosters.select("team_id", "puuid").dropDuplicates(), "puuid").groupBy(
        "match_id", "team", "team_id").agg(
        F.sort_array(F.collect_list("puuid")).alias("members"), F.any_value("win").alias("win"),
        *[F.sum(c).alias(c) for c in ("kills", "deaths", "assists")]).filter(F.size("members") >= min_members)
    return sides.groupBy("team_id", F.array_join("members", ",").alias("lineup")).agg(
        F.count("*").alias("matches"), F.count_if("win").alias("wins"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"))
