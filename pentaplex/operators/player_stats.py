"""Player and team profiles per calendar month (and season), from the latest pair per match.

All groupings are hash aggregates with a map-side partial step, so a player who appears in a
third of all matches is combined per task before the shuffle instead of landing whole on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.functions.arrays import array_sum, ratio
from pentaplex.functions.domain import month_label, season_label, utc_date
from pentaplex.operators.match_stats import participants, score_of, team_match_stats

GROUP = ["puuid", "period", "champion_id", "position"]


def kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """(sum kills + sum assists) / max(sum deaths, 1) over aggregated columns."""
    return (F.sum(kills) + F.sum(assists)).cast("double") / F.greatest(F.sum(deaths), F.lit(1))


def with_team_share(matches: DataFrame) -> DataFrame:
    """Participant rows with ``team_share``. The teams' scores are summed on the match row, so each participant
    takes along two numbers and not the whole summary."""
    parts = F.col("summary.participants")
    teams = F.array_compact(F.array_distinct(F.transform(parts, lambda p: p["team"])))
    scores = F.map_from_entries(F.transform(teams, lambda team: F.struct(
        team, array_sum(parts, score_of, lambda p: p["team"] == team))))
    rows = participants(matches.withColumn("team_scores", scores), "team_scores")
    share = ratio(F.col("score"), F.try_element_at("team_scores", F.col("team")))
    return rows.withColumn("team_share", share).drop("team_scores")


def player_month_kda(matches: DataFrame) -> DataFrame:
    """Each player's matches, wins, KDA and win rate per UTC month."""
    rows = participants(matches)
    return rows.groupBy("puuid", "month").agg(
        F.count("*").alias("matches"),
        F.count_if("win").alias("wins"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"),
    ).withColumn("winrate", F.col("wins") / F.col("matches"))


def player_global(matches: DataFrame) -> DataFrame:
    """Per player and month: matches, KDA, win rate and mean team share."""
    rows = with_team_share(matches).withColumnRenamed("month", "period")
    return rows.groupBy("puuid", "period").agg(
        F.count("*").alias("matches"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"),
        (F.count_if("win") / F.count("*")).alias("winrate"),
        F.avg("team_share").alias("contribution"),
    )


def spider_aggregates(matches: DataFrame) -> DataFrame:
    """Per player, month, champion and position: the sums and means behind the spider graph."""
    rows = with_team_share(matches).withColumnRenamed("month", "period")
    return rows.groupBy(*GROUP).agg(
        F.count("*").alias("matches_played"),
        F.count_if("win").alias("wins"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"),
        F.sum("dead_s").alias("dead_s"), F.sum("duration_s").alias("duration_s"),
        F.sum("gold_spent").alias("gold_spent"), F.sum("gold_earned").alias("gold_earned"),
        F.avg("vision").alias("vision"),
        F.avg(F.col("elite_kills") + F.col("elite_assists")).alias("elite_ka"),
        F.avg("buildings").alias("buildings"),
        F.avg(F.col("buildings") + F.col("building_assists")).alias("buildings_ka"),
        F.avg("minions").alias("minions"),
        F.avg("minions_conceded").alias("minions_conceded"),
        F.avg("team_share").alias("contribution"),
    )


def spider_graph(agg: DataFrame) -> Column:
    """The seven axes; UTILITY swaps two of them for assist and conceded-minion axes."""
    common = [
        ("kda", F.col("kda")),
        ("timeSpentLiving", F.lit(1.0) - ratio(F.col("dead_s"), F.col("duration_s"))),
        ("visionScore", F.col("vision")),
        ("eliteMonsterKillsAssisted", F.col("elite_ka")),
        ("goldUsage", ratio(F.col("gold_spent"), F.col("gold_earned"))),
    ]
    laner = common + [("buildingsKilled", F.col("buildings")), ("minionsKilled", F.col("minions"))]
    support = common + [("buildingsKillsAssisted", F.col("buildings_ka")),
                        ("minionsConceded", F.col("minions_conceded"))]

    def as_map(items):
        return F.create_map(*[c for name, value in items for c in (F.lit(name),
                                                                   value.cast("double"))])

    return F.when(F.col("position") == "UTILITY", as_map(support)).otherwise(as_map(laner))


def player_spider(matches: DataFrame) -> DataFrame:
    """Spider-graph axes, matches played, win rate and contribution per player group."""
    agg = spider_aggregates(matches)
    return agg.select(*GROUP, spider_graph(agg).alias("spider_graph"), "matches_played",
                      (F.col("wins") / F.col("matches_played")).alias("winrate"),
                      "contribution")


def top_items(matches: DataFrame, k: int = 6) -> DataFrame:
    """The k most used items per player group: by count descending, then item id."""
    rows = participants(matches).withColumnRenamed("month", "period")
    items = rows.select(*GROUP, F.explode_outer(
        F.array_distinct(F.filter("items", lambda i: (i != 0) & i.isNotNull()))).alias("item"))
    counts = items.groupBy(*GROUP, "item").agg(F.count("*").alias("n"))
    # The placeholder row of participants without items ranks last, so a group with no items
    # still yields a row while the filter stays a plain rank limit (a partial top-k per task).
    order = Window.partitionBy(*GROUP).orderBy(F.col("item").isNull(), F.desc("n"), F.asc("item"))
    kept = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    listed = F.transform(
        F.array_sort(F.collect_list(F.when(F.col("item").isNotNull(),
                                           F.struct("rank", "item")))),
        lambda x: x["item"])
    return kept.groupBy(*GROUP).agg(listed.alias("most_used_item_ids"))


def registered_sides(matches: DataFrame, rosters: DataFrame, min_members: int = 3) -> DataFrame:
    """(match_id, team, team_id) for every side holding at least ``min_members`` of a roster."""
    members = (matches.select("match_id", F.explode("summary.participants").alias("p"))
               .select("match_id", F.col("p.team").alias("team"), F.col("p.puuid").alias("puuid"))
               .dropDuplicates(["match_id", "team", "puuid"]))
    on_roster = members.join(rosters.dropDuplicates(["team_id", "puuid"]), "puuid")
    return (on_roster.groupBy("match_id", "team", "team_id").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_members).select("match_id", "team", "team_id"))


TEAM_AXES = [
    ("totalKills", "kills"), ("teamVisionScore", "vision"), ("openedLanes", "opened_lanes"),
    ("buildingKills", "buildings"), ("dragonKills", "dragons"),
    ("voidMonsterKills", "void_monsters"), ("teamLevel", "level"), ("teamGold", "gold"),
]


def team_period(matches: DataFrame, rosters: DataFrame) -> DataFrame:
    """Eight mean axes per registered team and UTC month, over that team's side-matches."""
    sides = team_match_stats(matches).join(
        matches.select("match_id", F.col("summary.started_s").alias("started_s")), "match_id")
    registered = sides.join(registered_sides(matches, rosters), ["match_id", "team"])
    registered = registered.withColumn("period", month_label(F.col("started_s")))
    agg = registered.groupBy("team_id", "period").agg(
        F.count("*").alias("matches"),
        *[F.avg(col).alias(name) for name, col in TEAM_AXES])
    graph = F.create_map(*[c for name, _ in TEAM_AXES
                           for c in (F.lit(name), F.col(name).cast("double"))])
    return agg.select("team_id", "period", "matches", graph.alias("spider_graph"))


def season_days(seasons: DataFrame) -> DataFrame:
    """One row per calendar day of each season: (season, day) from (season, start_date, end_date)."""
    return seasons.select("season", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def period_rollup(matches: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """Matches, wins and KDA per player under both a month and a season period.

    Seasons come from a caller's calendar table (season, start_date, end_date), matched on the
    UTC date a match started; by default S1 is January-April, S2 May-August and S3
    September-December of each year, labelled 'yyyy-Sn'.
    """
    rows = participants(matches)
    if seasons is None:
        periods = rows.withColumn("period", F.explode(F.array("month", season_label(F.col("started_s")))))
    else:
        days = season_days(seasons)
        by_season = (rows.withColumn("day", utc_date(F.col("started_s")))
                     .join(days, "day").withColumnRenamed("season", "period").drop("day"))
        periods = rows.withColumn("period", F.col("month")).unionByName(by_season)
    return periods.groupBy("puuid", "period").agg(
        F.count("*").alias("matches"), F.count_if("win").alias("wins"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"))


def stats_player_records(matches: DataFrame) -> DataFrame:
    """Global and SpiderGraph statistics of each player and month in one tagged table.

    Columns: puuid, period, kind, champion_id, position, matches_played, winrate, plus the
    record content: kda, contribution, spider_graph, most_used_item_ids (null where the kind
    has no such field).
    """
    glob = player_global(matches).select(
        "puuid", "period", F.lit("Global").alias("kind"),
        F.lit(None).cast("int").alias("champion_id"), F.lit(None).cast("string").alias("position"),
        F.col("matches").alias("matches_played"), "winrate", "kda", "contribution")
    # A position can be unknown, so keys are compared null-safe.
    items = top_items(matches).withColumnsRenamed({c: f"its_{c}" for c in GROUP})
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in GROUP]
    spider = player_spider(matches).join(items, same, "left").select(
        "puuid", "period", F.lit("SpiderGraph").alias("kind"), "champion_id", "position",
        "matches_played", "winrate", "contribution", "spider_graph", "most_used_item_ids")
    return glob.unionByName(spider, allowMissingColumns=True)


def stats_match_records(matches: DataFrame, rosters: DataFrame) -> DataFrame:
    """Summary and Contribution records of each match, with optional registered team ids.

    Columns: match_id, kind, team100_id, team200_id, winning_team, then the record content:
    team100_metrics and team200_metrics for Summary; predicted_winning_team,
    team_contribution, match_contribution and dominance (maps keyed by slot or team) for
    Contribution. All content is computed on the match row, so only the roster lookup joins.
    """
    from pentaplex.operators.match_stats import SUMMARY_METRICS, _with_score_sums

    sides = registered_sides(matches, rosters).groupBy("match_id").agg(
        F.min(F.when(F.col("team") == 100, F.col("team_id"))).alias("team100_id"),
        F.min(F.when(F.col("team") == 200, F.col("team_id"))).alias("team200_id"))
    rows = _with_score_sums(matches)
    parts = F.col("summary.participants")

    def metrics(team: int) -> Column:
        members = F.filter(parts, lambda p: p["team"] == team)
        return F.create_map(*[c for name, field in SUMMARY_METRICS for c in (
            F.lit(name), array_sum(members, lambda p, f=field: p[f]).cast("double"))])

    def shares(den) -> Column:
        return F.map_from_entries(F.transform(parts, lambda p: F.struct(
            p["slot"].cast("string"), ratio(score_of(p), den(p)))))

    team_den = (lambda p: F.when(p["team"] == 100, F.col("score_100"))
                .when(p["team"] == 200, F.col("score_200")))
    d100 = ratio(F.col("score_100"), F.col("score_all"))
    d200 = ratio(F.col("score_200"), F.col("score_all"))
    records = rows.select(
        "match_id", F.col("summary.winning_team").alias("winning_team"),
        F.explode(F.array(
            F.struct(F.lit("Summary").alias("kind"),
                     metrics(100).alias("team100_metrics"), metrics(200).alias("team200_metrics"),
                     F.lit(None).cast("int").alias("predicted_winning_team"),
                     F.lit(None).cast("map<string,double>").alias("team_contribution"),
                     F.lit(None).cast("map<string,double>").alias("match_contribution"),
                     F.lit(None).cast("map<string,double>").alias("dominance")),
            F.struct(F.lit("Contribution").alias("kind"),
                     F.lit(None).cast("map<string,double>").alias("team100_metrics"),
                     F.lit(None).cast("map<string,double>").alias("team200_metrics"),
                     F.when(d200 > F.coalesce(d100, F.lit(-1.0)), 200).otherwise(100)
                     .alias("predicted_winning_team"),
                     shares(team_den).alias("team_contribution"),
                     shares(lambda p: F.col("score_all")).alias("match_contribution"),
                     F.create_map(F.lit("100"), d100, F.lit("200"), d200).alias("dominance")),
        )).alias("r"))
    return records.join(sides, "match_id", "left").select(
        "match_id", "r.kind", "team100_id", "team200_id", "winning_team",
        "r.team100_metrics", "r.team200_metrics", "r.predicted_winning_team",
        "r.team_contribution", "r.match_contribution", "r.dominance")
