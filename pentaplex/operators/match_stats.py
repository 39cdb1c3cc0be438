"""Per-match statistics from the latest pair of each match.

The pipeline is: validate deliveries, pair them (narrow shuffle on match id and seq chunk),
keep each match's latest pair (partial aggregate), then join the reduced documents back by
seq. Team and match totals are computed on the match row with array functions, so after the
document join no further shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import os

from pentaplex.functions.arrays import array_mean, array_sum, ratio
from pentaplex.functions.domain import month_label
from pentaplex.functions.json import parse_summary, parse_timeline
from pentaplex.operators.deliveries import valid_deliveries
from pentaplex.operators.pairing import latest_pairs, pair_documents

TEAMS = (100, 200)


def score_of(p) -> Column:
    """Player score: 1000 kills + 500 assists + damage + building, elite damage + gold earned."""
    return (F.lit(1000).cast("bigint") * p["kills"] + F.lit(500) * p["assists"] + p["damage"]
            + p["building_damage"] + p["elite_damage"] + p["gold_earned"]).cast("bigint")


def reduced_documents(valid: DataFrame) -> DataFrame:
    """Valid rows with both reduced forms: summary struct for POSTMATCH, timeline for BYTIME."""
    return valid.select(
        "match_id", "seq", "data_type",
        F.when(F.col("data_type") == "POSTMATCH", parse_summary(F.col("data"))).alias("summary"),
        F.when(F.col("data_type") == "BYTIME", parse_timeline(F.col("data"))).alias("timeline"))


class MatchDocuments:
    """The validated deliveries of one read, with their pairs and reduced documents.

    With ``work_dir`` the reduced valid documents are written there once as parquet (one JSON
    pass over the deliveries) and pairing and both document tables read that table, columns
    pruned. Without it everything stays lazy and the deliveries are parsed per use.
    """

    def __init__(self, deliveries: DataFrame, work_dir: str | None = None):
        reduced = reduced_documents(valid_deliveries(deliveries))
        self.work_dir = work_dir
        if work_dir is not None:
            path = os.path.join(work_dir, "reduced")
            reduced.write.mode("overwrite").parquet(path)
            reduced = deliveries.sparkSession.read.parquet(path)
        self.reduced = reduced
        self.pairs = pair_documents(reduced)
        self.summaries = (reduced.filter(F.col("summary").isNotNull())
                          .select("match_id", "seq", "summary").dropDuplicates(["seq"]))
        self.timelines = (reduced.filter(F.col("timeline").isNotNull())
                          .select("match_id", "seq", "timeline").dropDuplicates(["seq"]))

    def with_summary(self, pairs: DataFrame) -> DataFrame:
        docs = self.summaries.select(F.col("seq").alias("summary_seq"), "summary")
        return pairs.join(docs, "summary_seq")

    def with_timeline(self, pairs: DataFrame) -> DataFrame:
        docs = self.timelines.select(F.col("seq").alias("timeline_seq"), "timeline")
        return pairs.join(docs, "timeline_seq")

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table that several consumers read, so it is computed once."""
        if self.work_dir is None:
            return df
        path = os.path.join(self.work_dir, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def latest(self, timeline: bool = False, shared: bool = False) -> DataFrame:
        """One row per paired match: its latest pair, pair count and summary (and timeline).

        ``shared`` writes the table once when the caller reads it more than once.
        """
        matches = self.with_summary(latest_pairs(self.pairs))
        matches = self.with_timeline(matches) if timeline else matches
        return self._cut(matches, "latest_timeline" if timeline else "latest") if shared else matches

    def all_pairs(self, timeline: bool = True) -> DataFrame:
        """Every emitted pair with its summary (and timeline)."""
        matches = self.with_summary(self.pairs)
        return self.with_timeline(matches) if timeline else matches


def participants(matches: DataFrame, *carried: str) -> DataFrame:
    """One row per participant of each match row, with match fields, score, month and win.

    ``carried`` names more columns of ``matches`` to keep.
    """
    fields = ["match_id", "pair_seq", "started_s", "duration_s", "winning_team", *carried]
    return matches.select(
        "match_id", "pair_seq",
        F.col("summary.started_s").alias("started_s"),
        F.col("summary.duration_s").alias("duration_s"),
        F.col("summary.winning_team").alias("winning_team"), *carried,
        F.explode("summary.participants").alias("p"),
    ).select(
        *fields, "p.*",
        score_of(F.col("p")).alias("score"),
        month_label(F.col("started_s")).alias("month"),
        (F.col("p.team") == F.col("winning_team")).alias("win"),
    )


def player_match_stats(matches: DataFrame) -> DataFrame:
    """One statistics row per participant of each match's latest pair."""
    return participants(matches).select(
        "match_id", "slot", "puuid", "team", "position", "champion_id", "month", "win",
        "kills", "deaths", "assists", "score")


def _team_entry(teams: Column, team: Column) -> Column:
    return F.try_element_at(F.filter(teams, lambda t: t["team"] == team), F.lit(1))


def team_rows(matches: DataFrame) -> DataFrame:
    """One row per (match, team 100 and 200) with the team's participants and teams entry."""
    with_team = matches.select("*", F.explode(F.array(*[F.lit(t) for t in TEAMS])).alias("team"))
    return with_team.withColumn(
        "members", F.filter("summary.participants", lambda p: p["team"] == F.col("team"))
    ).withColumn("entry", _team_entry(F.col("summary.teams"), F.col("team")))


def team_match_stats(matches: DataFrame) -> DataFrame:
    """One row per match and team: sums of kills, vision, buildings, gold; mean level."""
    rows = team_rows(matches)
    m = F.col("members")
    return rows.select(
        "match_id", "team",
        (F.col("team") == F.col("summary.winning_team")).alias("win"),
        array_sum(m, lambda p: p["kills"]).alias("kills"),
        array_sum(m, lambda p: p["vision"]).alias("vision"),
        array_sum(m, lambda p: p["buildings"]).alias("buildings"),
        array_sum(m, lambda p: p["gold_earned"]).alias("gold"),
        array_mean(m, lambda p: p["level"]).alias("level"),
        F.col("entry.opened_lanes").alias("opened_lanes"),
        F.col("entry.dragons").alias("dragons"),
        F.col("entry.void_monsters").alias("void_monsters"),
    )


def last_second(timeline: Column) -> Column:
    """Largest frame second of a timeline."""
    return F.array_max(F.transform(timeline["frames"], lambda f: f["second"]))


def game_match_stats(matches: DataFrame) -> DataFrame:
    """One row per match: metadata, total kills and gold, pairs emitted, last frame second."""
    parts = F.col("summary.participants")
    return matches.select(
        "match_id",
        F.col("summary.started_s").alias("started_s"),
        F.col("summary.duration_s").alias("duration_s"),
        F.col("summary.queue_id").alias("queue_id"),
        F.col("summary.winning_team").alias("winning_team"),
        array_sum(parts, lambda p: p["kills"]).alias("kills"),
        array_sum(parts, lambda p: p["gold_earned"]).alias("gold"),
        F.col("pairs"),
        last_second(F.col("timeline")).alias("last_second"),
    )


# Summary metric names and the participant field each one sums.
SUMMARY_METRICS = [
    ("damageDealt", "damage"), ("kills", "kills"),
    ("damageDealtToBuildings", "building_damage"), ("buildings", "buildings"),
    ("damageDealtToEliteMonsters", "elite_damage"), ("eliteMonsters", "elite_kills"),
    ("gold", "gold_earned"), ("legendaryItems", "legendary_items"),
]


def match_summary(matches: DataFrame) -> DataFrame:
    """One row per match and team: the eight summary metrics as a name-to-value map."""
    rows = team_rows(matches)
    pairs = []
    for name, field in SUMMARY_METRICS:
        pairs += [F.lit(name), array_sum(F.col("members"), lambda p, f=field: p[f]).cast("double")]
    return rows.select("match_id", "team", F.create_map(*pairs).alias("metrics"))


def _with_score_sums(matches: DataFrame) -> DataFrame:
    parts = F.col("summary.participants")
    return matches.withColumns({
        "score_100": array_sum(parts, score_of, lambda p: p["team"] == 100),
        "score_200": array_sum(parts, score_of, lambda p: p["team"] == 200),
        "score_all": array_sum(parts, score_of),
    })


def match_contribution(matches: DataFrame) -> DataFrame:
    """Each participant's share of its team's score and of the match score."""
    rows = _with_score_sums(matches).select(
        "match_id", "score_100", "score_200", "score_all",
        F.explode("summary.participants").alias("p"))
    team_sum = F.when(F.col("p.team") == 100, F.col("score_100")) \
        .when(F.col("p.team") == 200, F.col("score_200"))
    score = score_of(F.col("p"))
    return rows.select(
        "match_id", F.col("p.slot").alias("slot"),
        ratio(score, team_sum).alias("team_share"),
        ratio(score, F.col("score_all")).alias("match_share"),
    )


def team_dominance(matches: DataFrame) -> DataFrame:
    """Each team's share of the match score, with the actual and the predicted winner."""
    rows = _with_score_sums(matches)
    d100 = ratio(F.col("score_100"), F.col("score_all"))
    d200 = ratio(F.col("score_200"), F.col("score_all"))
    return rows.select(
        "match_id", d100.alias("dominance_100"), d200.alias("dominance_200"),
        F.col("summary.winning_team").alias("winning_team"),
    ).withColumn(
        "predicted_winning_team",
        F.when(F.col("dominance_200") > F.coalesce(F.col("dominance_100"), F.lit(-1.0)), 200)
        .otherwise(100),
    )


def gold_at(frames: Column, second: Column) -> Column:
    """Gold array of the frame with the largest second not above ``second``; null if none."""
    sorted_frames = F.array_sort(frames, lambda a, b: F.when(a["second"] < b["second"], -1)
                                 .when(a["second"] > b["second"], 1).otherwise(0))
    return F.try_element_at(F.filter(sorted_frames, lambda f: f["second"] <= second), F.lit(-1))["gold"]


def _gold_spans(matches: DataFrame, step_s: int) -> DataFrame:
    """(match_id, spans): for each frame in force at some sample, the first and last such sample and the gold.

    Samples are numbered from 0, ``step_s`` seconds apart, up to the match duration. Each lies in one span;
    the gold is null before the first frame. One pass over the sorted frames finds them all.
    """
    def first_sample(second: Column) -> Column:
        return F.ceil(F.greatest(second, F.lit(0)) / step_s).cast("int")

    gold = "array<int>"
    seen = F.transform(F.filter(F.coalesce("timeline.frames", F.array()), lambda f: f["second"].isNotNull()),
                       lambda f: F.struct(f["second"].alias("second"), first_sample(f["second"]).alias("first"),
                                          f["gold"].cast(gold).alias("gold")))
    before = F.struct(F.lit(None).cast("int").alias("second"), F.lit(0).alias("first"),
                      F.lit(None).cast(gold).alias("gold"))
    rows = matches.filter("summary.duration_s >= 0").select(
        "match_id", F.floor(F.col("summary.duration_s") / step_s).cast("int").alias("end"),
        F.concat(F.array(before), F.array_sort(seen)).alias("frames"))
    spans = F.transform("frames", lambda f, i: F.struct(
        f["first"].alias("first"),
        F.least(F.get("frames", i + 1)["first"] - 1, F.col("end")).alias("last"), f["gold"].alias("gold")))
    return rows.select("match_id", F.filter(spans, lambda s: s["first"] <= s["last"]).alias("spans"))


def _gold_samples(matches: DataFrame, step_s: int) -> DataFrame:
    """One row per (match, sample second) with the gold array of the frame in force."""
    return _gold_spans(matches, step_s).select("match_id", F.explode("spans").alias("s")).select(
        "match_id", F.explode(F.sequence("s.first", "s.last")).alias("i"), F.col("s.gold").alias("gold")).select(
        "match_id", (F.col("i") * step_s).alias("second"), "gold")


def player_gold(matches: DataFrame, step_s: int = 60) -> DataFrame:
    """Gold of every slot 1-10 at seconds 0, step_s, ... up to the match duration; null where
    no frame precedes the second or the frame lacks that slot."""
    samples = _gold_samples(matches, step_s)
    return samples.select("match_id", "second", "gold",
                          F.explode(F.sequence(F.lit(1), F.lit(10))).alias("slot")).select(
        "match_id", F.col("slot").cast("int"), F.col("second").cast("int"),
        F.try_element_at(F.col("gold"), F.col("slot")).cast("bigint").alias("gold"))


def team_gold(matches: DataFrame, step_s: int = 60) -> DataFrame:
    """Gold of teams 100 (slots 1-5) and 200 (slots 6-10) at each sample second."""
    samples = _gold_samples(matches, step_s)

    def side(first: int) -> Column:
        vals = F.transform(F.sequence(F.lit(first), F.lit(first + 4)),
                           lambda s: F.try_element_at(F.col("gold"), s).cast("bigint"))
        complete = F.size(F.filter(vals, lambda v: v.isNull())) == 0
        return F.when(F.col("gold").isNotNull() & complete,
                      F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, v: a + v))

    return samples.select(
        "match_id", F.col("second").cast("int"),
        F.explode(F.array(F.struct(F.lit(100).alias("team"), side(1).alias("gold")),
                          F.struct(F.lit(200).alias("team"), side(6).alias("gold")))).alias("t"),
    ).select("match_id", "t.team", "second", "t.gold")


def enrich_match(pairs: DataFrame) -> DataFrame:
    """Per pair and slot: metrics that need both documents (kda, shares, score, gold at 600 s)."""
    rows = pairs.select(
        "match_id", "pair_seq", F.col("summary.duration_s").alias("duration_s"),
        gold_at(F.col("timeline.frames"), F.lit(600)).alias("gold_600s"),
        F.explode("summary.participants").alias("p"))
    p = F.col("p")
    return rows.select(
        "pair_seq", "match_id", p["slot"].alias("slot"),
        ((p["kills"] + p["assists"]).cast("double") / F.greatest(p["deaths"], F.lit(1)))
        .alias("kda"),
        (F.lit(1.0) - ratio(p["dead_s"], F.col("duration_s"))).alias("living_share"),
        ratio(p["gold_spent"], p["gold_earned"]).alias("gold_usage"),
        score_of(p).alias("score"),
        F.try_element_at(F.col("gold_600s"), p["slot"]).alias("gold_600"),
    )


def stats_gold_records(matches: DataFrame, step_s: int = 60) -> DataFrame:
    """One gold record per match: ``player_gold`` maps each slot ('1'-'10') and ``team_gold``
    each team ('100', '200') to its gold at seconds 0, step_s, ... up to the duration.

    Built on the match row with array functions, so no shuffle; a value is null where no frame
    precedes the sample or a team slot is missing.
    """
    rows = _gold_spans(matches, step_s).select("match_id", F.flatten(F.transform(
        "spans", lambda s: F.array_repeat(s["gold"], s["last"] - s["first"] + 1))).alias("g"))

    def slot_curve(slot: Column) -> Column:
        return F.transform(F.col("g"), lambda g: F.try_element_at(g, slot).cast("double"))

    def team_curve(first: int) -> Column:
        def at(g):
            vals = F.transform(F.sequence(F.lit(first), F.lit(first + 4)),
                               lambda s: F.try_element_at(g, s).cast("double"))
            return F.when(F.size(F.filter(vals, lambda v: v.isNull())) == 0,
                          F.aggregate(vals, F.lit(0.0), lambda a, v: a + v))
        return F.transform(F.col("g"), at)

    slots = F.sequence(F.lit(1), F.lit(10))
    return rows.select(
        "match_id", F.lit(step_s).alias("step_s"),
        F.map_from_arrays(F.transform(slots, lambda s: s.cast("string")),
                          F.transform(slots, slot_curve)).alias("player_gold"),
        F.create_map(F.lit("100"), team_curve(1), F.lit("200"), team_curve(6)).alias("team_gold"))
