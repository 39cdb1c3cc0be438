"""Match catalog changes as set operations over command tables.

Each command type alone (lookup, insert, delete, advance against the catalog as given) needs
only per-id aggregates: the first effective command of an id wins. Applying a mixed command
log in order is a two-state machine per id (stored or absent), which reduces to running
"last event" windows: an id is stored after command k exactly when its last effective-candidate
event (insert with a status, or delete of an unreferenced id) is an insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.functions.domain import valid_match_id
from pentaplex.operators.acquisition import ranked_history


def validate_match_ids(commands: DataFrame) -> DataFrame:
    """cmd_seq, match_id and whether the id is well formed."""
    return commands.select("cmd_seq", "match_id", valid_match_id(F.col("match_id")).alias("valid"))


def _stored(catalog: DataFrame) -> DataFrame:
    return catalog.select("match_id", F.col("status").alias("stored_status"),
                          F.lit(True).alias("stored"))


def lookup_matches(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Every lookup answered: ok with the stored status, not_found, or invalid_id."""
    lookups = commands.filter(F.col("action") == "lookup")
    joined = lookups.join(_stored(catalog), "match_id", "left")
    valid = valid_match_id(F.col("match_id"))
    return joined.select(
        "cmd_seq", "match_id",
        F.when(valid, F.col("stored_status")).alias("status"),
        F.when(~valid, "invalid_id").when(F.col("stored").isNotNull(), "ok")
        .otherwise("not_found").alias("outcome"))


def _non_empty(status):
    return status.isNotNull() & (status != "")


def insert_matches(catalog: DataFrame, commands: DataFrame):
    """Insert commands against the catalog as given: (outcomes, new catalog).

    invalid_id, then invalid_status (null or empty), then exists (stored, or inserted by an
    earlier command), else inserted. The first good insert of a new id wins.
    """
    inserts = commands.filter(F.col("action") == "insert")
    good = valid_match_id(F.col("match_id")) & _non_empty(F.col("status"))
    first = (inserts.filter(good).groupBy("match_id")
             .agg(F.min("cmd_seq").alias("first_seq")))
    joined = (inserts.join(_stored(catalog), "match_id", "left")
              .join(first, "match_id", "left"))
    outcome = (F.when(~valid_match_id(F.col("match_id")), "invalid_id")
               .when(~_non_empty(F.col("status")), "invalid_status")
               .when(F.col("stored").isNotNull() | (F.col("cmd_seq") != F.col("first_seq")), "exists")
               .otherwise("inserted"))
    outcomes = joined.select("cmd_seq", "match_id", "status", outcome.alias("outcome"))
    added = outcomes.filter(F.col("outcome") == "inserted").select("match_id", "status")
    return outcomes.select("cmd_seq", "match_id", "outcome"), catalog.unionByName(added)


def referenced_ids(links: DataFrame, commands: DataFrame) -> DataFrame:
    """Match ids of the commands that some player-match link still points at."""
    return (links.select("match_id").join(commands.select("match_id"), "match_id", "left_semi")
            .distinct().withColumn("referenced", F.lit(True)))


def delete_matches(catalog: DataFrame, commands: DataFrame, links: DataFrame):
    """Delete commands against the catalog as given: (outcomes, new catalog).

    invalid_id; not_found when not stored or already deleted; referenced when a player-match
    link holds the id; else deleted.
    """
    deletes = commands.filter(F.col("action") == "delete")
    joined = (deletes.join(_stored(catalog), "match_id", "left")
              .join(referenced_ids(links, deletes), "match_id", "left"))
    removable = F.col("stored").isNotNull() & F.col("referenced").isNull()
    first = (joined.filter(valid_match_id(F.col("match_id")) & removable)
             .groupBy("match_id").agg(F.min("cmd_seq").alias("first_seq")))
    joined = joined.join(first, "match_id", "left")
    outcome = (F.when(~valid_match_id(F.col("match_id")), "invalid_id")
               .when(F.col("stored").isNull(), "not_found")
               .when(F.col("referenced").isNotNull(), "referenced")
               .when(F.col("cmd_seq") == F.col("first_seq"), "deleted")
               .otherwise("not_found"))
    outcomes = joined.select("cmd_seq", "match_id", outcome.alias("outcome"))
    gone = outcomes.filter(F.col("outcome") == "deleted").select("match_id")
    return outcomes, catalog.join(gone, "match_id", "left_anti")


def advance_matches(catalog: DataFrame, commands: DataFrame):
    """Advance commands: (outcomes, new catalog). QUEUED becomes DOWNLOADED once.

    The requested status is ignored; ``status`` is the status after the command.
    """
    advances = commands.filter(F.col("action") == "advance")
    joined = advances.join(_stored(catalog), "match_id", "left")
    valid = valid_match_id(F.col("match_id"))
    queued = F.col("stored_status") == "QUEUED"
    first = (joined.filter(valid & queued).groupBy("match_id")
             .agg(F.min("cmd_seq").alias("first_seq")))
    joined = joined.join(first, "match_id", "left")
    outcome = (F.when(~valid, "invalid_id").when(F.col("stored").isNull(), "not_found")
               .when(queued & (F.col("cmd_seq") == F.col("first_seq")), "advanced")
               .otherwise("unchanged"))
    status = F.when(~valid, F.lit(None)).when(queued, "DOWNLOADED").otherwise(F.col("stored_status"))
    outcomes = joined.select("cmd_seq", "match_id", status.alias("status"), outcome.alias("outcome"))
    advanced = first.select("match_id", F.lit(True).alias("_adv"))
    new_catalog = (catalog.join(advanced, "match_id", "left")
                   .select("match_id", F.when(F.col("_adv").isNotNull(), "DOWNLOADED")
                           .otherwise(F.col("status")).alias("status")))
    return outcomes, new_catalog


DEFAULT_CMD_SPAN = 1 << 20


def _chunk_carry(rows: DataFrame, aggs: dict, carries: dict) -> DataFrame:
    """Per (id, chunk) summaries, prefix-combined over earlier chunks of the same id and
    joined back, so each chunk of a hot id is processed by its own task."""
    parts = ["_gk", "_chunk"]
    summary = rows.groupBy(*parts).agg(*[v.alias(k) for k, v in aggs.items()])
    before = Window.partitionBy("_gk").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*parts, *[fn(before).alias(k) for k, fn in carries.items()])
    return rows.join(carry, parts)


def apply_commands(catalog: DataFrame, commands: DataFrame, links: DataFrame,
                   cmd_span: int = DEFAULT_CMD_SPAN):
    """Apply a mixed command log in cmd_seq order, each command seeing earlier effects.

    Returns (outcomes, final catalog). Outcomes: cmd_seq, action, match_id, status (stored
    status after the command, null when absent) and outcome.

    Per id the log is a prefix scan, computed in cmd_seq chunks of ``cmd_span``: (1) whether
    the id is stored after each command is decided by its last insert-or-delete event, and
    (2) its status by the last effective insert and the advances since. Each phase scans
    chunks locally and carries a one-row-per-chunk summary across chunk borders.
    """
    valid = valid_match_id(F.col("match_id"))
    rows = (commands.join(_stored(catalog), "match_id", "left")
            .join(referenced_ids(links, commands), "match_id", "left")
            .withColumn("_valid", valid)
            .withColumn("init_exists", F.col("stored").isNotNull())
            .withColumn("_gk", F.struct("match_id"))
            .withColumn("_chunk", F.floor(F.col("cmd_seq") / F.lit(cmd_span))))
    rows = rows.filter(F.col("_chunk").isNotNull())
    w = Window.partitionBy("_gk", "_chunk").orderBy("cmd_seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_insert = F.col("_valid") & (F.col("action") == "insert") & _non_empty(F.col("status"))
    is_delete = F.col("_valid") & (F.col("action") == "delete") & F.col("referenced").isNull()
    is_advance = F.col("_valid") & (F.col("action") == "advance")
    rows = rows.withColumns({
        "ev": F.when(is_insert, "I").when(is_delete, "D"),
        "adv": is_advance.cast("int"),
    }).withColumns({
        "j": F.row_number().over(w),
        "loc_ev": F.last("ev", ignorenulls=True).over(upto),
        "loc_adv": F.sum("adv").over(upto),
    })
    # Phase 1: stored-or-absent after each command, and the advance count so far.
    rows = _chunk_carry(
        rows,
        {"last_ev": F.max_by("ev", F.when(F.col("ev").isNotNull(), F.col("cmd_seq"))),
         "n_adv": F.sum("adv")},
        {"prev_ev": lambda b: F.last("last_ev", ignorenulls=True).over(b),
         "adv_before": lambda b: F.coalesce(F.sum("n_adv").over(b), F.lit(0))})
    rows = rows.withColumns({
        "exists_after": F.coalesce(F.coalesce(F.col("loc_ev"), F.col("prev_ev")) == "I",
                                   F.col("init_exists")),
        "exists_start": F.coalesce(F.col("prev_ev") == "I", F.col("init_exists")),
        "advances": F.col("adv_before") + F.col("loc_adv"),
    })
    rows = rows.withColumn("exists_before", F.when(F.col("j") == 1, F.col("exists_start"))
                           .otherwise(F.lag("exists_after").over(w)))
    rows = rows.withColumn("eff_insert", (F.col("ev") == "I") & ~F.col("exists_before"))
    rows = rows.withColumns({
        "loc_base": F.last(F.when(F.col("eff_insert"), F.col("status")), ignorenulls=True).over(upto),
        "loc_base_adv": F.last(F.when(F.col("eff_insert"), F.col("advances")), ignorenulls=True).over(upto),
    })
    # Phase 2: status set by the last effective insert (or stored), and advances since then.
    eff_seq = F.when(F.col("eff_insert"), F.col("cmd_seq"))
    rows = _chunk_carry(
        rows.drop("last_ev", "n_adv", "prev_ev", "adv_before"),
        {"last_base": F.max_by("status", eff_seq), "last_base_adv": F.max_by("advances", eff_seq),
         "n_adv2": F.sum("adv")},
        {"carry_base": lambda b: F.last("last_base", ignorenulls=True).over(b),
         "carry_base_adv": lambda b: F.last("last_base_adv", ignorenulls=True).over(b),
         "adv_start": lambda b: F.coalesce(F.sum("n_adv2").over(b), F.lit(0))})

    def status_from(exists, base, base_adv, advances):
        return F.when(exists, F.when((base == "QUEUED") & (advances > base_adv), "DOWNLOADED")
                      .otherwise(base))

    carried_base = F.coalesce(F.col("carry_base"), F.col("stored_status"))
    carried_adv = F.coalesce(F.col("carry_base_adv"), F.lit(0))
    rows = rows.withColumn("status_after", status_from(
        F.col("exists_after"), F.coalesce(F.col("loc_base"), carried_base),
        F.coalesce(F.col("loc_base_adv"), carried_adv), F.col("advances")))
    rows = rows.withColumn("status_before", F.when(F.col("j") == 1, status_from(
        F.col("exists_start"), carried_base, carried_adv, F.col("adv_start")))
        .otherwise(F.lag("status_after").over(w)))
    action = F.col("action")
    before = F.col("exists_before")
    outcome = (F.when(~F.col("_valid"), "invalid_id")
               .when(action == "lookup", F.when(before, "ok").otherwise("not_found"))
               .when(action == "insert",
                     F.when(~_non_empty(F.col("status")), "invalid_status")
                     .when(before, "exists").otherwise("inserted"))
               .when(action == "delete",
                     F.when(~before, "not_found").when(F.col("referenced").isNotNull(), "referenced")
                     .otherwise("deleted"))
               .when(action == "advance",
                     F.when(~before, "not_found")
                     .when(F.col("status_before") == "QUEUED", "advanced").otherwise("unchanged"))
               .otherwise("unknown_action"))
    outcomes = rows.select("cmd_seq", "action", "match_id",
                           F.when(F.col("_valid"), F.col("status_after"))
                           .otherwise(F.when(F.col("init_exists"), F.col("stored_status")))
                           .alias("status"),
                           outcome.alias("outcome"))
    final = (rows.filter(F.col("_valid")).groupBy("match_id")
             .agg(F.max_by("status_after", "cmd_seq").alias("status")))
    untouched = catalog.join(final.select("match_id"), "match_id", "left_anti")
    final_catalog = untouched.unionByName(final.filter(F.col("status").isNotNull()))
    return outcomes, final_catalog


def match_players(catalog: DataFrame, commands: DataFrame, links: DataFrame) -> DataFrame:
    """Players of each looked-up match id: ok with sorted puuids ([] when none), not_found
    for an unknown id, invalid_id for a malformed one."""
    ids = (commands.filter((F.col("action") == "lookup") & F.col("match_id").isNotNull())
           .select("match_id").distinct())
    players = (links.select("match_id", "puuid").join(ids, "match_id", "left_semi").distinct().groupBy("match_id")
               .agg(F.sort_array(F.collect_list("puuid")).alias("linked")))
    joined = ids.join(_stored(catalog), "match_id", "left").join(players, "match_id", "left")
    valid = valid_match_id(F.col("match_id"))
    ok = valid & F.col("stored").isNotNull()
    return joined.select(
        "match_id",
        F.when(ok, F.coalesce(F.col("linked"), F.array().cast("array<string>"))).alias("puuids"),
        F.when(~valid, "invalid_id").when(ok, "ok").otherwise("not_found").alias("outcome"))


def player_matches(players: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each known player's catalogued matches with their status."""
    known = players.select("puuid").distinct()
    return (links.select("puuid", "match_id").distinct()
            .join(known, "puuid", "left_semi")
            .join(catalog.select("match_id", "status"), "match_id")
            .select("puuid", "match_id", "status"))


def refresh_catalog(catalog: DataFrame, history: DataFrame, latest: DataFrame) -> DataFrame:
    """The catalog brought up to date: match_id, status and the players of each match.

    ``latest`` has the latest pair of each processed match. A queued match with a pair becomes
    downloaded; any other stored status stays. Listed ranked matches and processed ones that the catalog lacks
    are added. Players come from the pair's summary and from every match list. Doing it again changes nothing.
    """
    paired = latest.select("match_id", F.lit(True).alias("paired"))
    known = _stored(catalog).select("match_id", "stored_status").join(paired, "match_id", "full")
    matches = known.join(ranked_history(history).select("match_id").distinct(), "match_id", "full")
    status = (F.when(F.col("stored_status").isNull(), F.when(F.col("paired"), "DOWNLOADED").otherwise("QUEUED"))
              .when((F.col("stored_status") == "QUEUED") & F.col("paired"), "DOWNLOADED").otherwise(F.col("stored_status")))
    named = latest.select("match_id", F.explode("summary.participants.puuid").alias("puuid"))
    players = (history.select("match_id", "puuid").unionByName(named).filter("puuid is not null").distinct()
               .groupBy("match_id").agg(F.sort_array(F.collect_list("puuid")).alias("puuids")))
    return matches.filter("match_id is not null").join(players, "match_id", "left").select(
        "match_id", status.alias("status"), F.coalesce("puuids", F.array().cast("array<string>")).alias("puuids"))
