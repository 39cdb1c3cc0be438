"""Game-domain constants and the column expressions built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Server codes in their enum order; the order matters for the binary record encoding.
SERVERS = ["EUW1", "EUN1", "RU", "TR1", "NA1", "BR1", "LA1", "LA2", "KR", "JP1",
           "OC1", "PH2", "SG2", "TH2", "TW2", "VN2"]

# Routing region of each server code.
SERVER_REGION = {
    "EUW1": "europe", "EUN1": "europe", "RU": "europe", "TR1": "europe",
    "NA1": "americas", "BR1": "americas", "LA1": "americas", "LA2": "americas",
    "KR": "asia", "JP1": "asia",
    "OC1": "sea", "PH2": "sea", "SG2": "sea", "TH2": "sea", "TW2": "sea", "VN2": "sea",
}

# Regions with worker queues, in display order; esports is valid for tasks but has no server.
REGIONS = ["europe", "americas", "asia", "sea"]
TASK_REGIONS = REGIONS + ["esports"]

# Work-queue stages in the order a worker drains them.
STAGES = ["riotId", "matchIds", "match"]

# Document types of a downloaded match: the summary and the timeline.
SUMMARY = "POSTMATCH"
TIMELINE = "BYTIME"
DATA_TYPES = [SUMMARY, TIMELINE]

# Download status enum and failure reasons.
STATUSES = ["PROCESSING", "COMPLETED", "FAILED"]
FAILURE_REASONS = ["NOT_FOUND", "RETRIES_EXCEEDED", "NETWORK_ERROR", "TIMEOUT", "UNKNOWN_ERROR"]

# Lane positions; UTILITY players get their own spider-graph axes.
POSITIONS = ["TOP", "JUNGLE", "MID", "BOT", "UTILITY"]

# Ranked solo queue id and match type used when listing a player's matches.
RANKED_SOLO_QUEUE = 420
RANKED_TYPE = "ranked"

# Remote API hosts: a regional host for accounts and matches.
API_HOST = "https://{region}.api.riotgames.com"

# Anchored match-id pattern: server code, underscore, ten ASCII digits, nothing else.
# \z is used because Java's $ also matches before a trailing newline.
MATCH_ID_PATTERN = r"\A(?:" + "|".join(SERVERS) + r")_[0-9]{10}\z"

# Canonical 8-4-4-4-12 hex UUID text, any case.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def region_of(server: Column) -> Column:
    """Region of an exact server code, null for anything else (case and spaces count)."""
    mapping = F.create_map(*[F.lit(x) for kv in SERVER_REGION.items() for x in kv])
    return F.try_element_at(mapping, server)


def queue_of(region: Column, stage: str = "riotId") -> Column:
    """Work-queue name ``<region>-<stage>``; null when the region is null."""
    return F.concat(region, F.lit("-" + stage))


def valid_match_id(match_id: Column) -> Column:
    """True for a well-formed match id; null ids are invalid."""
    return F.coalesce(match_id.rlike(MATCH_ID_PATTERN), F.lit(False))


def server_of_match(match_id: Column) -> Column:
    """Server code of a match id: the text before the first underscore."""
    return F.substring_index(match_id, "_", 1)


def utc_date(epoch_s: Column) -> Column:
    """UTC calendar date of an epoch-seconds column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_s / 86400).cast("int"))


def epoch_of_date(date: Column) -> Column:
    """Epoch second of the UTC midnight starting a date."""
    return F.unix_date(date).cast("bigint") * 86400


def month_label(epoch_s: Column) -> Column:
    """UTC ``yyyy-MM`` of an epoch-seconds column."""
    return F.date_format(utc_date(epoch_s), "yyyy-MM")


def ts_month_label(ts: Column) -> Column:
    """UTC ``yyyy-MM`` of a timestamp column."""
    return month_label(F.unix_seconds(ts))


def month_start_s(epoch_s: Column) -> Column:
    """Epoch second of the UTC month start containing ``epoch_s``."""
    return epoch_of_date(F.trunc(utc_date(epoch_s), "month"))


def season_label(epoch_s: Column) -> Column:
    """UTC ``yyyy-S1`` (Jan-Apr), ``yyyy-S2`` (May-Aug) or ``yyyy-S3`` (Sep-Dec)."""
    d = utc_date(epoch_s)
    season = F.floor((F.month(d) - 1) / 4).cast("int") + 1
    return F.format_string("%04d-S%d", F.year(d), season)
