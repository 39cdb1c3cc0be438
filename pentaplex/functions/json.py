"""JSON checks and the declared payload schemas of match documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

# A marker appended after a document so that trailing text cannot hide behind a parser that
# stops at the end of the first value.
_END_MARK = "end-of-document"

# Declared fields of a summary (POSTMATCH) document; everything else is dropped on reduction.
PARTICIPANT_FIELDS = [
    ("slot", "INT"), ("puuid", "STRING"), ("team", "INT"), ("position", "STRING"),
    ("champion_id", "INT"), ("kills", "INT"), ("deaths", "INT"), ("assists", "INT"),
    ("damage", "INT"), ("building_damage", "INT"), ("elite_damage", "INT"),
    ("buildings", "INT"), ("building_assists", "INT"), ("elite_kills", "INT"),
    ("elite_assists", "INT"), ("minions", "INT"), ("minions_conceded", "INT"),
    ("vision", "INT"), ("level", "INT"), ("dead_s", "INT"), ("gold_earned", "INT"),
    ("gold_spent", "INT"), ("legendary_items", "INT"), ("items", "ARRAY<INT>"),
]
TEAM_FIELDS = [("team", "INT"), ("opened_lanes", "INT"), ("dragons", "INT"),
               ("void_monsters", "INT")]


def _struct(fields):
    return "STRUCT<" + ", ".join(f"{n}: {t}" for n, t in fields) + ">"


SUMMARY_SCHEMA = ("started_s BIGINT, duration_s INT, queue_id INT, winning_team INT, "
                  f"participants ARRAY<{_struct(PARTICIPANT_FIELDS)}>, "
                  f"teams ARRAY<{_struct(TEAM_FIELDS)}>")

# The part of a summary that says how each player did.
RESULT_SCHEMA = ("started_s BIGINT, winning_team INT, participants ARRAY<"
                 + _struct([f for f in PARTICIPANT_FIELDS if f[0] in ("puuid", "team", "kills", "deaths", "assists")]) + ">")

# Declared fields of a timeline (BYTIME) document: the gold frames.
TIMELINE_SCHEMA = "frames ARRAY<STRUCT<second: INT, gold: ARRAY<INT>>>"


def is_json_object(text: Column) -> Column:
    """True when ``text`` as a whole is one JSON object, white space allowed around it.

    The text is wrapped as ``[text, mark]``; it is one whole value exactly when that parses
    strictly and the mark is its second element. Truncated text, trailing text, a second value, single
    quotes and raw control characters all fail. An object may repeat a key.
    """
    trimmed = F.trim(text, F.lit(JSON_SPACE))
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.get(F.from_json(wrapped, "array<string>", strict), F.lit(1))
    return F.coalesce(
        trimmed.startswith("{") & trimmed.endswith("}") & (mark == _END_MARK),
        F.lit(False),
    )


def parse_summary(text: Column) -> Column:
    """Summary document reduced to its declared fields."""
    return F.from_json(text, SUMMARY_SCHEMA)


def parse_timeline(text: Column) -> Column:
    """Timeline document reduced to its declared fields."""
    return F.from_json(text, TIMELINE_SCHEMA)
