"""Recovery of damaged dump files, one row per dump line (file_name, line_no, line bytes).

Archive records hold UTF-16 JSON whose bytes were written out as Latin-1 characters; they are
restored by mapping characters back to bytes and decoding with the byte-order mark. Inputs are
checked before decoding, because Spark's charset functions raise on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaplex.functions.json import is_json_object

# Latin-1 text: every character maps to one byte. Repeats here are possessive: without a way back,
# the pattern needs no stack, however long the document.
_LATIN1 = r"\A[\x{00}-\x{FF}]*+\z"
# Well-formed little-endian UTF-16 code units as Latin-1 characters (lo, hi).
_UTF16LE = (r"\A(?:[\x{00}-\x{FF}][\x{00}-\x{D7}\x{E0}-\x{FF}]"
            r"|[\x{00}-\x{FF}][\x{D8}-\x{DB}][\x{00}-\x{FF}][\x{DC}-\x{DF}])*+\z")
# Well-formed big-endian UTF-16 code units (hi, lo).
_UTF16BE = (r"\A(?:[\x{00}-\x{D7}\x{E0}-\x{FF}][\x{00}-\x{FF}]"
            r"|[\x{D8}-\x{DB}][\x{00}-\x{FF}][\x{DC}-\x{DF}][\x{00}-\x{FF}])*+\z")
_LE_MARK = "\u00ff\u00fe"
_BE_MARK = "\u00fe\u00ff"
# Unicode white space plus the separators Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}\x{85}\x{A0}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}]+$"


def utf8_text(line: Column) -> Column:
    """The line's bytes as text when they are valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(line.cast("string")), line.cast("string"))


def repaired_text(line: Column) -> Column:
    """The bytes decoded as UTF-8, each maximal invalid subpart replaced by U+FFFD."""
    return F.make_valid_utf8(line.cast("string"))


def decodable_utf16(latin1: Column) -> Column:
    """True when Latin-1 characters spell well-formed UTF-16 bytes (mark optional)."""
    be = latin1.startswith(_BE_MARK)
    body = F.when(latin1.startswith(_LE_MARK) | be, F.substr(latin1, F.lit(3))).otherwise(latin1)
    units_ok = F.when(be, body.rlike(_UTF16BE)).otherwise(body.rlike(_UTF16LE))
    return F.coalesce(latin1.rlike(_LATIN1) & units_ok, F.lit(False))


def decode_utf16_latin1(latin1: Column) -> Column:
    """Text of UTF-16 bytes that were written as Latin-1 characters; null when undecodable."""
    be = latin1.startswith(_BE_MARK)
    body = F.when(latin1.startswith(_LE_MARK) | be, F.substr(latin1, F.lit(3))).otherwise(latin1)
    raw = F.encode(body, "ISO-8859-1")
    return F.when(decodable_utf16(latin1),
                  F.when(be, F.decode(raw, "UTF-16BE")).otherwise(F.decode(raw, "UTF-16LE")))


def _objects(lines: DataFrame) -> DataFrame:
    text = utf8_text(F.col("line"))
    return lines.select("file_name", "line_no", "line", text.alias("text")).withColumn(
        "is_object", F.coalesce(F.col("text").isNotNull() & is_json_object(F.col("text")),
                                F.lit(False)))


def _string_field(v: Column, name: str) -> Column:
    """The string value of a top-level key of a parsed JSON value, null if absent or not a string."""
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _archive_fields(df: DataFrame) -> DataFrame:
    v = F.when(F.col("is_object"), F.try_parse_json(F.col("text")))
    keys = F.when(F.col("is_object"), F.json_object_keys(F.col("text")))
    return df.withColumns({
        "has_data": F.coalesce(F.array_contains(keys, "data"), F.lit(False)),
        "match_id_s": _string_field(v, "matchId"),
        "postmatch_l1": _string_field(v, "POSTMATCH"),
        "bytime_l1": _string_field(v, "BYTIME"),
        "match_id_any": F.when(F.col("is_object"), F.get_json_object(F.col("text"), "$.matchId")),
    })


def decode_archive(lines: DataFrame) -> DataFrame:
    """Archive lines restored: match_id, postmatch and bytime texts, or reason 'undecodable'."""
    rows = _archive_fields(_objects(lines))
    candidates = rows.filter(F.col("match_id_s").isNotNull() & F.col("postmatch_l1").isNotNull()
                             & F.col("bytime_l1").isNotNull() & ~F.col("has_data"))
    ok = decodable_utf16(F.col("postmatch_l1")) & decodable_utf16(F.col("bytime_l1"))
    return candidates.select(
        "file_name", "line_no", F.col("match_id_s").alias("match_id"),
        F.when(ok, decode_utf16_latin1(F.col("postmatch_l1"))).alias("postmatch"),
        F.when(ok, decode_utf16_latin1(F.col("bytime_l1"))).alias("bytime"),
        F.when(~ok, "undecodable").alias("reason"))


def split_mixed_dump(lines: DataFrame) -> DataFrame:
    """kind of every line: game (a JSON object with a data key), archive (decodable
    POSTMATCH and BYTIME strings) or invalid; match_id from any JSON object.

    ``text`` is the line itself, with invalid UTF-8 repaired. An archive line's restored documents
    are in ``postmatch`` and ``bytime``."""
    rows = _archive_fields(_objects(lines))
    archive = (F.col("postmatch_l1").isNotNull() & F.col("bytime_l1").isNotNull()
               & decodable_utf16(F.col("postmatch_l1")) & decodable_utf16(F.col("bytime_l1")))
    kind = (F.when(~F.col("is_object"), "invalid").when(F.col("has_data"), "game")
            .when(archive, "archive").otherwise("invalid"))
    restored = {name: F.when(F.col("kind") == "archive", decode_utf16_latin1(F.col(f"{name}_l1")))
                for name in ("postmatch", "bytime")}
    return rows.withColumn("kind", kind).select(
        "file_name", "line_no", "kind", F.col("match_id_any").alias("match_id"),
        repaired_text(F.col("line")).alias("text"), *[c.alias(n) for n, c in restored.items()])


def split_raw_lines(lines: DataFrame) -> DataFrame:
    """Marked lines (bytes mention POSTMATCH or BYTIME) apart from plain lines, whose text is
    repaired UTF-8."""
    raw = F.decode(F.col("line"), "ISO-8859-1")
    marked = raw.contains("POSTMATCH") | raw.contains("BYTIME")
    return lines.select("file_name", "line_no", marked.alias("marked"),
                        F.when(~marked, repaired_text(F.col("line"))).alias("text"))


def extract_payloads(lines: DataFrame) -> DataFrame:
    """The top-level data field of every line that is one JSON object (text, or null)."""
    rows = _objects(lines).filter("is_object")
    return rows.select("file_name", "line_no", F.get_json_object("text", "$.data").alias("data"))


def number_lines(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Non-blank trimmed lines of ``*.txt`` files named ``<stem>_line_<line_no>``."""
    rows = lines.filter(F.col("file_name").endswith(suffix))
    stem = F.expr(f"substring(file_name, 1, char_length(file_name) - {len(suffix)})")
    text = F.regexp_replace(repaired_text(F.col("line")), _EDGE_SPACE, "")
    return (rows.select(F.concat(stem, F.lit("_line_"), F.col("line_no").cast("string")).alias("name"),
                        text.alias("line"))
            .filter(F.col("line") != ""))
