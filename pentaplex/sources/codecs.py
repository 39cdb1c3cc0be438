"""Encoding framed messages, and the binary record body of download requests, as columns.

A framed message is byte 0x00, the schema id as four big-endian bytes, then the record body:
strings are a zigzag varint byte length and UTF-8 bytes, an enum is the zigzag varint of its
symbol index, and a nullable string is the varint union branch (0 null, 1 string) followed by
the string. Encoding is a plain column expression, so it runs in the JVM. ``records`` decodes messages and
encodes records of any other type.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaplex.functions.domain import SERVERS

MAX_VARINT_BYTES = 10

# The record type of a download request, as it is registered.
REQUEST_SCHEMA = json.dumps({"type": "record", "name": "StartDownload", "fields": [
    {"name": "riotId", "type": "string"},
    {"name": "server", "type": {"type": "enum", "name": "Server", "symbols": SERVERS}},
    {"name": "userId", "type": "string"}, {"name": "puuid", "type": ["null", "string"]}]})


def _shr(x: Column, bits: Column) -> Column:
    return F.call_function("shiftright", x, bits)


def _shl(x: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", x, bits)


def varint(v: Column) -> Column:
    """Varint bytes (7 bits per byte, low group first) of a bigint column, taken as unsigned."""
    x = v.cast("bigint")
    groups = F.lit(1)
    for k in range(1, MAX_VARINT_BYTES - 1):
        groups = groups + (x >= F.lit(1 << (7 * k))).cast("int")
    groups = F.when(x < 0, MAX_VARINT_BYTES).otherwise(groups)

    def byte(i: Column) -> Column:
        low7 = F.call_function("shiftrightunsigned", x, i * 7).bitwiseAND(F.lit(127))
        return low7.bitwiseOR(F.when(i < groups - 1, F.lit(128)).otherwise(F.lit(0)))

    text = F.aggregate(F.sequence(F.lit(0), groups - 1), F.lit(""),
                       lambda acc, i: F.concat(acc, F.lpad(F.hex(byte(i)), 2, "0")))
    return F.unhex(text)


def zigzag(n: Column) -> Column:
    """Zigzag form of a long: (n << 1) xor (n >> 63)."""
    x = n.cast("bigint")
    return _shl(x, F.lit(1)).bitwiseXOR(_shr(x, F.lit(63)))


def avro_bytes(raw: Column) -> Column:
    """Bytes with their length in front."""
    return F.concat(varint(zigzag(F.octet_length(raw))), raw)


def avro_string(s: Column) -> Column:
    """Length-prefixed UTF-8 bytes of a string."""
    return avro_bytes(F.encode(s, "UTF-8"))


def server_index(server: Column) -> Column:
    """0-based index of an exact server symbol, null when it is not in the enum."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SERVERS]), server)
    return F.when(pos > 0, (pos - 1).cast("bigint"))


def frame(schema_id: Column, body: Column) -> Column:
    """Magic byte, four-byte big-endian schema id, body."""
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(schema_id.cast("bigint")), 8, "0")),
                    body)


def request_body(riot_id: Column, server: Column, user_id: Column, puuid: Column) -> Column:
    """Binary body of a request record; null when the server is not an enum symbol."""
    branch = F.when(puuid.isNull(), F.unhex(F.lit("00"))) \
        .otherwise(F.concat(F.unhex(F.lit("02")), avro_string(puuid)))
    index = server_index(server)
    return F.when(index.isNotNull(), F.concat(avro_string(riot_id), varint(zigzag(index)),
                                              avro_string(user_id), branch))


def encode_requests(requests: DataFrame, schema_id: int = 1) -> DataFrame:
    """seq, framed value, and reason: null, or 'unknown_symbol' for a server outside the enum."""
    body = request_body(F.col("riot_id"), F.col("server"), F.col("user_id"), F.col("puuid"))
    return requests.select("seq", frame(F.lit(schema_id), body).alias("value"),
                           F.when(body.isNull(), "unknown_symbol").alias("reason"))
