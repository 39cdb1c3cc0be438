"""Dump recovery against a direct line-by-line reading in Python."""

import json
import re

import duckdb
import pytest

from pentaplex.plans import recovery_queries as rq


def lines_of(data_dir):
    return duckdb.connect().execute(
        f"select file_name, line_no, line from '{data_dir}/dump_lines.parquet'").fetchall()


def as_object(raw):
    try:
        text = raw.decode("utf-8")
        value = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def utf16_of(text):
    try:
        return text.encode("latin-1").decode("utf-16")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return None


def is_str(v):
    return isinstance(v, str)


FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_archive(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {}
    for f, n, raw in lines_of(data_dir):
        obj = as_object(bytes(raw))
        if obj is None or "data" in obj or not all(is_str(obj.get(k)) for k in ("matchId", "POSTMATCH", "BYTIME")):
            continue
        p, b = utf16_of(obj["POSTMATCH"]), utf16_of(obj["BYTIME"])
        ok = p is not None and b is not None
        want[(f, n)] = (obj["matchId"], p if ok else None, b if ok else None, None if ok else "undecodable")
    got = {(r.file_name, r.line_no): (r.match_id, r.postmatch, r.bytime, r.reason)
           for r in rq.decode_archive(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_mixed_dump(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    want = {}
    for f, n, raw in lines_of(data_dir):
        obj = as_object(bytes(raw).strip())
        if obj is None:
            want[(f, n)] = ("invalid", None)
            continue
        mid = obj.get("matchId")
        mid = mid if mid is None or isinstance(mid, str) else json.dumps(mid)
        if "data" in obj:
            kind = "game"
        elif is_str(obj.get("POSTMATCH")) and is_str(obj.get("BYTIME")) and \
                utf16_of(obj["POSTMATCH"]) is not None and utf16_of(obj["BYTIME"]) is not None:
            kind = "archive"
        else:
            kind = "invalid"
        want[(f, n)] = (kind, mid)
    got = {(r.file_name, r.line_no): (r.kind, r.match_id)
           for r in rq.split_mixed_dump(spark, data_dir, str(tmp_path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_raw_lines(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {}
    for f, n, raw in lines_of(data_dir):
        raw = bytes(raw)
        marked = b"POSTMATCH" in raw or b"BYTIME" in raw
        want[(f, n)] = (marked, None if marked else raw.decode("utf-8", "replace"))
    got = {(r.file_name, r.line_no): (r.marked, r.text) for r in rq.split_raw_lines(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_payloads(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {}
    for f, n, raw in lines_of(data_dir):
        obj = as_object(bytes(raw))
        if obj is None:
            continue
        v = obj.get("data")
        want[(f, n)] = v if v is None or isinstance(v, str) else json.loads(json.dumps(v))
    got = {}
    for r in rq.extract_payloads(spark, data_dir).collect():
        key = (r.file_name, r.line_no)
        got[key] = json.loads(r.data) if isinstance(want.get(key), (dict, list)) else r.data
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_number_lines(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {}
    for f, n, raw in lines_of(data_dir):
        if not f.endswith(".txt"):
            continue
        text = bytes(raw).decode("utf-8", "replace").strip()
        if text:
            want[f"{f[:-4]}_line_{n}"] = text
    got = {r.name: r.line for r in rq.number_lines(spark, data_dir).collect()}
    assert got == want


def test_archive_text_round_trip(spark):
    from pyspark.sql import functions as F
    from pentaplex.operators.recovery import decode_utf16_latin1

    # Made-up archive bytes: "{}" as UTF-16 with a little-endian mark, and a lone surrogate.
    rows = [("ÿþ{\u0000}\u0000",), ("ÿþ\u0000Ø",), ("Ā",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(decode_utf16_latin1(F.col("t"))).collect()]
    assert got == ["{}", None, None]


def test_read_dump_files_counts_blank_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"a\n\nb")
    (tmp_path / "skip.log").write_bytes(b"x")
    from pentaplex.operators.recovery import number_lines

    lines = rq.read_dump_files(spark, str(tmp_path))
    got = sorted((r.name, r.line) for r in number_lines(lines).collect())
    assert got == [("a_line_1", "a"), ("a_line_3", "b")]
    assert re.match(r"a_line_\d", got[0][0])
