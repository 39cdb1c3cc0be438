"""Removing every passage of at least ``LENGTH`` bytes that occurs earlier in the corpus.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts earlier: in a document with a
smaller id, or further up in the same one. Passages are judged on the texts as they came in.

This is prefix doubling. The name of a string of 2h bytes is made from the names of its two halves,
which start h bytes apart, so names for 1, 2, 4, ... bytes and at last for ``LENGTH`` bytes come from a
few passes over a text. Names are 64-bit hashes. Spark sorts (name, position) pairs in two rounds:

1. In every window of ``LENGTH`` bytes one short string is picked by its name alone, so equal windows
   pick the same one. Neighbouring windows mostly share their pick and form a group. Groups are sorted by
   the name of their pick: if no other group has it, none of their windows occurs twice, and they leave.
   A group whose windows are all those of an earlier group is removed as a whole.
2. Groups that share a pick but differ somewhere are sorted again, window by window.

Removed bytes can be parts of characters, so what is left is binary. Null texts count as empty. Rows
with the same id and text are one document: they lose the same bytes. A null id comes before all others.
Texts shorter than ``LENGTH`` bytes stay whole. Long texts are named in pieces, with overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.llm.batches import (SLICE_BYTES, binary_column, cut as cut_rows, flat_bytes, map_texts, ranges,
                                   slices, written)

LENGTH = 100
# Bytes that are named at once.
PIECE = 1 << 20
# A pick that more groups share than this is split: its windows are dealt out by their own names.
MAX_GROUPS = 2000

_BYTES = np.random.default_rng(7).integers(1 << 63, size=256).astype(np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def pair_name(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One name for each pair of names."""
    name = first * _ODD
    name ^= name >> np.uint64(31)
    name += second
    name *= _ODD
    name ^= name >> np.uint64(32)
    return name


def window_names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The names of all strings of ``length`` bytes, those of shorter strings, and how short these are."""
    names, shorter, width = _BYTES[data], _BYTES[data], 1
    while 2 * width <= length:
        shorter, names = names, pair_name(names[:-width], names[width:])
        width *= 2
    last = len(data) - length + 1
    return pair_name(names[:last], names[length - width:][:last]), shorter, max(1, width // 2)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_groups(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, count, pick, name) of each group of windows, for texts cut at ``bounds`` in ``data``.

    ``pick`` is the name of the short string that the windows share, and ``name`` that of all their bytes.
    """
    ends = bounds[1:]
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin:begin + PIECE + length - 1]
        names, short, width = window_names(piece, length)
        index = np.uint64((1 << PIECE.bit_length()) - 1)
        picks = sliding_min((short & ~index) | np.arange(len(short), dtype=np.uint64), length - width + 1)
        # Windows that would reach into the next text don't count.
        near = ends[np.searchsorted(ends, begin, "right"):np.searchsorted(ends, begin + len(piece))] - begin
        change = np.zeros(len(names) + 1, dtype=np.int64)
        np.add.at(change, np.clip(near - length + 1, 0, len(names)), 1)
        np.add.at(change, np.minimum(near, len(names)), -1)
        at = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        if len(at):
            picks = picks[at]
            first = np.flatnonzero(np.concatenate(
                [[True], (picks[1:] != picks[:-1]) | (np.diff(at) > 1)]))
            last = np.append(first[1:], len(at)) - 1
            low, count, pick = at[first], last - first + 1, (picks[first] & index).astype(np.int64)
            shape = (count * length + pick - low).astype(np.uint64)
            yield low + begin, count, short[pick], pair_name(pair_name(names[low], names[at[last]]), shape)


def grouped_windows(docs: DataFrame, length: int) -> DataFrame:
    """The window groups of all texts. Of equal groups in one slice of texts only the first can be
    the corpus's first; the others are ``known`` to repeat and get a pick of their own, so that a
    passage which a third of the corpus holds doesn't gather in one task.
    """

    def group(part: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = flat_bytes(part.column("text"))
        found = [np.concatenate(column) for column in zip(*window_groups(data, bounds, length))] or [
            np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64)]
        start, count, pick, name = found
        row = np.searchsorted(bounds, start, "right") - 1
        keys = part.column("doc").to_numpy()
        by_id = pc.sort_indices(part.select(["id", "doc"]), null_placement="at_start", sort_keys=[
            ("id", "ascending"), ("doc", "ascending")]).to_numpy()
        rank = np.empty(part.num_rows, np.int64)
        rank[by_id] = np.cumsum(np.diff(keys[by_id], prepend=keys[:1]) != 0)
        at = start - bounds[row]
        order = np.lexsort((at, rank[row], name, pick))
        new = np.append(True, (np.diff(pick[order]) != 0) | (np.diff(name[order]) != 0))[:len(order)]
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        known = np.zeros(len(start), bool)
        known[order] = (rank[row[order]] != rank[row[first]]) | (at[order] != at[first])
        spread = pair_name(name, keys.astype(np.uint64)[row] + at.astype(np.uint64))
        taken = pa.array(row)
        return pa.record_batch([
            pa.array(np.where(known, spread, pick).view(np.int64)), pa.array(name.view(np.int64)),
            pa.array(known), part.column("id").take(taken), part.column("doc").take(taken),
            pa.array(at.astype(np.int32)), pa.array(count.astype(np.int32))],
            ["pick", "name", "known", "id", "doc", "at", "n"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_texts(docs, {"id": "id", "doc": "doc", "text": "text"},
                     f"pick bigint, name bigint, known boolean, id {kind}, doc bigint, at int, n int", group)


def group_bytes(docs: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``groups`` listed for each document, a row for each group.

    This takes all columns of ``docs``, so that Spark can use one shuffle of the texts here and where they are cut.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            data, bounds = flat_bytes(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("groups")).to_numpy())
            found, taken = part.column("groups").flatten(), pa.array(row)
            start = found.field("at").to_numpy() + bounds[row]
            size = found.field("n").to_numpy().astype(np.int64) + length - 1
            rows = pa.record_batch([
                part.column("id").take(taken), part.column("doc").take(taken), found.field("pick"),
                found.field("at"), found.field("n"), pa.array(start), pa.array(size)],
                ["id", "doc", "pick", "at", "n", "start", "size"])
            for some in cut_rows(rows, rows.column("size"), SLICE_BYTES):
                start, size = some.column("start").to_numpy(), some.column("size").to_numpy()
                yield pa.record_batch([*some.columns[:5], binary_column(
                    data[ranges(start, size)], np.concatenate([[0], np.cumsum(size)]))], [*some.schema.names[:5], "data"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(groups, "doc").select("id", "doc", "row", "text", "groups").mapInArrow(
        take, f"id {kind}, doc bigint, pick bigint, at int, n int, data binary")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc, windows): where windows of a document start that occur earlier, as (first, number) pairs.

    ``docs`` has the columns ``id``, ``doc`` (a hash of id and text), ``row`` and ``text``.
    """
    same = Window.partitionBy("pick")
    again = F.col("known") | (F.dense_rank().over(Window.partitionBy("pick", "name").orderBy("id", "doc", "at")) > 1)
    sorted_groups = grouped_windows(docs, length).select("pick", "name", "doc", "at", "n", again.alias("again")).select(
        "pick", "doc", "at", "n", "again", F.count("*").over(same).alias("groups"),
        (F.min("name").over(same) != F.max("name").over(same)).alias("differ"))
    # The pick is kept only where windows are still to be compared; 0 stands for a split one.
    pick = F.when(~F.col("again"), F.when(F.col("groups") <= MAX_GROUPS, F.col("pick")).otherwise(0))
    first_round = written(docs.sparkSession, (
        sorted_groups.filter("again or differ").groupBy("doc")
        .agg(F.collect_list(F.struct("at", "n", pick.alias("pick"))).alias("groups"))), "window-groups")

    def piece(at: Column, n: Column) -> Column:
        return F.struct(at.alias("at"), n.alias("n"))

    # Each group travels as its bytes, which are fewer than the names of its windows.
    open_groups = group_bytes(docs, first_round.select("doc", F.filter("groups", lambda g: g.pick.isNotNull()).alias("groups"))
                              .filter(F.size("groups") > 0), length)
    split = F.col("pick") == 0
    data = F.when(split, F.substring("data", F.col("i") + 1, F.lit(length))).otherwise(F.col("data"))
    dealt = (open_groups.withColumn("i", F.explode(F.when(split, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array(F.lit(0)))))
             .select("id", "doc", "pick", (F.col("at") + F.col("i")).alias("at"), F.when(split, 1).otherwise(F.col("n")).alias("n"),
                     data.alias("data"))
             .withColumn("pick", F.when(split, F.xxhash64("data")).otherwise(F.col("pick")))
             .repartition("pick"))
    windows = dealt.select("pick", "id", "doc", "at", "data", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    named = windows.select("pick", "id", "doc", "at", "i",
                           F.xxhash64(F.substring("data", F.col("i") + 1, F.lit(length))).alias("name"))
    later = F.dense_rank().over(Window.partitionBy("pick", "name").orderBy("id", "doc", F.col("at") + F.col("i"))) > 1
    second_round = (named.select("pick", "doc", "at", "i", later.alias("later")).filter("later")
                    .groupBy("pick", "doc", "at").agg(F.collect_list(piece(F.col("at") + F.col("i"), F.lit(1))).alias("windows")))
    whole = F.transform(F.filter("groups", lambda g: g.pick.isNull()), lambda g: piece(g["at"], g["n"]))
    return (first_round.select("doc", whole.alias("windows")).unionByName(second_round.select("doc", "windows"))
            .groupBy("doc").agg(F.flatten(F.collect_list("windows")).alias("windows")))


def cut_bytes(texts: pa.Array, windows: pa.Array, length: int) -> list[pa.Array]:
    """(kept, n_removed, n_spans) of each text without the bytes that its listed windows cover."""
    data, bounds = flat_bytes(texts)
    filled = pc.fill_null(pc.list_value_length(windows), 0).to_numpy(zero_copy_only=False)
    pairs = windows.flatten()
    start = pairs.field("at").to_numpy() + np.repeat(bounds[:-1], filled)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + pairs.field("n").to_numpy() + length - 1, -1)
    gone = np.concatenate([[0], np.cumsum(change[:-1]) > 0]).astype(np.int8)
    first = np.diff(gone) == 1  # a removed run's first byte
    first[bounds[:-1][np.diff(bounds) > 0]] = gone[1:][bounds[:-1][np.diff(bounds) > 0]] > 0
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (gone[1:], first))
    ends = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
    return [binary_column(data[gone[1:] == 0], ends), pa.array(removed), pa.array(spans)]


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs``: the struct ``row`` with their columns, ``kept`` (the bytes that are left),
    ``n_removed`` bytes and ``n_spans``, the number of places they were cut from.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    text, key = F.coalesce(F.col(names[text_col]).cast("string"), F.lit("")), F.col(names[id_col])
    plain = docs.toDF(*names.values()).withColumns({"id": key, "shown": text}).withColumn("doc", F.xxhash64("id", "shown"))
    row = F.struct(*[F.col(n).alias(c) for c, n in names.items() if c != text_col])
    texts = plain.select("id", "doc", row.alias("row"), F.col("shown").alias("text"))
    joined = texts.join(repeated_windows(texts, length), "doc", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            yield pa.record_batch([part.column("row"), part.column("text"), *cut_bytes(
                part.column("text"), part.column("windows"), length)], ["row", "text", "kept", "n_removed", "n_spans"])

    schema = joined.select("row", "text").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    # All columns of ``texts`` are taken, as in ``group_bytes``: one shuffle of the texts serves both.
    return joined.select("id", "doc", "row", "text", "windows").mapInArrow(cut, schema)
