"""Packing token ids into training sequences of a fixed length.

Each task keeps a fixed number of windows open. A document's full windows are cut off first; what
is left goes whole into the open window that it fills best. If none has room, the fullest window
is closed and a new one opened. The windows still open at the end of a task are merged in
groups of tasks, again by best fit.

A document is its text's ids followed by an end id, so an empty or null text is one id long and
no row is lost. Repeated rows are packed once each.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaplex.llm.batches import slices, written
from pentaplex.llm.word_ids import vocabulary, word_ids

OPEN_WINDOWS = 64
# Tasks whose open windows are merged together: at most 64 * 64 windows in a group.
MERGED_TASKS = 64

PIECE = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
         "offset bigint, task int, open boolean")


class Windows:
    """A fixed number of open windows; ``closed`` collects the rows of those that are done."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.room: list[tuple[int, int]] = []  # (free places, window), ascending
        self.rows: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []

    def _new(self) -> int:
        self.next_id += 1
        self.rows[self.next_id] = []
        return self.next_id

    def _close(self, window: int) -> None:
        self.closed += self.rows.pop(window)

    def place(self, doc: object, ids: memoryview, tokens: int) -> None:
        """Place one document, given as its packed ids."""
        start = 0
        while tokens - start >= self.length:
            window = self._new()
            self._add(window, doc, ids, start, self.length, tokens, 0)
            self._close(window)
            start += self.length
        if (left := tokens - start) == 0:
            return
        best = bisect_left(self.room, (left, 0))
        if best < len(self.room):
            free, window = self.room.pop(best)
        else:
            if len(self.room) == self.most:
                self._close(self.room.pop(0)[1])
            free, window = self.length, self._new()
        self._add(window, doc, ids, start, left, tokens, self.length - free)
        if free > left:
            insort(self.room, (free - left, window))
        else:
            self._close(window)

    def _add(self, window: int, doc: object, ids: memoryview, start: int, length: int, tokens: int,
             offset: int) -> None:
        crc = zlib.crc32(ids[4 * start:4 * (start + length)])
        self.rows[window].append((doc, start, length, crc, tokens, window, offset))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = 2048,
                   end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, its ``start`` and ``length`` among the document's ids, the
    ``ids_crc32`` of those ids, the document's length ``doc_tokens``, and its place: ``offset`` in
    the sequence ``sequence_id``.
    """
    spark = docs.sparkSession
    spec = vocabulary(spark, tokenizer_path)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc {kind}, {PIECE}"
    narrow = docs.select(F.col(f"`{id_col}`").alias("doc"),
                         F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        windows, kinds = Windows(length, OPEN_WINDOWS, task << 32), None
        for batch in batches:
            kinds = batch.schema.field("doc").type
            for part in slices(batch):
                ids, bounds = word_ids(spec.value).of_texts(part.column("text"), end_id)
                data, ends = memoryview(ids.tobytes()), bounds.tolist()
                for doc, a, b in zip(part.column("doc").to_pylist(), ends, ends[1:]):
                    windows.place(doc, data[4 * a:4 * b], b - a)
                yield rows(windows.closed, task, False, kinds)
                windows.closed = []
        if kinds is not None:
            yield rows([row for kept in windows.rows.values() for row in kept], task, True, kinds)

    pieces = written(spark, narrow.mapInArrow(pack, schema), "packed-pieces")
    moved = merge_windows(pieces.filter("open"), length)
    return (pieces.join(moved, "sequence_id", "left")
            .select(F.col("doc").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    F.coalesce("host", "sequence_id").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")))


def rows(placed: list[tuple], task: int, left_open: bool, doc_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*placed)) or [()] * 7
    return pa.record_batch([
        pa.array(columns[0], doc_type), *[pa.array(c, pa.int64()) for c in columns[1:]],
        pa.array([task] * len(placed), pa.int32()), pa.array([left_open] * len(placed), pa.bool_())],
        ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "task", "open"])


def merge_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Where each window that was left open goes: its ``host`` sequence, and by how much its pieces
    ``shift`` there. Largest windows choose first.
    """
    used = (pieces.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max("task").alias("task"))
            .withColumn("batch", F.floor(F.col("task") / MERGED_TASKS)))

    def merge(windows: pd.DataFrame) -> pd.DataFrame:
        room: list[tuple[int, int]] = []
        moved = []
        for window, size in windows.sort_values(["used", "sequence_id"], ascending=[False, True])[
                ["sequence_id", "used"]].itertuples(index=False):
            best = bisect_left(room, (size, 0))
            free, host = room.pop(best) if best < len(room) else (length, window)
            moved.append((window, host, length - free))
            insort(room, (free - size, host))
        return pd.DataFrame(moved, columns=["sequence_id", "host", "shift"])

    return used.groupBy("batch").applyInPandas(merge, "sequence_id bigint, host bigint, shift bigint")
