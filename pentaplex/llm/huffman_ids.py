"""A compact table of token ids: canonical length-limited Huffman codes from corpus-wide counts.

``write_ids`` writes documents in ascending id order, one byte-aligned bit block each. Every
``CHECKPOINT`` ids the block notes its bit offset, so ``read_ids`` decodes all those stretches
side by side with one lookup table, and a reader can start in the middle of a document.

Layout of a written folder, all in parquet:

- ``codes``: ``id`` and ``bits``, the code length of each id that occurs. Codes are canonical:
  numbered in order of length, then id.
- ``blocks``: ``part`` and ``part_start`` (the file's place in the order, and the ids before this
  document in it), the document's id, ``n_tokens``, ``checkpoints`` (bit offsets) and ``data``.

Documents without ids are kept with an empty block. Rows that share a document id stay separate
rows; they lie next to each other in no fixed order. Null document ids come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pentaplex.llm.batches import binary_column, cut, flat_bytes, map_texts, ranges, written
from pentaplex.llm.word_ids import vocabulary, word_ids

CHECKPOINT = 256
MAX_BITS = 16
# Ids that are encoded or decoded at once; about 100 MB of working memory.
SLICE_IDS = 1 << 20


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``ids``: those of its whole text (null: none), then ``end_id``, as one binary value
    of little-endian unsigned 32-bit integers.
    """
    spec = vocabulary(docs.sparkSession, tokenizer_path)

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = word_ids(spec.value).of_texts(part.column("text"), end_id)
        return pa.record_batch([part.column("id"), binary_column(ids.astype("<u4"), 4 * bounds)], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col}, f"`{id_col}` {kind}, ids binary", encode)


def flat_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, one after the other, and where each row's start."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)
    return values[bounds[0]:bounds[-1]], bounds - bounds[0]


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the corpus, summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.bincount(flat_bytes(batch.column("ids"))[0].view("<u4"))
            if len(seen) > len(total):
                seen, total = total, seen
            total[:len(seen)] += seen
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found.astype(np.int32)), pa.array(total[found])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id int, n bigint").groupBy("id").agg(
        F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """The best code lengths of at most ``most`` bits for symbols with these (positive) counts.

    This is the package-merge method: pair up the cheapest items ``most - 1`` times, each time
    among the symbols themselves, then count how often each symbol was taken.
    """
    n = len(counts)
    if n > 1 << most:
        raise ValueError(f"{n} symbols need codes of more than {most} bits")
    if n < 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    items, is_symbol = weights, [np.ones(n, dtype=bool)]
    for _ in range(most - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        by_weight = np.argsort(both, kind="stable")
        items = both[by_weight]
        is_symbol.append(by_weight < n)
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * n - 2
    for flags in reversed(is_symbol):
        symbols = int(flags[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The code of each id: consecutive numbers by (length, id), widened when the length grows."""
    codes, code, last = np.zeros(len(ids), dtype=np.uint64), 0, 0
    for k in np.lexsort((ids, lengths)):
        code <<= int(lengths[k]) - last
        last = int(lengths[k])
        codes[k] = code
        code += 1
    return codes


class Codes:
    """Encoding and decoding tables of one id set."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        codes = canonical_codes(ids, lengths)
        size = int(ids.max(initial=-1)) + 1
        self.bits, self.codes = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self.bits[ids], self.codes[ids] = lengths, codes
        self.most = int(lengths.max(initial=1))
        order = np.argsort(codes << (self.most - lengths).astype(np.uint64))
        spans = 1 << (self.most - lengths[order])
        free = (1 << self.most) - int(spans.sum())
        self.id_at = np.append(np.repeat(ids[order], spans), np.zeros(free, np.int64)).astype(np.int32)
        self.bits_at = np.append(np.repeat(lengths[order], spans), np.ones(free, np.int64))

    def encode(self, ids: np.ndarray, bounds: np.ndarray):
        """(bytes, byte bounds, checkpoints, checkpoint bounds) of rows of ids."""
        bits = self.bits[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        sizes = (np.diff(ends[bounds]) + 7) // 8
        byte_bounds = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.diff(bounds)
        at = ends[:-1] + np.repeat(8 * byte_bounds[:-1] - ends[bounds[:-1]], counts)
        words = np.zeros(int(byte_bounds[-1]) // 8 + 2, dtype=np.uint64)
        if len(ids):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            high = self.codes[ids] << (64 - bits).astype(np.uint64)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[starts]] = np.bitwise_or.reduceat(high >> shift, starts)
            over = np.flatnonzero((at & 63) + bits > 64)
            words[word[over] + 1] |= high[over] << (np.uint64(64) - shift[over])
        marks = -(-counts // CHECKPOINT)
        mark_bounds = np.concatenate([[0], np.cumsum(marks)])
        first = ranges(np.zeros(len(marks), np.int64), marks) * CHECKPOINT + np.repeat(bounds[:-1], marks)
        offsets = at[first] - np.repeat(8 * byte_bounds[:-1], marks)
        return words.byteswap().tobytes()[:int(byte_bounds[-1])], byte_bounds, offsets, mark_bounds

    def decode(self, data: np.ndarray, byte_bounds: np.ndarray, counts: np.ndarray,
               marks: np.ndarray, mark_bounds: np.ndarray) -> np.ndarray:
        """The ids of all rows: one lane per checkpoint, one table lookup per lane and step."""
        padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        lanes = np.diff(mark_bounds)
        nth = ranges(np.zeros(len(lanes), np.int64), lanes) * CHECKPOINT
        left = np.minimum(np.repeat(counts, lanes) - nth, CHECKPOINT)
        to = np.repeat(np.cumsum(counts) - counts, lanes) + nth
        at = marks + np.repeat(8 * byte_bounds[:-1], lanes)
        longest = np.argsort(-left, kind="stable")
        left, to, at = left[longest], to[longest], at[longest]
        out = np.empty(int(counts.sum()), dtype=np.int32)
        active = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), side="left")
        for step, n in enumerate(active):
            at = at[:n]
            found = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.most)
            out[to[:n] + step] = self.id_at[found]
            at = at + self.bits_at[found]
        return out


def write_ids(tokens: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the ``ids`` of all documents to the new folder ``path``, by ascending ``id_col``.

    The ids are packed as ``encode_texts`` does it. ``tokens`` is read twice, so it should be a stored table.
    """
    spark = tokens.sparkSession
    counts = id_counts(tokens).toPandas()  # one row per id of the vocabulary at most
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n)
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id int, bits int").coalesce(
        1).write.parquet(os.path.join(path, "codes"))
    codes = spark.sparkContext.broadcast(Codes(ids, lengths))
    kind = tokens.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches
                      for part in cut(whole, pc.binary_length(whole.column("ids")), 4 * SLICE_IDS)):
            flat, starts = flat_bytes(batch.column("ids"))
            bounds = starts // 4
            data, ends, marks, mark_bounds = codes.value.encode(flat.view("<u4"), bounds)
            yield pa.record_batch([
                batch.column("id"), pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(pa.array(mark_bounds.astype(np.int32)), pa.array(marks)),
                binary_column(data, ends)], ["id", "n_tokens", "checkpoints", "data"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.record_batch([pa.array(np.full(len(counts), part, np.int32)), pa.array(starts),
                                   *batch.columns], ["part", "part_start", *batch.schema.names])

    columns = f"id {kind}, n_tokens bigint, checkpoints array<bigint>, data binary"
    # Stored, because finding the borders of the ranges reads the blocks once more.
    blocks = written(spark, tokens.select(F.col(f"`{id_col}`").alias("id"), F.coalesce("ids", F.lit(b"")).alias("ids"))
                     .mapInArrow(encode, columns), "id-blocks")
    (blocks.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(place, f"part int, part_start bigint, {columns}")
     .withColumnRenamed("id", id_col)
     .write.parquet(os.path.join(path, "blocks")))


def read_ids(spark: SparkSession, path: str, id_col: str = "doc_id",
             with_ids: bool = True) -> DataFrame:
    """Decode a folder of ``write_ids``: each document's ``start`` (the ids of all documents before
    it), ``n_tokens``, ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers, and
    the ``ids`` themselves unless ``with_ids`` is off.
    """
    table = spark.read.parquet(os.path.join(path, "codes")).toPandas()
    codes = spark.sparkContext.broadcast(
        Codes(table["id"].to_numpy(np.int64), table["bits"].to_numpy(np.int64)))
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row per written file: small beside the files whatever their number.
    placed = blocks.join(F.broadcast(starts), "part").select(
        F.col(f"`{id_col}`").alias("id"), (F.col("before") + F.col("part_start")).alias("start"),
        "n_tokens", "checkpoints", "data")
    kind = blocks.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in cut(whole, whole.column("n_tokens"), SLICE_IDS)):
            data, ends = flat_bytes(batch.column("data"))
            counts = batch.column("n_tokens").to_numpy()
            ids = codes.value.decode(data, ends, counts, *flat_ids(batch.column("checkpoints")))
            bounds = np.concatenate([[0], np.cumsum(counts)])
            packed = memoryview(ids.astype("<u4").tobytes())
            crcs = [zlib.crc32(packed[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [*batch.columns[:3], pa.array(crcs, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)))
            yield pa.record_batch(columns, names)

    names = ["id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    return placed.mapInArrow(decode, f"id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
                             + ", ids array<int>" * with_ids).withColumnRenamed("id", id_col)
