"""Shared steps of the text operators: running a function over Arrow batches, splitting a batch
of texts into words, and writing an intermediate table to the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaplex.session import run_dir

# Texts are worked through in slices of about this many bytes, so that a batch of very long
# texts needs no more memory than a batch of short ones.
SLICE_BYTES = 4 << 20
# Spark's setting that removes a query's shuffle files as soon as it has ended.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_texts(docs: DataFrame, columns: dict[str, str], schema: str,
              function: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch]) -> DataFrame:
    """Run ``function`` over Arrow slices of ``docs``, reading only the named columns.

    ``columns`` maps the name that ``function`` sees to a column of ``docs``. One of them is
    ``text``: null texts arrive as empty ones.
    """
    narrow = docs.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
    narrow = narrow.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                made = function(part)
                yield from made.to_batches() if isinstance(made, pa.Table) else [made]

    return narrow.mapInArrow(run, schema)


def map_rows(docs: DataFrame, text_col: str, made: str,
             function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` as a struct column ``row``, and beside it ``made``: what ``function`` makes of the
    texts, of the given type. Null texts stay null. Columns travel under plain numbered names, so
    their own names can't clash.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_col)
    plain = docs.toDF(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield pa.record_batch([*part.columns, function(part.column(at))], [*names, "made"])

    return plain.mapInArrow(run, StructType([*plain.schema.fields, *StructType.fromDDL(f"made {made}").fields])).select(
        F.struct(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)]).alias("row"), "made")


def replace_column(docs: DataFrame, text_col: str,
                   function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with the strings of one column replaced by what ``function`` makes of them."""
    changed = map_rows(docs, text_col, "string", function)
    return changed.select(*[F.col("made").alias(c) if c == text_col else F.col(f"row.`{c}`")
                            for c in docs.columns])


def slices(batch: pa.RecordBatch, text: int | str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``SLICE_BYTES``."""
    yield from cut(batch, pc.fill_null(pc.binary_length(batch.column(text)), 0), SLICE_BYTES)


def cut(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose sizes add up to about ``most``; an empty one stays."""
    if batch.num_rows == 0:
        yield batch
        return
    part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns each text's first word position (one more entry than texts), every word's index in
    the distinct words, and the distinct words.
    """
    cut = pc.ascii_split_whitespace(texts)
    words, bounds = cut.flatten(), np.concatenate(
        [[0], np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False), dtype=np.int64)])
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        before = np.concatenate([[0], np.cumsum(filled, dtype=np.int64)])
        words, bounds = words.filter(pa.array(filled)), before[bounds]
    coded = words.dictionary_encode()
    return bounds, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every range, one after the other."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, one after the other, and where each row's start."""
    wide = column.cast(pa.large_binary())
    bounds = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:][:len(wide) + 1]
    return np.frombuffer(wide.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def binary_column(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """A binary column whose values lie one after the other in ``data``, cut at ``bounds``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds, dtype=np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def written(spark: SparkSession, df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    This pins results that later steps use more than once and cuts their lineage, so a lost
    executor costs a reread and not a second run of what came before. Shuffle files of the write go
    when it ends; else they would stay on disk beside those of later steps until the driver collects garbage.
    """
    path = run_dir(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
