"""From raw documents to packed training sequences, one stored table per stage.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and returns a table; all but
the last return documents, with the columns that came in. ``run`` writes each result to the shared
folder and reads it again for the next step, so a lost executor never costs more than one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaplex.llm import line_windows, packing, parity_join, repetition, secret_scan
from pentaplex.session import run_dir


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, as long as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    return repetition.keep_good_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    count = "lines_removed" + "_" * max(map(len, docs.columns))  # longer than any column's name
    cut = line_windows.remove_repeated_lines(docs, count_col=count)
    return _measured(cut.filter((F.col(count) == 0) | F.col("text").rlike(r"\S")).drop(count))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return parity_join.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return _measured(secret_scan.mask_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place each document's token ids in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
