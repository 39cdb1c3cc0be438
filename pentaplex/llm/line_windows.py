"""Removing passages that repeat across documents, by overlapping windows of three lines.

Every run of three lines with text gets one hash. A window that occurs more than once in the corpus
stays where it comes first, in order of document id and line, and the lines of its later
occurrences are removed. Windows overlap, so a long passage goes as a whole: a line goes if any
repeated window covers it. Where a passage overlaps its own repeat, as in a row of equal lines, the lines of
the first occurrence stay. A document with only one or two lines of text has a single window of all
its lines, which equals only windows of as many lines.

White space at the ends of a line doesn't count, so copies may have other line ends, and blank lines are skipped when windows are
formed; blank lines are never removed. Null and empty texts stay as they are. Rows with the same id
and text are one document: they keep the same lines. A null id comes before all others.

Only window hashes, with their places, are shuffled to find repeats. Hashes are first reduced to
their earliest place in each task, so a passage that a third of the corpus holds is no hot key. The
texts are shuffled once, to meet the lines to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaplex.llm.batches import written

LINES = 3
BLANKS = " \t\r\f\v"


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_key, drop): the positions, from 0, of the lines to remove from a document.

    ``doc_key`` is the hash of id and text that ``document_key`` gives.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    filled = F.filter(F.transform(lines, lambda line, i: F.struct(F.trim(line, F.lit(BLANKS)).alias("line"), i.alias("at"))),
                      lambda x: x.line != "")

    def window(i: Column) -> Column:
        part = F.slice("filled", i + 1, LINES)
        return F.struct(F.xxhash64(F.size(part), part["line"]).alias("hash"), part["at"].alias("lines"))

    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size("filled") - LINES, F.lit(0))), window)
    places = written(docs.sparkSession, (
        docs.select(F.col(id_col).alias("id"), document_key(id_col, text_col).alias("doc_key"), filled.alias("filled"))
        .filter(F.size("filled") > 0)
        .select("id", "doc_key", F.explode(windows).alias("window"))
        .select("window.hash", F.struct("id", "doc_key", "window.lines").alias("place"))), "line-windows")
    first = places.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # Stored, so that the join below reads two plain tables and Spark can split a hot hash.
    repeated = written(docs.sparkSession, first.filter(F.col("first") != F.col("last")).select(
        "hash", "first"), "repeated-windows")
    own = F.when(F.col("place.doc_key") == F.col("first.doc_key"), F.col("first.lines")).otherwise(F.array().cast("array<int>"))
    return (places.join(repeated, "hash").filter(F.col("place") != F.col("first"))
            .select("place.doc_key", F.explode(F.array_except("place.lines", own)).alias("line"))
            .groupBy("doc_key").agg(F.collect_set("line").alias("drop")))


def document_key(id_col: str, text_col: str):
    return F.xxhash64(F.col(id_col), F.col(text_col))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str = "n_removed") -> DataFrame:
    """All rows and columns of ``docs``, their texts without repeated lines, and in ``count_col`` how many
    lines each lost.
    """
    plain = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"))
    drops = repeated_lines(plain, "id", "text")
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "drop")
    kept = F.array_join(F.transform(left, lambda i: F.col("lines")[i]), "\n")
    text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept)
    return (plain.withColumn("doc_key", document_key("id", "text")).join(drops, "doc_key", "left")
            .withColumn("lines", F.when(F.col("drop").isNotNull(), lines))
            .select(*[text.alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns],
                    F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).alias(count_col)))
