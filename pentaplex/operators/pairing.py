"""Pair-and-clear: each match's summary paired with its timeline in arrival order.

Per match, in seq order, a document overwrites its type's slot; when both slots are full one
pair is emitted at that row and both slots clear. In sequence terms: call a row a *switch*
when its type differs from the row before. A row emits exactly when its index minus the index
of the latest non-switch row at or before it is odd, and it pairs with the row before it.

That rule is a prefix scan, so it is computed without sending a whole match to one task:
rows are cut into seq chunks per match, each chunk is scanned locally, and a small per-chunk
summary carries the scan state (row count, last type, latest non-switch row) across chunk
borders. A match holding a third of all rows is spread over as many tasks as it has chunks.
Only narrow columns (match id, seq, type) are shuffled; documents join back by seq later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.functions.domain import SUMMARY, TIMELINE

# Width of a seq chunk. A match's rows inside one chunk are scanned by one task.
DEFAULT_SEQ_SPAN = 1 << 20


def label_arrivals(valid: DataFrame, seq_span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """Label every distinct valid arrival with whether it emits a pair.

    Input columns: match_id, seq, data_type (copies sharing a seq are allowed).
    Output: match_id, seq, data_type, emits, partner_seq (the row it pairs with), is_last.
    Types travel as a boolean so every aggregate keeps a fixed-width buffer (hash aggregate).
    """
    # The not-null filters are stated up front: the join below would otherwise infer them on
    # one use of ``rows`` only, and the two uses would no longer share one shuffle.
    rows = (valid.select("match_id", "seq", F.col("data_type") == SUMMARY)
            .toDF("match_id", "seq", "is_summary")
            .withColumn("chunk", F.floor(F.col("seq") / F.lit(seq_span)))
            .filter(F.col("match_id").isNotNull() & F.col("seq").isNotNull()
                    & F.col("chunk").isNotNull() & F.col("is_summary").isNotNull()))
    w = Window.partitionBy("match_id", "chunk").orderBy("seq")
    rows = (rows.withColumn("_dup", F.lag("seq").over(w) == F.col("seq"))
            .filter(~F.coalesce(F.col("_dup"), F.lit(False))).drop("_dup"))
    rows = rows.select(
        "match_id", "chunk", "seq", "is_summary",
        F.row_number().over(w).alias("j"),
        F.lag("is_summary").over(w).alias("prev_type"),
        F.lag("seq").over(w).alias("prev_seq"),
    )
    # Latest local non-switch row among rows 2..j; row 1's status depends on the chunk before.
    rows = rows.withColumn(
        "lns",
        F.max(F.when((F.col("j") > 1) & (F.col("is_summary") == F.col("prev_type")), F.col("j")))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    chunks = rows.groupBy("match_id", "chunk").agg(
        F.max("j").alias("n"),
        F.min_by("is_summary", "seq").alias("first_type"),
        F.max_by("is_summary", "seq").alias("last_type"),
        F.max("seq").alias("last_seq"),
        F.max("lns").alias("lns_last"),
    )
    wc = Window.partitionBy("match_id").orderBy("chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = (chunks
             .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .withColumn("prev_last_type", F.lag("last_type").over(wc))
             .withColumn("prev_last_seq", F.lag("last_seq").over(wc))
             .withColumn("last_chunk", F.lead("chunk").over(wc).isNull())
             .withColumn("first_switch", F.coalesce(
                 F.col("first_type") != F.col("prev_last_type"), F.lit(False)))
             .withColumn("chunk_l", F.when(F.col("lns_last").isNotNull(),
                                           F.col("offset") + F.col("lns_last"))
                         .when(~F.col("first_switch"), F.col("offset") + 1))
             .withColumn("carry_l", F.max("chunk_l").over(before))
             .select("match_id", "chunk", "n", "offset", "prev_last_seq", "last_chunk",
                     "first_switch", "carry_l"))
    labelled = rows.join(carry, ["match_id", "chunk"])
    latest_non_switch = (F.when(F.col("lns").isNotNull(), F.col("offset") + F.col("lns"))
                         .when(~F.col("first_switch"), F.col("offset") + 1)
                         .otherwise(F.col("carry_l")))
    index = F.col("offset") + F.col("j")
    return labelled.select(
        "match_id", "seq",
        F.when(F.col("is_summary"), F.lit(SUMMARY)).otherwise(F.lit(TIMELINE)).alias("data_type"),
        (((index - latest_non_switch) % 2) == 1).alias("emits"),
        F.when(F.col("j") == 1, F.col("prev_last_seq")).otherwise(F.col("prev_seq"))
        .alias("partner_seq"),
        (F.col("last_chunk") & (F.col("j") == F.col("n"))).alias("is_last"),
    )


def pairs_from_labels(labels: DataFrame) -> DataFrame:
    """Emitted pairs: match_id, pair_seq, summary_seq, timeline_seq."""
    own, partner = F.col("seq"), F.col("partner_seq")
    return labels.filter("emits").select(
        "match_id",
        own.alias("pair_seq"),
        F.when(F.col("data_type") == SUMMARY, own).otherwise(partner).alias("summary_seq"),
        F.when(F.col("data_type") == TIMELINE, own).otherwise(partner).alias("timeline_seq"),
    )


def pair_documents(valid: DataFrame, seq_span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """Every emitted pair of the valid deliveries."""
    return pairs_from_labels(label_arrivals(valid, seq_span))


def unpaired_documents(valid: DataFrame, seq_span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """Matches whose last document still waits for its partner: match_id, data_type, held_seq."""
    labels = label_arrivals(valid, seq_span)
    return (labels.filter(F.col("is_last") & ~F.col("emits"))
            .select("match_id", "data_type", F.col("seq").alias("held_seq")))


def latest_pairs(pairs: DataFrame) -> DataFrame:
    """The latest pair of each match and how many pairs it emitted.

    Output: match_id, pair_seq, summary_seq, timeline_seq, pairs. A partial aggregate, so a
    match with many pairs is combined map-side before the shuffle.
    """
    return (pairs.groupBy("match_id")
            .agg(F.max("pair_seq").alias("pair_seq"),
                 F.max_by("summary_seq", "pair_seq").alias("summary_seq"),
                 F.max_by("timeline_seq", "pair_seq").alias("timeline_seq"),
                 F.count("*").alias("pairs")))
