"""A trie of conversations: which turns they begin with in common, and what sharing these would save.

Every distinct sequence of first turns is a node. Its key is a hash of all its turns, so conversations
meet in a node without being compared. A node goes by its smallest member and its depth.

What a node needs from its whole subtree is added up by centroid decomposition of the forest of parent
edges. The centroid of a part is the deepest node that still has half of the part's turns below it.
Its total is one sum over that half, and goes to each node on the way up to the part's top. The centroid
then leaves, and the pieces around it are parts of their own. Each step halves them, so neither a
conversation with millions of turns nor a first turn that a third of the conversations share needs more
than a logarithmic number of steps. Spark splits parts down to ``PART_NODES`` nodes; a task goes on with those.

Turns are ordered by ``turn``, nulls first, then by role and text. Null roles and texts count as empty. Repeated
turns all count. Turns without a conversation id belong to no conversation and are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.llm.batches import written

PART_NODES = 1 << 14
# Conversation ids that are joined to one string before they are digested.
ID_SPAN = 1 << 14


def number_turns(turns: DataFrame, length: str = "length") -> DataFrame:
    """(conv_id, role, text) of ``turns`` with ``at``, their place from 0, and how many their conversation has.

    Turns are sorted in ranges, so one long conversation is spread over many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    plain = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in order[2:]])
    # The id numbers the rows of each range.
    ranged = written(turns.sparkSession, plain.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.monotonically_increasing_id().alias("row")).withColumn(
        "part", F.shiftright("row", 33)), "turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = ranged.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias(length))
    return ranged.join(spans, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("row") + F.col("shift")).alias("at"), length, "role", "text")


def prefix_keys(turns: DataFrame) -> DataFrame:
    """Each turn's conversation, ``depth``, the ``key`` of the turns up to it and that of those before it."""
    turn = number_turns(turns).select(
        "conv_id", "part", (F.col("at") + 1).alias("depth"), "length", F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.xxhash64("at", "role", "text").alias("a"), F.xxhash64("text", "at", "role").alias("b"))
    # All turns of a sequence have different places, so the exclusive or of their hashes tells sequences apart.
    upto = Window.partitionBy("conv_id", "part").orderBy("depth")
    local = turn.withColumns({f"{c}_upto": F.bit_xor(c).over(upto) for c in "ab"})
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = turn.groupBy("conv_id", "part").agg(*[F.bit_xor(c).alias(c) for c in "ab"]).select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    key = [F.col(f"{c}_upto").bitwiseXOR(F.col(f"{c}_before")) for c in "ab"]
    return local.join(carried, ["conv_id", "part"]).select(
        "conv_id", "depth", "length", "n_bytes", F.struct(key[0].alias("a"), key[1].alias("b")).alias("key"),
        F.struct(*[k.bitwiseXOR(F.col(c)).alias(c) for c, k in zip("ab", key)]).alias("parent"))


def digest_ids(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the digest of each node's ``member`` ids, ascending and joined by commas."""
    spans = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / ID_SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *this, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if this != node:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = this, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield rows(done)
        yield rows([(*node, sha.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                               ["conv_id", "depth", "ends_sha256"])

    return spans.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "span").mapInArrow(
        digest, "conv_id bigint, depth bigint, ends_sha256 string")


def split_large(nodes: DataFrame, paths: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Take centroids out of the forest until no part has more than ``most`` nodes.

    ``top`` names the part that a node is in, and ``paths`` has the nodes that each conversation passes.
    Returns the nodes that are left, and tables of what has been added to nodes so far.
    """
    spark, added, left = nodes.sparkSession, [], nodes
    while True:
        large = left.groupBy("top").agg(F.count("*").alias("nodes"), F.max("load").alias("all")).filter(F.col("nodes") > most)
        centroid = F.min_by(F.struct("conv_id", "depth", "load"), "load").alias("centroid")
        cuts = written(spark, left.join(large, "top").filter(2 * F.col("load") >= F.col("all")).groupBy("top").agg(centroid), "centroids")
        if cuts.isEmpty():
            return left, added
        paths = paths if added else written(spark, paths, "paths")
        cut = cuts.select("top", "centroid.*")
        below = paths.join(cut.select("top", F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth")),
                           ["parent_conv_id", "depth"]).select("top", F.col("member").alias("conv_id"),
                                                               F.struct("conv_id", "depth").alias("branch"))
        above = paths.join(cut.select(F.col("conv_id").alias("member"), "top", F.col("depth").alias("until")), "member").filter(
            F.col("depth").between(F.col("top.depth"), F.col("until"))).select("top", "conv_id", "depth", F.lit(True).alias("above"))
        is_below = F.coalesce(F.col("branch").isNotNull() & (F.col("depth") > F.col("centroid.depth")), F.lit(False))
        is_cut = F.coalesce(F.struct("conv_id", "depth") == F.struct("centroid.conv_id", "centroid.depth"), F.lit(False))
        marked = written(spark, left.join(cuts, "top", "left").join(below, ["top", "conv_id"], "left").join(
            above, ["top", "conv_id", "depth"], "left").withColumns({"below": is_below, "cut": is_cut}), "marked-nodes")
        totals = marked.filter("below or cut").groupBy("top").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        added.append(marked.filter("above").select("top", "conv_id", "depth").join(totals, "top").drop("top"))
        left = marked.filter("not cut").select(
            "conv_id", "depth", "parent_conv_id", "leaves", "saved",
            (F.col("load") - F.when(F.col("above"), F.col("centroid.load")).otherwise(0)).alias("load"),
            F.when(F.col("below"), F.col("branch")).otherwise(F.col("top")).alias("top"))


def add_up(forest: pd.DataFrame) -> pd.DataFrame:
    """``leaves`` and ``saved`` of each node's whole subtree, for the nodes of some whole parts."""
    forest = forest.sort_values("depth", ignore_index=True)
    place = {node: i for i, node in enumerate(zip(forest.conv_id, forest.depth))}
    parent = [place.get(node, -1) for node in zip(forest.parent_conv_id, forest.depth - 1)]
    below: list[list[int]] = [[] for _ in parent]
    for node, up in enumerate(parent):
        if up >= 0:
            below[up].append(node)

    def subtree(top: int) -> list[int]:
        found = [top]
        for node in found:
            found += below[node]
        return found

    own, totals = list(zip(forest.leaves, forest.saved)), [[0, 0] for _ in parent]
    tops, size = [node for node, up in enumerate(parent) if up < 0], [0] * len(parent)
    while tops:
        top = tops.pop()
        part = subtree(top)
        for node in reversed(part):
            size[node] = 1 + sum(size[child] for child in below[node])
        centroid = next(node for node in reversed(part) if 2 * size[node] >= len(part))
        leaves, saved = map(sum, zip(*(own[node] for node in subtree(centroid))))
        node = centroid
        while True:
            totals[node][0] += leaves
            totals[node][1] += saved
            if node == top:
                break
            node = parent[node]
        if centroid != top:
            below[parent[centroid]].remove(centroid)
            tops.append(top)
        tops += below[centroid]
        below[centroid] = []
    return forest[["conv_id", "depth"]].assign(leaves=[t[0] for t in totals], saved=[t[1] for t in totals])


def subtree_sums(nodes: DataFrame, paths: DataFrame, most: int = PART_NODES) -> DataFrame:
    """(conv_id, depth, leaves, saved): both values summed over each node's subtree."""
    left, added = split_large(nodes, paths, most)
    tasks = -(-left.count() // most) or 1
    small = left.withColumn("task", F.pmod(F.xxhash64("top"), F.lit(tasks))).groupBy("task").applyInPandas(
        lambda part: add_up(part), "conv_id bigint, depth bigint, leaves bigint, saved bigint")
    for more in added:
        small = small.unionByName(more)
    return small.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = PART_NODES) -> DataFrame:
    """One row per node, the root included.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may list
    further ids (``conv_id``): those of conversations without turns.

    A node has its smallest member as ``conv_id``, ``depth`` (turns up to it), ``parent_conv_id``, ``n_convs``
    members, ``n_children``, ``n_leaves`` below it, ``saved_tokens`` and ``ends_sha256``. ``saved_tokens`` is what
    its subtree would save if each node's last text were processed once: bytes times members but one.
    ``ends_sha256`` digests the ids of the members that end there.
    """
    spark = turns.sparkSession
    steps = written(spark, prefix_keys(turns), "turn-keys")
    starts = steps.filter("depth = 1").select("conv_id", "length")
    if conversations is not None:
        silent = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        starts = starts.unionByName(silent.join(starts, "conv_id", "left_anti").withColumn("length", F.lit(0).cast("bigint")))
    zero = F.lit(0).cast("bigint")
    no_key = F.struct(zero.alias("a"), zero.alias("b"))
    steps = steps.unionByName(starts.select("conv_id", zero.alias("depth"), "length", zero.alias("n_bytes"),
                                            no_key.alias("key"), no_key.alias("parent")))
    keyed = written(spark, steps.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
        F.min("parent").alias("parent"), F.sum(F.col("length") - F.col("depth") + 1).alias("load")), "nodes")
    parents = keyed.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = keyed.join(parents, ["depth", "parent"], "left")
    children = linked.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = written(spark, linked.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "key", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "load",
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
        F.struct(zero.alias("conv_id"), zero.alias("depth")).alias("top")), "trie")  # one part at first
    # Where each conversation passes: (member, depth) and the node there.
    paths = steps.select(F.col("conv_id").alias("member"), "depth", "length", "key").join(
        nodes.select("depth", "key", "conv_id", "parent_conv_id"), ["depth", "key"])
    sums = subtree_sums(nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)).alias("parent_conv_id"),
                                     (F.col("n_children") == 0).cast("bigint").alias("leaves"), "saved", "load", "top"),
                        paths.select("member", "depth", "conv_id", "parent_conv_id"), most)
    ends = digest_ids(paths.filter("depth = length").select("conv_id", "depth", "member"))
    return (nodes.join(sums.withColumnRenamed("saved", "saved_tokens"), ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
