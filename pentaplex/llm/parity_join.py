"""Near duplicates by n-gram Jaccard similarity, found exactly with parity sketches.

A document's set holds the hashes of its word shingles. Documents with equal sets are one class, and
only classes are compared.

**Sketches.** A set's shingles are dealt over the words of a sketch and XOR-ed into them. A shingle
that only one of two sets has changes at most one word, so the number of differing words is at most
the size of the symmetric difference. A similarity threshold bounds that difference by ``d``, so with
more than ``d`` words two similar sets agree in some word. ``d`` grows with the set, so sets are
joined per size band, and a set enters each band in which a partner may lie.

**Empty words.** Words that got no shingle agree for no reason. A sketch has a few words to spare for
them. A set with more empty words than that also enters a second sketch with another deal, and so on;
two sets that agree in empty words alone are both in that second sketch.

**Hot words.** Words that few classes share give pairs at once. The classes of larger groups, such as
families of loosely related texts, are joined on their rarest shingles instead: similar sets share
one even of those. In each of these groups all are compared with the most typical member. A member
that isn't similar to it is held against the others by parity bits: each shingle flips one bit of a
class's row of bits, so two rows differ in no more bits than the sets differ in shingles, and only pairs
within the bound go on.

Every pair is verified on whole sets, so the result is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.llm.batches import (binary_column, map_rows, map_texts, ranges, slices, words_of,
                                   written)

# Size bands grow by this factor; a wide band needs more sketch words, a narrow one more sketches.
BAND = 1.3
# Deals before empty words count as agreement too. A set gets there with a chance of about 1e-9.
DEALS = 6
# Classes that may share a sketch word and still be paired at once.
SMALL_GROUP = 12
# 64-bit words of parity bits per class. They tell most unlike sets of up to 1000 shingles apart; larger
# ones have a longer row of bits besides, see ``fine_words``.
PARITY_WORDS = 8


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to another one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, ascending, one text after the other, and their bounds.

    Letters A-Z count as lower case. A text with fewer than ``width`` words has one shingle of all of
    them; one without words has none.
    """
    bounds, codes, words = words_of(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))[codes]
    n = np.diff(bounds)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    at = ranges(bounds[:-1], counts)
    left = np.repeat(bounds[1:], counts) - at
    mixed = np.full(len(at), width, np.uint64)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    for k in range(width):
        mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + np.where(k < left, padded[at + k], np.uint64(k)))
    row = np.repeat(np.arange(len(texts)), counts)
    order = np.argsort(mixed)
    order = order[np.argsort(row[order], kind="stable")]
    mixed, row = mixed[order], row[order]
    new = np.ones(len(mixed), dtype=bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | (row[1:] != row[:-1])
    return mixed[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(texts)))])


def classes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set, signed as Spark's long type is."""
    data = memoryview(shingles.tobytes())
    return np.array([xxhash.xxh3_64_intdigest(data[8 * a:8 * b]) for a, b in zip(bounds[:-1], bounds[1:])],
                    dtype=np.uint64).view(np.int64)


def band_starts(largest: int) -> np.ndarray:
    """The smallest set size of each band, up to one beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts)


def sketch_keys(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, row) of each sketch word of each set; equal keys mean equal words of the same sketch."""
    sizes = np.diff(bounds)
    starts = band_starts(int(sizes.max(initial=1)))
    band = np.searchsorted(starts, sizes, side="right") - 1
    lowest = np.searchsorted(starts, -(-sizes * percent // 100), side="right") - 1
    keys, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for t in range(len(starts) - 1):
        most = (int(starts[t + 1]) - 1) * (100 - percent) // percent
        if most == 0:  # similar sets of this size are equal
            continue
        spare = 1 + most // 30
        words = most + 1 + spare
        inside = np.flatnonzero((lowest <= t) & (t <= band) & (sizes > 0))
        for deal in range(DEALS + 1):
            if not len(inside):
                break
            salt = np.uint64((t * (DEALS + 1) + deal + 1) * 0x632BE59BD9B4E019 % 2**64)
            counts = sizes[inside]
            own = mix(shingles[ranges(bounds[inside], counts)] ^ salt)
            word = ((own >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64)
            slot = np.repeat(np.arange(len(inside)), counts) * words + word
            order = np.argsort(slot, kind="stable")
            first = np.flatnonzero(np.diff(slot[order], prepend=-1))
            table = np.zeros(len(inside) * words, np.uint64)
            table[slot[order][first]] = np.bitwise_xor.reduceat(own[order], first)
            filled = np.zeros(len(table), dtype=bool)
            filled[slot] = True
            used = np.flatnonzero(filled) if deal < DEALS else np.arange(len(table))
            keys.append(mix(table[used] + mix((used % words).astype(np.uint64) + salt)))
            rows.append(inside[used // words])
            inside = inside[words - filled.reshape(-1, words).sum(axis=1) > spare]
    return np.concatenate(keys), np.concatenate(rows)


def parity_bits(shingles: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> pa.ListArray:
    """For each set, ``words`` numbers of 64 bits, in which each shingle flips one bit."""
    starts = np.concatenate([[0], np.cumsum(words)])
    row = np.repeat(np.arange(len(words)), np.diff(bounds))
    bit = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)) % (64 * words[row]).astype(np.uint64)
    table = np.zeros(int(starts[-1]), np.uint64)
    np.bitwise_xor.at(table, starts[row] + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(table.view(np.int64)))


def fine_words(sizes: np.ndarray) -> np.ndarray:
    """Words of parity bits that tell sets of these sizes apart: four times as many at 1000, 4000, ..."""
    return PARITY_WORDS * 4 ** np.ceil(np.log(np.maximum(sizes, 1000) / 1000) / np.log(4)).astype(np.int64)


def _sets(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, node) per row, where ``node`` names the class; null without shingles."""

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = shingle_sets(part.column("text"), width)
        sizes = np.diff(bounds)
        nodes = pa.array(classes(shingles, bounds), mask=sizes == 0)
        return pa.record_batch([part.column("id"), pa.array(sizes), nodes], ["id", "n_shingles", "node"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col}, f"id {kind}, n_shingles bigint, node bigint",
                     describe)


def set_classes(texts: pa.Array, width: int) -> pa.Array:
    """The class of each text; null without shingles."""
    shingles, bounds = shingle_sets(pc.fill_null(texts, ""), width)
    return pa.array(classes(shingles, bounds), mask=np.diff(bounds) == 0)


def beyond_small(keys: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of these keys exceed a small group, not counting its first ``SMALL_GROUP`` + 1, and all hot keys so far.

    ``hot`` are the keys that exceeded one before: every further row of theirs is marked.
    """
    groups, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    place = np.empty(len(keys), np.int64)
    place[np.argsort(group, kind="stable")] = ranges(np.zeros(len(counts), np.int64), counts)
    return np.isin(groups, hot)[group] | (place > SMALL_GROUP), np.union1d(hot, groups[counts > SMALL_GROUP])


def _shared_words(docs: DataFrame, width: int, percent: int, text_col: str) -> DataFrame:
    """(key, node, size) of the sketch words that at least two classes have, and how many have them.

    A task that sees a word in more than ``SMALL_GROUP`` classes sends that many and one under the word, which
    settles that its group is large. The others only need to be known as members of some large group. They are
    sent under their own class as key, so the word's rows don't all meet in one task.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a class is sent once per task, however many copies it has there
        hot = np.empty(0, np.int64)
        for batch in batches:
            for part in slices(batch):
                shingles, bounds = shingle_sets(part.column("text"), width)
                node = classes(shingles, bounds)
                new = np.array([n not in seen and not seen.add(n) for n in node.tolist()], dtype=bool)
                kept = np.flatnonzero(new)
                sizes = np.diff(bounds)[kept]
                keys, rows = sketch_keys(shingles[ranges(bounds[kept], sizes)],
                                         np.concatenate([[0], np.cumsum(sizes)]), percent)
                keys, nodes = keys.view(np.int64), node[kept][rows]
                settled, hot = beyond_small(keys, hot)
                yield pa.record_batch([pa.array(np.where(settled, nodes, keys)), pa.array(nodes)], ["key", "node"])

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).filter("text is not null")
    words = texts.mapInArrow(sketch, "key bigint, node bigint")
    key = Window.partitionBy("key")
    shared = (words.withColumns({"least": F.min("node").over(key), "most": F.max("node").over(key)})
              .filter("least != most or key = node").select("key", "node").distinct())
    return shared.withColumn("size", F.when(F.col("key") == F.col("node"), SMALL_GROUP + 1).otherwise(F.count("*").over(key)))


def _may_be_similar(percent: int) -> Column:
    """Whether the parity bits and sizes of ``a`` and ``b`` allow enough similarity."""
    differing = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS))
    return differing * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)


def _may_be_similar_in_detail(percent: int) -> Column:
    """The same by the longer rows of bits, where those of ``a`` and ``b`` are equally long."""
    one, other = F.col("a.fine"), F.col("b.fine")
    differing = F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                            lambda total, x: total + x)
    return (F.size(one) != F.size(other)) | (
        differing * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct (a, b) of ``pairs`` whose sets are similar enough.

    Parity bits are compared first, so that whole sets are only shuffled for pairs that may be similar.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    likely = pairs.select("a", "b").distinct()
    for bits, condition in (("parity", _may_be_similar(percent)), ("fine", _may_be_similar_in_detail(percent))):
        rows = sets.select("node", "n", bits)
        likely = (likely.alias("pair").join(rows.alias("a"), F.col("pair.a") == F.col("a.node"))
                  .join(rows.alias("b"), (F.col("pair.b") == F.col("b.node")) & condition)
                  .select("pair.a", "pair.b"))
    return likely.join(one, "a").join(other, "b").select(
        "a", "b", "set_a", "set_b").mapInArrow(verify, "a bigint, b bigint")


def _links(docs: DataFrame, described: DataFrame, width: int, percent: int, id_col: str,
           text_col: str) -> DataFrame:
    """(a, b): links between classes that connect all classes which similar pairs connect."""
    spark = docs.sparkSession
    shared = written(spark, _shared_words(docs, width, percent, text_col), "shared-words")
    wanted = described.join(shared.select("node").distinct(), "node").groupBy("node").agg(F.min("id").alias("id"))

    def build(part: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = shingle_sets(part.column("text"), width)
        sizes = np.diff(bounds)
        return pa.record_batch([
            pa.array(classes(shingles, bounds)), pa.array(sizes),
            parity_bits(shingles, bounds, np.full(len(sizes), PARITY_WORDS)),
            parity_bits(shingles, bounds, fine_words(sizes)), binary_column(shingles.tobytes(), 8 * bounds)],
            ["node", "n", "parity", "fine", "shingles"])

    # A struct is never null itself, so null ids join like others.
    texts = docs.select(F.struct(F.col(f"`{id_col}`").alias("id")).alias("k"), F.col(f"`{text_col}`").alias("text")).join(
        wanted.select(F.struct("id").alias("k")).distinct(), "k", "left_semi")
    # Rows that share an id may hold other texts: all of them are read, and one set kept per class.
    sets = written(spark, map_texts(texts, {"text": "text"}, "node bigint, n bigint, parity array<bigint>, "
                                    "fine array<bigint>, shingles binary", build)
                   .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "candidate-sets")

    hot = written(spark, shared.filter(F.col("size") > SMALL_GROUP).select("node").distinct(), "hot-classes")
    small = (shared.filter(F.col("size") <= SMALL_GROUP).join(hot.withColumn("hot", F.lit(True)), "node", "left")
             .select("key", F.struct("node", F.coalesce("hot", F.lit(False)).alias("hot")).alias("member"))
             .groupBy("key").agg(F.sort_array(F.collect_list("member")).alias("members")).select("members").distinct())
    pairs = small.select("members", F.posexplode("members").alias("i", "a")).select(
        "a", F.explode(F.slice("members", F.col("i") + 2, SMALL_GROUP)).alias("b"))
    links = _verified(pairs.filter("not (a.hot and b.hot)").select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")), sets, percent)
    return written(spark, links.unionByName(_hot_links(sets.join(hot, "node"), percent)), "links")


def _hot_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect all of ``members`` which similar pairs among them connect."""
    spark = members.sparkSession
    rare = written(spark, _rare_shingles(members, percent), "rare-shingles")
    hubs = written(spark, rare.groupBy("shingle").agg(F.max(F.struct("common", "node")).node.alias("hub")), "hubs")
    rare = rare.join(hubs, "shingle")
    to_hub = written(spark, _verified(rare.filter("node != hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b")), members, percent), "hub-links")
    marked = written(spark, rare.join(to_hub.select(F.col("a").alias("node"), F.col("b").alias("hub"),
                                                    F.lit(True).alias("linked")), ["node", "hub"], "left")
                     .withColumn("linked", F.col("linked").isNotNull()).filter("node != hub")
                     .join(members.select("node", "parity"), "node"), "marked-shingles")
    a, b = marked.filter("not linked").alias("a"), marked.alias("b")
    # No pair shares what only one class has, so that bounds what two sets have in common.
    fit = (100 * F.least(F.col("a.n") - F.col("a.own"), F.col("b.n") - F.col("b.own"))
           >= percent * F.greatest(F.col("a.n") + F.col("b.own"), F.col("b.n") + F.col("a.own")))
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") != F.col("b.node")) & fit
                  & _may_be_similar(percent)).select(
        F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    return to_hub.unionByName(_verified(rest, members, percent))


def _rare_shingles(members: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, n, own, common): the shingles of each class among which any similar class has one.

    Similar sets differ in few shingles, so they share one even of the few that are rarest among
    ``members``. ``own`` counts the shingles that no other class has, and ``common`` says how widespread
    a class's shingles are on average.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            flat = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64)
            yield pa.record_batch([pa.array(flat), *[pa.array(np.repeat(batch.column(c).to_numpy(), sizes))
                                                     for c in ("node", "n")]], ["shingle", "node", "n"])

    rows = members.select("n", "node", "shingles").mapInArrow(spread, "shingle bigint, node bigint, n bigint")
    # What only one class has is counted, not joined: most shingles are of that kind.
    shared = rows.groupBy("shingle").agg(F.count("*").alias("times")).filter("times > 1")
    node = Window.partitionBy("node")
    return (rows.join(shared, "shingle")
            .withColumn("own", F.col("n") - F.count("*").over(node))
            .withColumns({"common": (F.col("own") + F.sum("times").over(node)) / F.col("n"),
                          "rank": F.col("own") + F.row_number().over(node.orderBy("times", "shingle"))})
            .filter(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
            .select("shingle", "node", "n", "own", "common"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    Each round links every node's larger neighbours to its smallest one, then all its smaller
    neighbours and itself to the smallest. The links become stars after a number of rounds that grows
    with the logarithm of the longest path.
    """
    spark = links.sparkSession
    edges = written(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a != b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.*").filter("a != b").distinct()
        edges = written(spark, small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked if at least ``percent`` per cent of all their distinct shingles of
    ``width`` words are common to both. Documents without words, and null texts, are linked with
    nothing. Rows that share an id keep a row each; a null id is never the smallest unless alone.
    """
    return _components(docs, width, percent, id_col, text_col).select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each component: that of the smallest id.

    Rows without words are in no component and all stay.
    """
    found = _components(docs, width, percent, id_col, text_col).filter("node is not null")
    best = found.groupBy("root").agg(F.min(F.struct("id", "node")).alias("best")).select("best")
    marked = map_rows(docs, text_col, "bigint", lambda texts: set_classes(texts, width)).withColumn(
        "best", F.struct(F.col(f"row.`{id_col}`").alias("id"), F.col("made").alias("node")))
    first = marked.filter("made is not null").join(best, "best", "left_semi").withColumn(
        "copy", F.row_number().over(Window.partitionBy("best").orderBy("made"))).filter("copy = 1")
    return first.select("row.*").unionByName(marked.filter("made is null").select("row.*"))


def _components(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, node, root, component_id) per row; the last two are null without shingles."""
    spark = docs.sparkSession
    described = written(spark, _sets(docs, width, id_col, text_col), "shingle-sets")
    roots = connected(_links(docs, described, width, percent, id_col, text_col))
    nodes = described.filter("node is not null").groupBy("node").agg(F.min("id").alias("least")).join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = nodes.select("node", "root").join(
        nodes.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return described.join(named, "node", "left")
