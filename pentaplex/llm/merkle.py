"""Document fingerprints from a Merkle tree: blocks of characters, paragraphs, sections, document.

A section ends at a blank line, a paragraph at a line end, and a block after ``BLOCK`` characters of
its paragraph. Blocks are hashed, and every node above is the hash of its children, so equal roots
mean equal texts, and going down the branches that differ leads to the edit. As blocks are counted
from the start of their own paragraph, an edit changes no block of another paragraph.

A fingerprint is a string: the root, ``:``, then the block hashes of 8 hexadecimal digits each, with
``;`` between paragraphs and ``|`` between sections. The nodes in between follow from it.

Null texts count as empty. An empty text has a root and no blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaplex.llm.batches import written

BLOCK = 32


def tree(text: Column) -> Column:
    """An array of sections, each an array of paragraphs, each an array of 64-bit block hashes."""
    return F.transform(F.split(text, "\n\n", -1), lambda section: F.transform(
        F.split(section, "\n", -1), lambda paragraph: F.transform(
            F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)),
            lambda block: F.xxhash64(block))))


def _node(children: Column) -> Column:
    return F.hex(F.xxhash64(F.array_join(children.cast("array<string>"), ",")))


def root(sections: Column) -> Column:
    """The hash of the whole tree."""
    return F.md5(F.array_join(F.transform(sections, lambda paragraphs: _node(
        F.transform(paragraphs, lambda blocks: _node(blocks)))), "|"))


def _short(block: Column) -> Column:
    return F.lpad(F.hex(block.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def fingerprint(sections: Column) -> Column:
    """The fingerprint string of a tree."""
    return F.concat(F.lower(root(sections)), F.lit(":"), F.lower(F.array_join(
        F.transform(sections, lambda paragraphs: F.array_join(
            F.transform(paragraphs, lambda blocks: F.array_join(F.transform(blocks, _short), "")), ";")), "|")))


def block_hashes(print_: Column) -> Column:
    """The distinct block hashes of a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit("[0-9a-f]{8}"),
                                                 F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """The share of distinct blocks that two fingerprints have in common, 1 for equal ones."""
    a, b = block_hashes(one), block_hashes(other)
    total = F.size(a) + F.size(b)
    return F.when(one == other, 1.0).when(total == 0, 0.0).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / total)


def edited_paragraphs(one: Column, other: Column) -> Column:
    """(section, paragraph) positions, from 0, where the branches of two fingerprints differ. A branch that
    only one of them has differs too. Equal sections aren't descended into.
    """
    old = F.split(F.substring_index(one, ":", -1), r"\|", -1)
    new = F.split(F.substring_index(other, ":", -1), r"\|", -1)

    def positions(a: Column, b: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)

    def differing(i: Column) -> Column:
        before, after = F.split(F.get(old, i), ";", -1), F.split(F.get(new, i), ";", -1)
        return F.when(F.get(old, i).eqNullSafe(F.get(new, i)), F.array().cast("array<struct<section:int,paragraph:int>>")
                      ).otherwise(F.transform(
                          F.filter(positions(before, after), lambda j: ~F.get(before, j).eqNullSafe(F.get(after, j))),
                          lambda j: F.struct(i.alias("section"), j.alias("paragraph"))))

    return F.flatten(F.transform(positions(old, new), differing))


def successors(keys: DataFrame) -> DataFrame:
    """(k, next): each distinct ``k`` and the one after it in ascending order; the first follows the last.

    Keys are sorted in ranges. The last of a range is followed by the first of the next, which a
    table of one row per range knows.
    """
    ranged = written(keys.sparkSession, keys.distinct().repartitionByRange("k").withColumn(
        "part", F.spark_partition_id()), "ordered-keys")
    order = Window.orderBy("part")
    firsts = ranged.groupBy("part").agg(F.min("k").alias("first")).select(
        "part", F.coalesce(F.lead("first").over(order), F.first("first").over(order)).alias("next_first"))
    return ranged.withColumn("next", F.lead("k").over(Window.partitionBy("part").orderBy("k"))).join(
        firsts, "part").select("k", F.coalesce("next", "next_first").alias("next"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose last quarter is replaced by the
    beginning of the next document, and how alike the fingerprints are.

    The next document is the one with the next larger id; the first one follows the last. A null id
    comes first. Of several rows with that id, the one with the smallest text hash is taken.
    Returns ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.
    """
    # A struct is never null itself, so null ids join like others.
    plain = docs.select(F.struct(F.col(f"`{id_col}`").alias("id")).alias("k"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    sizes = written(docs.sparkSession, plain.groupBy("k").agg(
        F.max(F.length("text")).alias("longest"), F.min(F.xxhash64("text")).alias("pick")), "text-sizes")
    borrowers = successors(sizes.select("k")).join(sizes.select("k", "longest"), "k").select(
        F.col("k").alias("borrower"), F.col("next").alias("k"), F.floor(F.col("longest") / 4).cast("int").alias("most"))
    wanted = borrowers.join(sizes.select("k", "pick"), "k")
    # ``pick`` is the smallest hash. An equality here would become a join key, and the texts would be
    # shuffled once more.
    lent = (plain.join(wanted, "k").filter(F.xxhash64("text") <= F.col("pick"))
            .select(F.col("borrower").alias("k"), F.substring("text", F.lit(1), F.col("most")).alias("head"),
                    fingerprint(tree(F.col("text"))).alias("next_fingerprint"))
            .dropDuplicates(["k"]))
    n_chars = F.length("text")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")),
                      F.substring("head", F.lit(1), quarter))
    return (plain.join(lent, "k").withColumn("n_chars", n_chars.cast("bigint")).withColumn("edited", edited)
            .select(F.col("k.id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint(tree(F.col("text"))).alias("fingerprint"),
                    fingerprint(tree(F.col("edited"))).alias("edited_fingerprint"), "next_fingerprint")
            .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint")))
            .drop("next_fingerprint"))
