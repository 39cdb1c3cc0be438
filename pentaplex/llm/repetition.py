"""Quality rules on repetition, from a suffix array over each document's words.

Sorting all suffixes of a document puts equal beginnings next to each other. The longest common
prefix of two neighbours is a repeated passage that can't be extended to the right, and suffixes
with a common prefix of some length form an interval. The union of the passages' spans gives the
share of the document that is repeated, and the longest prefix its longest repeat. A document is
rejected if it is very short or if either measure is over its limit.

The suffixes of a whole batch of documents are sorted together, by doubling: ranks by the first 1,
2, 4, ... words, where only suffixes that still tie are sorted again. A document's words rank apart
from those of others, so no repeat spans two documents.

Null texts count as empty. Documents are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pentaplex.llm.batches import map_rows, map_texts, words_of

MIN_WORDS = 10
# The shortest passage that counts as repeated, in words.
MIN_REPEAT = 5
MAX_COVERED_PERCENT = 20
# The longest passage that may occur twice. Clean prose repeats phrases and short notices.
MAX_REPEAT = 100
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, longest_repeat bigint, base_failed boolean, kept boolean")


def suffix_ranks(bounds: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """For each power of two, every suffix's rank by that many words of its document.

    Two suffixes have the same rank if and only if they share those words. In the last array all
    ranks differ.
    """
    n = len(codes)
    docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    rank = np.zeros(n, dtype=np.int64)
    active, keys = np.arange(n), docs * (int(codes.max(initial=0)) + 1) + codes
    levels, width = [], 0
    while True:
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        # A group of ties is ranked by its first place in the order of all suffixes.
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
        old = rank[active]
        first = np.flatnonzero(np.diff(old, prepend=-1))
        shift = np.repeat(old[first] - first, np.diff(first, append=len(old)))
        rank[active] = starts[group] + shift
        levels.append(rank.astype(np.int32))
        active = active[(np.diff(starts, append=len(keys)) > 1)[group]]
        if not len(active):
            return levels
        width = max(1, 2 * width)
        later = active + width
        inside = later < ends[active]
        keys = rank[active] * (n + 1) + np.where(inside, rank[np.where(inside, later, 0)] + 1, 0)


def repeats(bounds: np.ndarray, codes: np.ndarray, shortest: int = MIN_REPEAT) -> np.ndarray:
    """For each word, the longest passage from there on that its document also has elsewhere.

    Passages under ``shortest`` words count as 0.
    """
    longest = np.zeros(len(codes), dtype=np.int64)
    if not len(codes):
        return longest
    levels = suffix_ranks(bounds, codes)
    order = np.empty(len(codes), dtype=np.int64)
    order[levels[-1]] = np.arange(len(codes))
    near = levels[min(len(levels) - 1, (shortest).bit_length() - 1)][order]
    pairs = np.flatnonzero(near[1:] == near[:-1])  # neighbours that may share enough words
    left, right = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), dtype=np.int64)
    for level in range(len(levels) - 2, -1, -1):
        rank = np.append(levels[level], -1)
        common += (rank[left + common] == rank[right + common]) * (1 << level)
    common[common < shortest] = 0
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``MEASURES`` for a batch of texts."""
    bounds, codes, words = words_of(texts)
    n_words = np.diff(bounds)
    longest = repeats(bounds, codes)
    at = np.flatnonzero(longest)
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    change[at] += 1
    np.subtract.at(change, at + longest[at], 1)
    covered = per_text(np.cumsum(change[:-1]) > 0, bounds)
    most = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(most, np.repeat(np.arange(len(texts)), n_words), longest)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = sum(pc.count_substring(texts, s).to_numpy(zero_copy_only=False).astype(np.int64)
                  for s in SYMBOLS)
    failed = (n_words < MIN_WORDS) | (100 * covered > MAX_COVERED_PERCENT * n_words)
    lines = [duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
    return [pa.array(column) for column in (
        n_words, per_text(chars[codes], bounds), symbols, np.array(lines, np.int64), covered, most,
        failed, ~failed & (most <= MAX_REPEAT))]


def rate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's measures and whether it is ``kept``."""
    names = [column.split()[0] for column in MEASURES.split(", ")]

    def rate(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([part.column("id"), *measure(part.column("text"))], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col}, f"id {kind}, {MEASURES}",
                     rate).withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return map_rows(docs, text_col, "boolean", lambda texts: measure(pc.fill_null(texts, ""))[-1]
                    ).filter("made").select("row.*")
