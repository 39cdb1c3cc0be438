"""Periodic runs: stretches of a text that repeat a passage two or more times in a row.

A run of period q is a stretch in which every word equals the one q words before, which neither
neighbour would continue, and which is at least ``2 * q`` and at least ``SHORTEST`` words long. Its period
is the smallest that it has.

Runs are read off an enhanced suffix array, without a tree. Suffixes that share a beginning of some
depth form an interval, and where two neighbours share no more than that, the interval parts. A suffix i
on the smaller side is looked up at i + depth and i - depth: if that suffix lies on the other side, the
text has a square there, the same ``depth`` words twice, that can't move on to the right. Moved to the
left as far as words agree, the square spans its run. Squares of a multiple of the period span the same
run and merge with it.

Words are divided by ASCII white space. All texts of a slice share one suffix array, in which words of
different texts differ, so no run spans two texts. Null texts count as empty. Texts are read one by one,
so repeated rows get equal results. A text of any length is read as a whole by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pentaplex.llm.batches import map_texts, ranges, words_of
from pentaplex.llm.repetition import suffix_ranks

SHORTEST = 12
# Suffixes that are looked up at once.
LOOKUPS = 1 << 20

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


def shared_words(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from two positions on, or with ``step`` -1 before them."""
    same = np.zeros(len(one), dtype=np.int64)
    for level in range(len(levels) - 2, -1, -1):
        width = 1 << level
        rank = np.append(levels[level], [-1, -2])
        shift = same if step > 0 else -same - width
        a, b = one + shift, other + shift
        same += width * ((np.minimum(a, b) >= 0) & (rank[np.clip(a, -1, len(rank) - 2)] == rank[np.clip(b, -1, len(rank) - 2)]))
    return same


def parts(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place ``at`` between neighbours, where the interval that parts there begins and ends.

    ``common`` holds the words that neighbours share, with 0 at both ends. Places are followed by jumps
    over stretches that are known to share more.
    """
    before, after = np.arange(-1, len(common) - 1), np.arange(1, len(common) + 1)
    for jump, over in ((before, np.greater_equal), (after, np.greater)):
        left = at
        while len(left):
            left = left[over(common[jump[left]], common[left])]
            jump[left] = jump[jump[left]]
    return before[at], after[at]


def squares(order: np.ndarray, place: np.ndarray, common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, depth) of the squares that can't move to the right."""
    low, high = parts(common, at)
    small_left = at - low < high - at
    first, size = np.where(small_left, low, at), np.where(small_left, at - low, high - at)
    other, other_end = np.where(small_left, at, low), np.where(small_left, high, at)
    chunk = np.cumsum(size) // LOOKUPS
    found = [np.zeros((2, 0), dtype=np.int64)]
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(chunk)) + 1):
        suffix = order[ranges(first[part], size[part])]
        k = np.repeat(part, size[part])
        depth = common[at[k]]
        for shift in (depth, -depth):
            partner = suffix + shift
            inside = (partner >= 0) & (partner < len(order))
            rank = place[np.where(inside, partner, 0)]
            hit = inside & (rank >= other[k]) & (rank < other_end[k])
            found.append(np.stack([np.minimum(suffix, partner)[hit], depth[hit]]))
    start, depth = np.concatenate(found, axis=1)
    return start, depth


def runs_of(bounds: np.ndarray, codes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """(start, end, period) of every run, by start and period, for texts whose words are ``codes``."""
    n = len(codes)
    if not n:
        return np.zeros((0, 3), dtype=np.int64)
    levels = suffix_ranks(bounds, codes)
    place = levels[-1].astype(np.int64)
    order = np.empty(n, dtype=np.int64)
    order[place] = np.arange(n)
    # A run has a square of at least a quarter of its length, so shallower intervals can be left out.
    depth = shortest // 4 + 1
    near = levels[min(len(levels) - 1, depth.bit_length() - 1)][order]
    at = np.flatnonzero(near[1:] == near[:-1]) + 1
    common = np.zeros(n + 1, dtype=np.int64)
    common[at] = shared_words(levels, order[at - 1], order[at], 1)
    common[common < depth] = 0
    start, period = squares(order, place, common, at[common[at] > 0])
    end = start + 2 * period
    start = start - shared_words(levels, start, start + period, -1)
    runs = np.stack([start, end, period], axis=1)[end - start >= shortest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    for k in np.flatnonzero(runs[:, 2] < 2 * depth):  # the period itself may have been too shallow
        first, _, period = runs[k]
        words = codes[first:first + 2 * period]
        runs[k, 2] = next(p for p in range(1, period + 1) if (words[p:] == words[:-p]).all())
    return runs


def find_runs(docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``runs`` (start, length and period in words, by start and then period) and its
    ``collapsed`` text: of each run only the first period stays, and one space divides words.
    """

    def find(part: pa.RecordBatch) -> pa.RecordBatch:
        bounds, codes, words = words_of(part.column("text"))
        start, end, period = runs_of(bounds, codes, shortest).T
        row = np.searchsorted(bounds, start, "right") - 1
        change = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change[:-1]) == 0
        left = np.concatenate([[0], np.cumsum(kept)])[bounds]
        texts = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.take(pa.array(codes[kept])))
        runs = pa.StructArray.from_arrays([pa.array(start - bounds[row]), pa.array(end - start), pa.array(period)],
                                          ["start", "length", "period"])
        firsts = np.searchsorted(row, np.arange(len(bounds))).astype(np.int32)
        return pa.record_batch([part.column("id"), pa.ListArray.from_arrays(pa.array(firsts), runs),
                                pc.binary_join(texts, " ")], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col}, f"id {kind}, {RUNS}, collapsed string",
                     find).withColumnRenamed("id", id_col)
