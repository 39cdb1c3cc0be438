"""Streaming pair-and-clear: keyed two-slot state per match, kept across micro-batches.

State per match is the one document still waiting for its partner (after every arrival at
most one slot is full), the highest seq so far and a list of all seqs. The list is only appended to, and
only read when a row arrives in a later batch than a higher seq of its match. Such a row is a copy, which is
ignored, or comes too late to be paired in order; then it is passed on with the reason ``late``. So a
batch costs as much as its own rows, however long a match's history is.
Only narrow columns and, when asked, a reduced payload enter the state.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pentaplex.functions.domain import SUMMARY, TIMELINE

PAIR_SCHEMA = ("match_id string, pair_seq bigint, summary_seq bigint, timeline_seq bigint, "
               "summary string, timeline string, reason string, replaced string")
_PAIR = Row(*[field.split()[0] for field in PAIR_SCHEMA.split(", ")])
_SLOT = "newest bigint, held_type string, held_seq bigint, payload string, summary string"


class PairUp(StatefulProcessor):
    """Pairs the documents of one match. With ``keep_summary`` a pair also carries the summary of
    the match's pair before it as ``replaced``."""

    def __init__(self, ttl_ms: int | None = None, keep_summary: bool = False):
        self.ttl_ms, self.keep_summary = ttl_ms, keep_summary

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.slot = handle.getValueState("slot", _SLOT)
        self.applied = handle.getListState("applied", "seq bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        (match_id,) = key
        newest, held_type, held_seq, payload, last = self.slot.get() if self.slot.exists() else (None,) * 5
        slots = {held_type: (held_seq, payload)} if held_type else {}
        arrived: dict[int, tuple[str, str | None]] = {}
        for row in rows:
            arrived.setdefault(row.seq, (row.data_type, row.payload))
        known: set[int] = set()
        if newest is not None and min(arrived) <= newest:
            known = {seq for (seq,) in self.applied.get()}
        new = []
        for seq, (data_type, document) in sorted(arrived.items()):
            if seq in known:
                continue
            new.append((seq,))
            if newest is not None and seq < newest:
                single = (seq, None, document, None) if data_type == SUMMARY else (None, seq, None, document)
                yield _PAIR(match_id, seq, *single, "late", None)
                continue
            slots[data_type] = (seq, document)
            if len(slots) == 2:
                (s, summary), (t, timeline) = slots[SUMMARY], slots[TIMELINE]
                yield _PAIR(match_id, seq, s, t, summary, timeline, None, last)
                last, slots = summary if self.keep_summary else None, {}
        if new:
            self.applied.appendList(new)
            held_type, (held_seq, payload) = next(iter(slots.items()), (None, (None, None)))
            self.slot.update((max(new[-1][0], newest or 0), held_type, held_seq, payload, last))
        if self.ttl_ms:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.ttl_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.slot.clear()
        self.applied.clear()
        yield from ()

    def close(self) -> None:
        pass


def pair_stream(valid: DataFrame, ttl_ms: int | None = None, keep_summary: bool = False) -> DataFrame:
    """Pairs of a stream of valid arrivals (match_id, seq, data_type, payload).

    Output: match_id, pair_seq, summary_seq, timeline_seq and the two payloads. Each pair is
    emitted once, in append mode. Rows with a ``reason`` are no pairs but single documents that came
    too late; ``pair_seq`` is then their own seq. With ``ttl_ms`` a match is forgotten after that
    long without arrivals (processing time), checked whenever a batch has data; by default halves wait forever.
    """
    return (valid.select("match_id", "seq", "data_type", "payload").groupBy("match_id")
            .transformWithState(PairUp(ttl_ms, keep_summary), PAIR_SCHEMA, "Append",
                                "ProcessingTime" if ttl_ms else "None"))
