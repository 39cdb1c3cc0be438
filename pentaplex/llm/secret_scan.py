"""Finding and masking secrets in texts.

Four kinds of spans are found in each whole text: values assigned to names such as ``password``
or ``api_key``, access keys, long hexadecimal strings, and strings that look random. The last
kind slides a window over every candidate string and keeps its Shannon entropy up to date from the
counts of the characters that enter and leave. Each character class has a threshold of its own,
because 16 different characters can't reach the entropy that 64 can. Parts between separators are
also searched on their own, so that a key in a path is held to the threshold of its own characters.
Windows over the threshold are merged to one span. Long names in code, paths and links can reach the entropy of
a key, but they are spelled like words: most of their neighbouring letters are common pairs, which is rare in random
strings, so such spans don't count. An allow-list suppresses strings that are random by design but no secrets.

Spans are ``kind:start:end`` in code points, the end exclusive. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from pentaplex.llm.batches import map_texts, replace_column

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
PART = re.compile(r"[A-Za-z0-9]{20,}")

WINDOW = 20
# Bits per character that a window must reach. About 99 % of random strings of ``WINDOW`` characters do,
# for 16 hexadecimal digits, for the 32 or 36 letters and digits of one case, and for the 62 or more of
# both. Words joined by separators in one case come close to random strings, so they must reach more.
# Digits alone and letters alone never count: numbers and long words aren't secrets.
THRESHOLDS = {"hex": 2.9, "one_case": 3.3, "mixed": 3.6, "joined": 3.9}

# The pairs of neighbouring letters that English words and names made of them have most.
COMMON_PAIRS = set(
    "ab ac ad ag ai al am an ap ar as at ba be bl bo ca ce ch ck co ct da de di do ea ec ed ee ef el em en er es et "
    "ex fi fo fr ge gh ha he ho ic id ie if ig il im in io ir is it ke la le li ll lo ly ma me mi mo na nc nd ne ng ni "
    "no ns nt ol om on oo op or os ot ou ow pa pe pl po pr ra rd re ri ro rs rt ry se sh si so sp ss st su ta te th ti to "
    "tr ts tu ty ul um un up ur us ut ve vi wa we wi wo".split())
# The share of common pairs in a name with digits, and in plain words between separators; the fewest letter pairs
# that say anything; and how long parts must be to be judged alone.
SPELLED_SHARE, PLAIN_SHARE, SPELLED_PAIRS, ODD_CHARS = 0.5, 0.4, 8, 8

# Strings that look random but aren't secret: UUIDs, and alphabets written out. Each covers whole parts
# between separators; what stands beside them is searched all the same.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[A-Za-z0-9]*(?i:abcdefghij|0123456789|qwertyuiop|example)[A-Za-z0-9]*",
)

_PART = [0.0] + [n / WINDOW * math.log2(WINDOW / n) for n in range(1, WINDOW + 1)]


def character_class(text: str) -> str | None:
    """The key in ``THRESHOLDS`` for a string that mixes letters and digits, else None."""
    if text.isalpha() or not any(c.isdigit() for c in text) or not any(c.isalpha() for c in text):
        return None
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    if re.fullmatch("[0-9a-z]+|[0-9A-Z]+", text):
        return "one_case"
    return "joined" if text in (text.lower(), text.upper()) else "mixed"


def random_spans(text: str, threshold: float) -> list[tuple[int, int]]:
    """Merged windows of ``text`` whose entropy reaches ``threshold``."""
    counts: dict[str, int] = defaultdict(int)
    entropy, spans = 0.0, []
    for i, char in enumerate(text):
        if i >= WINDOW:
            n = counts[text[i - WINDOW]]
            counts[text[i - WINDOW]] = n - 1
            entropy += _PART[n - 1] - _PART[n]
        n = counts[char]
        counts[char] = n + 1
        entropy += _PART[n + 1] - _PART[n]
        if i >= WINDOW - 1 and entropy >= threshold - 1e-9:
            start = i - WINDOW + 1
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def is_spelled(text: str) -> bool:
    """Whether the letters of ``text`` follow each other as in words.

    Plain words and numbers beside a key say nothing about it, so the other parts are judged alone if together they are
    long enough to hold a key's characters.
    """
    parts = re.findall("[A-Za-z0-9]+", text)
    odd = [p for p in parts if sum(map(str.isalpha, p)) > 2 and not re.fullmatch("[A-Za-z]?[a-z]+|[A-Z]+", p)]
    alone = sum(map(len, odd)) >= ODD_CHARS
    pairs = [pair for word in re.findall("[a-z]+", " ".join(odd if alone else parts).lower())
             for pair in map("".join, zip(word, word[1:]))]
    share = SPELLED_SHARE if alone else PLAIN_SHARE
    return len(pairs) >= SPELLED_PAIRS and sum(p in COMMON_PAIRS for p in pairs) >= share * len(pairs)


def random_parts(text: str) -> list[tuple[int, int]]:
    """Merged spans of ``text`` that look random, in the whole of it or in a part between separators."""
    found = []
    for start, end in {(0, len(text)), *(part.span() for part in PART.finditer(text))}:
        kind = character_class(text[start:end])
        if kind:
            found += [(start + a, start + b) for a, b in random_spans(text[start:end], THRESHOLDS[kind])
                      if kind == "hex" or not is_spelled(text[start + a:start + b])]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if spans and spans[-1][1] >= start:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


@lru_cache
def _any_of(patterns: tuple[str, ...]) -> re.Pattern:
    either = "|".join(f"(?:{p})" for p in patterns) or r"(?!)"
    return re.compile(f"(?<![A-Za-z0-9])(?:{either})(?![A-Za-z0-9])")


def find_secrets(text: str, allowed: tuple[str, ...] = ALLOWED) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each span, by start and then by the order of ``KINDS``."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    for candidate in CANDIDATE.finditer(text):
        known = [m.span() for m in _any_of(allowed).finditer(candidate[0])]
        for start, end in zip([0, *(b for _, b in known)], [*(a for a, _ in known), len(candidate[0])]):
            at = candidate.start() + start
            found += [(at + a, "entropy", at + b) for a, b in random_parts(candidate[0][start:end])]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def scan_documents(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each document's ``n_assign``, ``n_access`` and ``n_hex``, the digest ``base_sha256`` of those
    spans, and ``spans``, which holds every span. Digest and list are over comma-joined spans.
    """

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(5)]
        for text in part.column("text").to_pylist():
            found = find_secrets(text, allowed)
            names = [f"{kind}:{start}:{end}" for start, kind, end in found]
            base = ",".join(name for name in names if not name.startswith("entropy"))
            kinds = [kind for _, kind, _ in found]
            for column, value in zip(columns, [
                    *map(kinds.count, KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(),
                    ",".join(names)]):
                column.append(value)
        types = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.record_batch([part.column("id"), *map(pa.array, columns, types)],
                               ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col},
                     f"id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
                     "spans string", scan).withColumnRenamed("id", id_col)


def mask_documents(docs: DataFrame, mask: str = "[secret]", allowed: tuple[str, ...] = ALLOWED,
                   text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with ``mask`` in the place of each secret in the text.

    Overlapping spans are masked as one. Null texts stay null.
    """

    def hide(texts: pa.Array) -> pa.Array:
        return pa.array([text and mask_text(text, find_secrets(text, allowed), mask)
                         for text in texts.to_pylist()], pa.string())

    return replace_column(docs, text_col, hide)


def mask_text(text: str, found: list[tuple[int, str, int]], mask: str) -> str:
    """The text with each secret replaced. Of an assigned value, the name before it stays."""
    pieces, done = [], 0
    for start, kind, end in found:
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
        if end <= done:
            continue
        if start >= done:
            pieces += [text[done:start], mask]
        done = end
    return "".join([*pieces, text[done:]])
