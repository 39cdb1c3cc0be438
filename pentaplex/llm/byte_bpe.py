"""Byte-level BPE encoding and decoding with a local rank file and the ``tiktoken`` library.

``encode_documents`` gives each text its token ids, ``decode_documents`` turns ids back into the
exact bytes. Long texts are encoded block by block. Blocks end where white space follows another
character: no match of a split pattern of this kind reaches across that point, so the ids are
those of the whole text.

Null texts count as empty and get no ids. Rows are independent, so repeated rows and null or
repeated document ids stay as they are.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from pentaplex.llm.batches import binary_column, map_texts

# How the vocabulary's texts are cut into the pieces that merges stay within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the tiktoken library sees it.
SPACES = r"\t-\r \x85\xa0  -     　"

BLOCK_CHARS = 50_000
_SAFE_END = regex.compile(r"(?<=[^\s])(?=[ \n])")


class ByteBpe:
    """An encoding from the bytes of a rank file: a token in base64 and its rank on each line."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks,
                                          special_tokens={})
        self.one_piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks,
                                           special_tokens={})
        self.pieces = regex.compile(pattern.replace(r"[^\s", f"[^{SPACES}")
                                    .replace(r"\s", f"[{SPACES}]").replace(r"\S", f"[^{SPACES}]"))

    def encode(self, text: str) -> list[int]:
        if len(text) <= 2 * BLOCK_CHARS:
            return self.encoding.encode_ordinary(text)
        ids: list[int] = []
        for block in blocks(text):
            if len(block) <= 2 * BLOCK_CHARS:
                ids += self.encoding.encode_ordinary(block)
            else:
                # One run without a safe end, such as a million blanks, overflows the library's
                # own splitter. The same pattern is applied here, and each piece encoded whole.
                for piece in self.pieces.finditer(block):
                    ids += self.one_piece.encode_ordinary(piece[0])
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


def blocks(text: str) -> Iterator[str]:
    """Cut a text into blocks of at least ``BLOCK_CHARS`` that end at a safe boundary."""
    start = 0
    while start < len(text):
        end = _SAFE_END.search(text, min(start + BLOCK_CHARS, len(text)))
        stop = end.start() if end else len(text)
        yield text[start:stop]
        start = stop


_LOADED: dict[int, ByteBpe] = {}


def _byte_bpe(rank_file: bytes) -> ByteBpe:
    key = hash(rank_file)
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(rank_file)
    return _LOADED[key]


def _ranks(df: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's id column and ``ids``, the token ids of its whole text.

    ``rank_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    ranks = _ranks(docs, rank_path)

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        bpe = _byte_bpe(ranks.value)
        ids = [np.array(bpe.encode(text), dtype=np.int32)
               for text in part.column("text").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
        flat = np.concatenate([*ids, np.empty(0, np.int32)])
        return pa.record_batch([part.column("id"), pa.ListArray.from_arrays(
            pa.array(bounds.astype(np.int32)), pa.array(flat))], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col}, f"`{id_col}` {kind}, ids array<int>",
                     encode)


def decode_documents(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The rows of ``encode_documents`` with ``data``, the bytes that their ``ids`` stand for."""
    ranks = _ranks(encoded, rank_path)
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _byte_bpe(ranks.value)
        for batch in batches:
            column = batch.column("ids")
            bounds = column.offsets.to_numpy()
            flat = column.values.to_numpy(zero_copy_only=False)
            data = [bpe.decode(flat[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in data], dtype=np.int64)])
            yield pa.record_batch([*batch.columns, binary_column(b"".join(data), ends)],
                                  [*names, "data"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{kinds}, data binary")
