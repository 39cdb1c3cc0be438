"""Token counts of whole texts without building their ids.

A tokenizer whose tokens never span white space gives a text as many tokens as its words have
together. Each batch of documents is reduced to its distinct words and to per-document word
frequencies. The pieces of each distinct word are counted once, joined to the frequencies, and
summed. Both sides of that join stay inside the batch: words repeat so much that shuffling
(document, word, frequency) rows would move more data than the texts themselves.

Null texts count as empty and have no tokens. Every input row gives one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pentaplex.llm.batches import map_texts, words_of
from pentaplex.llm.word_ids import vocabulary, word_ids


def word_frequencies(texts: pa.Array) -> tuple[pa.Table, pa.Array]:
    """(row, word, frequency) for each distinct word of each text, and the distinct words."""
    bounds, codes, words = words_of(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    table = pa.table({"row": rows, "word": codes}).group_by(["row", "word"], use_threads=False)
    return table.aggregate([([], "count_all")]).rename_columns(["row", "word", "frequency"]), words


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``n_bytes`` (UTF-8), ``n_tokens``, and whether it is ``over_limit``."""
    spec = vocabulary(docs.sparkSession, tokenizer_path)

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text")
        frequencies, words = word_frequencies(texts)
        _, starts = word_ids(spec.value).of_words(words)
        pieces = np.diff(starts)[frequencies["word"].to_numpy()]
        tokens = np.bincount(frequencies["row"].to_numpy(), minlength=len(texts),
                             weights=pieces * frequencies["frequency"].to_numpy())
        tokens = pa.array(tokens.astype(np.int64))
        return pa.record_batch([part.column("id"), pc.binary_length(texts).cast(pa.int64()), tokens,
                                pc.greater(tokens, limit)],
                               [id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, {"id": id_col, "text": text_col},
                     f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean", count)
