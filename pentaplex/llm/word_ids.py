"""Token ids from a local ``tokenizers`` file whose tokens never span white space.

Such a tokenizer gives a text the ids of its words, one after the other. Each distinct word is
therefore encoded once per worker process, and a text's ids are looked up and joined.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pentaplex.llm.batches import ranges, words_of

# Words kept per worker process before it starts afresh; about 100 MB.
MEMORY_WORDS = 500_000
# Longer words seldom come back, and would push out those that do.
KEPT_CHARS = 12

# ASCII marks that end a word and start a token of their own. Marks that also begin a token
# with the letters after them, or that appear in special tokens, are not among them.
MARKS = "!,.?;:#$%&*"

PROBE = "Ab,cd 'tis don't\tx1\n<|endoftext|> Zoë!!  naïve"


def vocabulary(spark: SparkSession, path: str | None = None, name: str = "word_bpe_49k.json"):
    """The tokenizer file, sent once to each executor.

    ``path`` is the file, or the folder that holds ``name``; it defaults to ``TOKENIZER_DIR``.
    The file is a fixed vocabulary of a few MB, whatever the size of the corpus.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class WordIds(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._encode(PROBE) != b"".join(map(self._encode, PROBE.split())):
            raise ValueError("this tokenizer has tokens that depend on white space")
        # How the model sees each Latin letter once it is normalized and split into bytes.
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.letters = {ord(c): split.pre_tokenize_str(normal.normalize_str(c))[0][0]
                        for c in map(chr, range(256)) if c.isalpha()}

    def _encode(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem.isalpha() and max(stem) < "\u0100":
            # The model alone is several times faster than the whole pipeline, which leaves a word of
            # Latin letters in one piece and changes each letter for itself.
            tokens = self.tokenizer.model.tokenize(stem.translate(self.letters))
            ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
            if len(stem) < len(word):
                ids += self[word[len(stem):]]
        else:
            ids = self._encode(word)
        if len(word) <= KEPT_CHARS:
            self[word] = ids
        return ids

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and where each word's ids start."""
        if len(self) > MEMORY_WORDS:
            self.clear()
        found = list(map(self.__getitem__, words.to_pylist()))
        bounds = np.zeros(len(found) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=bounds[1:])
        return np.frombuffer(b"".join(found), dtype="<u4"), bounds

    def of_texts(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids start.

        With ``end_id``, that id follows each text.
        """
        bounds, codes, words = words_of(texts)
        if end_id is not None:
            codes = np.insert(codes, bounds[1:], len(words))
            bounds = bounds + np.arange(len(bounds))
        ids, starts = self.of_words(words)
        if end_id is not None:
            ids, starts = np.append(ids, np.uint32(end_id)), np.append(starts, len(ids) + 1)
        lengths = np.diff(starts)[codes]
        taken = ids[ranges(starts[codes], lengths)]
        return taken, np.concatenate([[0], np.cumsum(lengths)])[bounds]


_LOADED: dict[int, WordIds] = {}


def word_ids(spec: bytes) -> WordIds:
    """The word table of this worker process for a tokenizer file."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordIds(spec)
    return _LOADED[key]
