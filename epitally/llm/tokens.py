"""Tokenize documents and split the token ids into chunks that fit a model's context window."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding, Tokenizer

from epitally.llm import arrays, corpus

# Size limits for the text a task encodes per batch and for each worker's word-to-ids cache.
_ENCODED_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 48 * 2**20

# Tokenize uncached words in batches of this size to amortize the high per-call overhead.
_WORDS_PER_CALL = 128

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition file and the end-of-document token id.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable and is read only on the
    driver. Set ``word_by_word`` if the tokenizer drops whitespace and no token spans it. Each word
    is then encoded once and cached, which produces the same ids several times faster.
    """

    file_name: str
    end_id: int
    word_by_word: bool = False
    folder: str | None = None

    def read(self) -> str:
        """Read the tokenizer definition from disk."""
        folder = self.folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"name the folder of {self.file_name}, or set TOKENIZER_DIR"
            )
        return Path(folder, self.file_name).read_text("utf-8")


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize full texts, append the end token, and split into chunks of up to ``max_length`` ids.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in
    the document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one
    chunk containing only the end token. Rows are encoded independently, including duplicates and
    rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("a piece holds at least one token")
    # Workers reuse broadcast values across tasks, so an encoder stored in this dict is reused too.
    # Broadcast only built-in types, since workers may not have this package installed.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": vocabulary.read()})
    texts = docs.select(corpus.doc_id(), corpus.text().alias("text"))
    tokenize = partial(
        _tokenize_batches, vocabulary=vocabulary, shared=shared, max_length=max_length
    )
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))


class _CachingEncoder:
    """Text encoder that caches words and their token ids in two compact Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary, definition: str):
        self._definition = definition
        self._word_by_word = vocabulary.word_by_word
        self._end_id = vocabulary.end_id
        self._tokenizer = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text, with the end token appended."""
        if self._word_by_word:
            word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
            words = pc.dictionary_encode(word_lists.flatten())
            ids_per_word = self._ids_of(words.dictionary).take(words.indices)
            ids = ids_per_word.values.to_numpy()
            text_offsets = ids_per_word.offsets.take(word_lists.offsets).to_numpy()
            encoded = (ids[start:end] for start, end in pairwise(text_offsets))
        else:
            encoded = (self._tokenize(text.as_py()).ids for text in texts)
        return (np.append(ids, self._end_id).astype("<u4") for ids in encoded)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct ``words``, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            midpoint = len(self._words) // 2
            self._words, self._ids = self._words[:midpoint], self._ids[:midpoint]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_batches = batched(
            uncached_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenize_words, word_batches)])
        self._words, self._ids = pa.concat_arrays([self._words, uncached_words]), ids
        return ids.take(cache_indices)

    def _tokenize_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self._tokenize(" ".join(words))
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return pa.ListArray.from_arrays(
            token_offsets, np.array(encoding.ids, np.uint32)
        )

    def _tokenize(self, text: str) -> Encoding:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    shared: Broadcast,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    encoder = shared.value.setdefault(
        "encoder", _CachingEncoder(vocabulary, shared.value["definition"])
    )
    for batch in arrays.split_batches_by_bytes(batches, "text", _ENCODED_BYTES):
        rows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            for chunk_index, start in enumerate(range(0, len(ids), max_length)):
                chunk = ids[start : start + max_length]
                rows.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
        yield arrays.rows_to_batch(rows, _PIECE_SCHEMA)
