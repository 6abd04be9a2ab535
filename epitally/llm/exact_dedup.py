"""Exact deduplication using per-partition Patricia tries.

Texts are partitioned by length and content hash. Each task inserts the full bytes of its texts
into a radix trie, whose terminal nodes store the minimum id seen. The same trie pre-aggregates
duplicates map-side, so a reducer receives a hot text about once per input task.

A trie that exceeds its memory budget spills by subtree: map-side into the shuffle, and
reduce-side into the output, which is safe because the reducer's input is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    length,
    lit,
    row_number,
    sha2,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays, corpus
from epitally.llm.radix_trie import RadixTrie
from epitally.llm.shuffles import salt_column

KeepStrategy = Literal["smallest", "largest"]

MAX_TRIE_BYTES = 32 * 2**20

_DUPLICATE_GROUP_SCHEMA = pa.schema(
    [
        ("text", pa.binary()),
        ("smallest", pa.int64()),
        ("group_size", pa.int64()),
        ("slices", pa.list_(pa.int32())),
    ]
)


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Group identical texts, and mark the row with the smallest or largest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input
    row. Each task's trie holds about ``trie_bytes``, or a single text if that is larger.

    Null and empty texts are treated as equal. Exactly one row per group is kept, even if entire
    rows are duplicated; a row with a null id is kept only if all ids in its group are null.
    Empty input returns no rows. Other columns are ignored.
    """
    return _mark_duplicates(docs, keep, trie_bytes).drop("row")


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return _mark_duplicates(docs, keep, trie_bytes).where("kept").select("row.*")


def _mark_duplicates(docs: DataFrame, keep: KeepStrategy, trie_bytes: int) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep the 'smallest' or the 'largest' id, not {keep!r}")
    # Bitwise NOT reverses the sort order of ids and can't overflow.
    sort_key = bitwise_not if keep == "largest" else col
    rows = docs.select(
        corpus.row_struct(), corpus.doc_id(), corpus.text_bytes().alias("text")
    )
    rows = rows.withColumn("slice", salt_column(rows, "doc_id"))
    digest = sha2("text", 256).alias("text_sha256")
    merge_args = partial(_merge_duplicates, trie_bytes=trie_bytes), from_arrow_schema(
        _DUPLICATE_GROUP_SCHEMA
    )
    duplicate_groups = (
        rows.select(
            "text",
            sort_key("doc_id").alias("smallest"),
            lit(1).alias("group_size"),
            array("slice").alias("slices"),
        )
        .mapInArrow(*merge_args)
        .withColumns({"length": length("text"), "content_hash": xxhash64("text")})
        .repartition("length", "content_hash")
        .sortWithinPartitions("length", "content_hash")
        .mapInArrow(*merge_args)
        # Emit one row per salt in the group, to spread a large group's join across tasks.
        .select(
            digest,
            explode("slices").alias("slice"),
            sort_key("smallest").alias("keep_id"),
            "group_size",
        )
    )
    dedup_window = Window.partitionBy("text_sha256", "slice", "doc_id").orderBy(
        "doc_id"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(dedup_window) == 1
    )
    return (
        rows.select("row", "doc_id", "slice", digest)
        .join(duplicate_groups, ["text_sha256", "slice"])
        .select(
            "row",
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
        )
    )


@dataclass(slots=True)
class _DuplicateGroup:
    """Aggregation state for rows with the same text, stored in a terminal trie node."""

    smallest: int | None = None
    count: int = 0
    slices: set[int] = field(default_factory=set)

    def add(self, min_id: int | None, count: int, salts: list[int]) -> None:
        if min_id is not None and (self.smallest is None or min_id < self.smallest):
            self.smallest = min_id
        self.count += count
        self.slices.update(salts)


def _merge_duplicates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows by text, never spilling within a run of equal ``content_hash``, if present."""
    trie, prev_hash = RadixTrie(), None
    for batch in arrays.split_batches_by_bytes(batches, "text", 2**20):
        columns = batch.to_pydict()
        hashes = columns.get("content_hash", [None] * len(batch))
        for content_hash, text, *group_stats in zip(
            hashes, *map(columns.get, _DUPLICATE_GROUP_SCHEMA.names)
        ):
            if content_hash is None or content_hash != prev_hash:
                yield from _spill(trie, down_to=trie_bytes)
            prev_hash = content_hash
            node = trie.terminal(text)
            node.value = node.value or _DuplicateGroup()
            node.value.add(*group_stats)
    yield from _spill(trie, down_to=0)


def _spill(trie: RadixTrie, down_to: int) -> Iterator[pa.RecordBatch]:
    while trie.bytes_held > down_to:
        for entries in batched(trie.spill(), 256):
            rows = [
                (text, group.smallest, group.count, list(group.slices))
                for text, group in entries
            ]
            yield arrays.rows_to_batch(rows, _DUPLICATE_GROUP_SCHEMA)
