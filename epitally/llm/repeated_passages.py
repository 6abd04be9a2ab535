"""Exact substring deduplication with suffix arrays, keeping each passage's first occurrence.

A *window* is ``length`` bytes of one document, and its *anchor* (minimizer) is the minimum hash of
its n-grams. Identical windows have the same anchor, so the corpus's suffix array splits into
independent partitions, one per anchor. Adjacent windows usually share an anchor and are shuffled
together as a *run*.

1. Count anchors without shuffling their bytes. A run whose anchor occurs once has no duplicates.
2. Shuffle the bytes of the remaining runs by anchor and sort them by bucket-pointer refinement.
   Join the earliest window of each bucket back to its document.
3. Remove the bytes covered by candidate windows that are not the earliest in their bucket.

Hashes are only used for partitioning; equality is determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, row_number, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays, corpus
from epitally.llm.bucket_pointers import compute_bucket_pointers
from epitally.llm.corpus import DOCUMENT_KEY
from epitally.llm.shuffles import checkpoint

# Sized so that a task's working arrays fit in the CPU cache.
_HASH_BLOCK_BYTES = 2**15
_SORT_BATCH_BYTES = 30_000

# Anchors with at least this many runs in a batch are pre-aggregated before the shuffle.
_FREQUENT_ANCHOR_THRESHOLD = 8

_POSITION_FIELDS = [
    ("doc_order", pa.int64()),
    ("checksum", pa.int32()),
    ("start", pa.int32()),
]
_RUN_SCHEMA = pa.schema([*_POSITION_FIELDS, ("windows", pa.int32())])
_ANCHORED_RUN_SCHEMA = pa.schema(
    [
        *_RUN_SCHEMA,
        ("anchor", pa.int64()),
        ("weight", pa.int64()),
        ("tally", pa.int64()),
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("part", pa.int64()), ("segment", pa.binary())]
)
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, max_partition_runs: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are compared on the original input, may overlap and never span documents. Each input
    row produces ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans, end-exclusive) and
    ``kept`` (the remaining bytes; a removal may split a multi-byte character).

    An anchor with more than ``max_partition_runs`` runs is further partitioned by window content,
    so no task sorts more than that at once. This affects the plan, never the result.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Long texts are
    hashed in blocks. Null ids sort last and ties on id are broken by checksum. Rows with the same
    id and text are treated as one document and get the same result. Empty input returns no rows.
    Other columns are ignored.
    """
    if length < 1:
        raise ValueError("a passage has at least one byte")
    join_keys = list(DOCUMENT_KEY)
    texts = docs.select(
        corpus.doc_id(), *corpus.document_key(), corpus.text_bytes().alias("text")
    )
    candidates = (
        _find_candidate_runs(texts, length, max_partition_runs)
        .groupBy(join_keys)
        .agg(
            collect_list(struct("start", "windows", "anchor", "crowded")).alias(
                "suspects"
            )
        )
    )
    # Both consumers below read all columns, so the texts are shuffled only once.
    texts_with_candidates = texts.join(candidates, join_keys, "left")
    dedup_window = Window.partitionBy("part", "segment").orderBy(*join_keys, "start")
    earliest = (
        texts_with_candidates.mapInArrow(
            partial(_extract_segments, length=length),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
        .repartition("part")
        .withColumn("copy", row_number().over(dedup_window))
        .where("copy = 1")
        .drop("copy")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_find_earliest_windows, length=length),
            from_arrow_schema(_RUN_SCHEMA),
        )
        .groupBy(join_keys)
        .agg(collect_list(struct("start", "windows")).alias("earliest"))
    )
    return texts_with_candidates.join(earliest, join_keys, "left").mapInArrow(
        partial(_remove_repeats, length=length), from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_candidate_runs(
    texts: DataFrame, length: int, max_partition_runs: int
) -> DataFrame:
    """Return runs that may contain duplicates, flagging those with a skewed anchor as ``crowded``.

    When an anchor is frequent in a batch, a single run carries the batch's partial count to the
    anchor's task. The other runs have weight 0, are partitioned separately by their ``tally`` key,
    and get the total from that run afterwards.
    """
    # Sort so that a retried task sees the same batches regardless of input row order.
    runs = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        partial(_compute_anchor_runs, length=length),
        from_arrow_schema(_ANCHORED_RUN_SCHEMA),
    )
    anchor_window = Window.partitionBy("anchor", when(col("weight") == 0, col("tally")))
    runs_with_totals = checkpoint(
        runs.withColumn("total", F.sum("weight").over(anchor_window)).where(
            "total != 1"
        )
    )
    preaggregated_runs = runs_with_totals.where("tally IS NOT NULL").withColumn(
        "total", F.max("total").over(Window.partitionBy("anchor", "tally"))
    )
    return (
        runs_with_totals.where("tally IS NULL")
        .unionByName(preaggregated_runs)
        .select(
            *_RUN_SCHEMA.names,
            "anchor",
            (col("total") > max_partition_runs).alias("crowded"),
        )
    )


def _compute_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        data, offsets = arrays.bytes_and_offsets(batch["text"])
        boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
        blocks = [
            _compute_block_runs(data, block_start, boundaries, length)
            for block_start in range(0, len(data) - length + 1, _HASH_BLOCK_BYTES)
        ]
        if not blocks:
            continue
        runs = np.concatenate(blocks, axis=1)
        rows = np.searchsorted(offsets, runs[0], "right") - 1
        in_bounds = runs[0] + length <= offsets[rows + 1]
        (starts, window_counts, anchors, weights), rows = (
            runs[:, in_bounds],
            rows[in_bounds],
        )
        doc_order, checksum = (batch[name].to_numpy()[rows] for name in DOCUMENT_KEY)

        _, first_indices, group_ids, counts = np.unique_all(anchors)
        is_frequent = counts >= _FREQUENT_ANCHOR_THRESHOLD
        weights[is_frequent[group_ids]] = 0
        weights[first_indices[is_frequent]] = counts[is_frequent]
        tally_keys = pa.array(
            doc_order[first_indices[group_ids]], mask=~is_frequent[group_ids]
        )
        columns = [
            doc_order,
            checksum,
            starts - offsets[rows],
            window_counts,
            anchors,
            weights,
            tally_keys,
        ]
        yield pa.record_batch(columns, schema=_ANCHORED_RUN_SCHEMA)


def _compute_block_runs(
    data: np.ndarray, block_start: int, boundaries: np.ndarray, length: int
) -> np.ndarray:
    """Return the start, window count, anchor and weight of each run in a block.

    Runs are also split at ``boundaries``. The weight is 2 if the anchor recurs within the run,
    since the run may then contain duplicates of its own windows.
    """
    ngram_size = max(length // 4, 1)
    block = data[block_start : block_start + _HASH_BLOCK_BYTES + length - 1].astype(
        np.uint64
    )
    hashes = arrays.sliding_reduce(arrays.combine_hashes, block, ngram_size).view(
        np.int64
    )
    anchors = arrays.sliding_reduce(np.minimum, hashes, length - ngram_size + 1)
    is_run_start = arrays.run_start_mask(anchors)
    low, high = np.searchsorted(boundaries, [block_start, block_start + len(anchors)])
    is_run_start[boundaries[low:high] - block_start] = True
    starts = np.flatnonzero(is_run_start)
    anchor_recurs = (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
    weights = np.ones(len(starts), np.int64)
    weights[np.searchsorted(starts, np.flatnonzero(anchor_recurs), "right") - 1] = 2
    window_counts = np.diff(starts, append=len(anchors))
    return np.stack([block_start + starts, window_counts, anchors[starts], weights])


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract each candidate run's bytes, deduplicating per batch and keeping the earliest."""
    for batch in batches:
        regular_segments, skewed_segments = {}, {}
        keys = zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY), strict=True)
        for key, text, runs in zip(
            keys, batch["text"], arrays.iter_tuple_lists(batch["suspects"])
        ):
            text = text.as_py()
            for start, window_count, anchor, is_skewed in runs:
                segment = text[start : start + window_count + length - 1]
                earliest_rows = skewed_segments if is_skewed else regular_segments
                row = (*key, start, anchor, segment)
                earliest_rows[segment] = min(earliest_rows.get(segment, row), row)
        yield arrays.rows_to_batch(regular_segments.values(), _SEGMENT_SCHEMA)
        yield from _split_into_windows(
            arrays.rows_to_batch(skewed_segments.values(), _SEGMENT_SCHEMA), length
        )


def _split_into_windows(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into distinct windows, using each window's hash as its partition key."""
    for batch in arrays.split_batches_by_bytes(
        [segments.sort_by("part")], "segment", 8 * _SORT_BATCH_BYTES
    ):
        earliest_rows = {}
        for *key, start, _, segment in zip(*batch.to_pydict().values(), strict=True):
            for offset in range(len(segment) - length + 1):
                window = segment[offset : offset + length]
                row = (
                    *key,
                    start + offset,
                    xxhash.xxh3_64_intdigest(window) >> 1,
                    window,
                )
                earliest_rows[window] = min(earliest_rows.get(window, row), row)
        yield arrays.rows_to_batch(earliest_rows.values(), _SEGMENT_SCHEMA)


def _find_earliest_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort batches of complete ``part`` groups and yield each bucket's earliest window."""
    sub_batches = arrays.split_batches_by_bytes(batches, "segment", _SORT_BATCH_BYTES)
    for batch in arrays.align_batches_by_key(sub_batches, "part"):
        batch = batch.sort_by([(name, "ascending") for name, _ in _POSITION_FIELDS])
        data, offsets = arrays.bytes_and_offsets(batch["segment"])
        segment_ends = np.repeat(offsets[1:], np.diff(offsets))
        window_starts = np.flatnonzero(np.arange(len(data)) + length <= segment_ends)
        earliest_by_bucket = np.full(len(data), len(data))
        np.minimum.at(
            earliest_by_bucket,
            compute_bucket_pointers(data, length)[window_starts],
            window_starts,
        )

        earliest = np.sort(earliest_by_bucket[earliest_by_bucket < len(data)])
        rows = np.searchsorted(offsets, earliest, "right") - 1
        run_starts = np.flatnonzero(
            arrays.run_start_mask(earliest + rows - np.arange(len(earliest)))
        )
        rows = rows[run_starts]
        doc_order, checksum, start = (
            batch[name].to_numpy()[rows] for name, _ in _POSITION_FIELDS
        )
        start = start + earliest[run_starts] - offsets[rows]
        window_counts = np.diff(run_starts, append=len(earliest))
        yield pa.record_batch(
            [doc_order, checksum, start, window_counts], schema=_RUN_SCHEMA
        )


def _remove_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", 2**22):
        rows = []
        for doc_id, text, candidates, earliest in zip(
            batch["doc_id"].to_pylist(),
            batch["text"].to_pylist(),
            arrays.iter_tuple_lists(batch["suspects"]),
            arrays.iter_tuple_lists(batch["earliest"]),
            strict=True,
        ):
            spans = (
                _find_repeated_spans(len(text), candidates, earliest, length)
                if candidates
                else []
            )
            boundaries = [0, *(offset for span in spans for offset in span), len(text)]
            deduplicated_text = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            rows.append((doc_id, len(text), spans, deduplicated_text))
        yield arrays.rows_to_batch(rows, _RESULT_SCHEMA)


def _find_repeated_spans(
    text_length: int, candidates: list, earliest: list, length: int
) -> list[tuple[int, int]]:
    """Return the maximal byte spans covered by candidate windows that aren't first occurrences."""
    duplicate_mask = np.zeros(text_length, bool)
    for runs, is_duplicate in ((candidates, True), (earliest, False)):
        for start, window_count, *_ in runs:
            duplicate_mask[start : start + window_count] = is_duplicate
    spans = []
    for start, end in zip(
        *(offsets.tolist() for offsets in arrays.find_true_runs(duplicate_mask)),
        strict=True,
    ):
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end + length - 1))
    return spans
