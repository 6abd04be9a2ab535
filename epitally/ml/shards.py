"""Training data cached as bounded-size matrices for iterative solvers."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import BinaryType, LongType, StructType

from epitally.functions.vectors import to_matrix

# Sentinel label for a row that is excluded from a target.
EXCLUDED_LABEL = -1

# Partial sums whose total size exceeds this are reduced before being collected to the driver.
_MAX_COLLECT_BYTES = 2**19

# Number of rows a task serializes or deserializes at a time.
_CHUNK_ROWS = 2**13

_SCHEMA = StructType().add("shard", LongType()).add("data", BinaryType())


class Block(NamedTuple):
    """The feature matrix, 0/1 labels and 64-bit id hashes for a batch of rows."""

    x: np.ndarray
    y: np.ndarray
    keys: np.ndarray


Sums = Sequence[np.ndarray | float]
Statistic = Callable[[Block], Sums]


class CondensedStatistic(NamedTuple):
    """A statistic with large sums, plus a function that reduces the total to what a solver needs.

    ``condense`` runs wherever the final aggregation does, so a Hessian or histogram can stay on
    the executors. Its closure is copied, so it must not mutate captured state. Named tuples in its
    result are returned as plain tuples, because executors don't import this package.
    """

    statistic: Statistic
    condense: Callable[[Sums], Any]

    def __call__(self, block: Block) -> Sums:
        return self.statistic(block)


class Shards:
    """A cached table with one shard per partition of ``df``, stored in bounded-size chunks.

    Each pass is a new map over this table, so lineage doesn't grow with the number of passes, and
    a lost shard is recomputed from its source rows.
    """

    def __init__(self, df: DataFrame, count: int):
        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rechunk_batches(batches):
                labels = to_matrix(table["labels"]).astype(np.int8)
                arrays = to_matrix(table["features"]), labels, table["key"].to_numpy()
                yield _serialize_shard(TaskContext.get().partitionId(), arrays)

        keyed_df = df.select("features", "labels", xxhash64("id").alias("key"))
        self._packed = keyed_df.mapInArrow(serialize_partition, _SCHEMA).persist()
        self.count = count
        self._sum_bytes = math.inf

    def sum(
        self,
        requests: Sequence[tuple[int, Statistic]],
        rows_at_once: int = 4096,
        fan_in: int = 32,
    ) -> list:
        """Sum each ``(label_index, statistic)`` request over its target's rows in a single pass.

        Statistics are computed in batches of ``rows_at_once`` rows. Partial sums are tree-reduced,
        ``fan_in`` at a time and always in shard order, which bounds memory per process and makes
        the result bitwise reproducible. Only the total is collected, unless the previous pass's
        sums were too small to justify an extra stage.

        A ``CondensedStatistic`` returns its condensed total, or the ``LinAlgError`` raised while
        condensing it.
        """
        condensers = [getattr(statistic, "condense", list) for _, statistic in requests]

        def sum_block(
            x: np.ndarray, labels: np.ndarray, keys: np.ndarray
        ) -> list[Sums]:
            blocks = [
                Block(*(array[y != EXCLUDED_LABEL] for array in (x, y, keys)))
                for y in labels.T
            ]
            return [
                statistic(blocks[label_index]) for label_index, statistic in requests
            ]

        def sum_blocks(arrays: Sequence[np.ndarray]) -> Iterator[list[Sums]]:
            split_indices = range(rows_at_once, len(arrays[0]), rows_at_once)
            return map(sum_block, *(np.split(array, split_indices) for array in arrays))

        def serialize_sums(
            shard_id: int, sums: list[Sums], num_partitions: int
        ) -> pa.RecordBatch:
            return _serialize_shard(
                shard_id,
                _condense_totals(condensers, sums) if num_partitions == 1 else sums,
            )

        def sum_shards(
            count: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, chunks in groupby(
                _deserialize_shards(batches), lambda chunk: chunk[0]
            ):
                block_sums = (
                    sums for _, arrays in chunks for sums in sum_blocks(arrays)
                )
                yield serialize_sums(shard_id, reduce(_add_sums, block_sums), count)

        def merge_sums(
            count: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = _deserialize_shards(batches)
            for shard_id, first in partial_sums:
                total = reduce(_add_sums, (sums for _, sums in partial_sums), first)
                yield serialize_sums(shard_id // fan_in, total, count)

        num_partitions = self.count
        sums_df = self._packed.mapInArrow(partial(sum_shards, num_partitions), _SCHEMA)
        while num_partitions > max(
            min(_MAX_COLLECT_BYTES / self._sum_bytes, fan_in), 1
        ):
            num_partitions = math.ceil(num_partitions / fan_in)
            repartitioned_df = sums_df.repartitionById(
                num_partitions, expr(f"int(shard div {fan_in})")
            )
            sorted_df = repartitioned_df.sortWithinPartitions("shard")
            sums_df = sorted_df.mapInArrow(partial(merge_sums, num_partitions), _SCHEMA)
        collected = [pickle.loads(row.data) for row in sorted(sums_df.collect())]
        if num_partitions > 1:
            collected = [_condense_totals(condensers, reduce(_add_sums, collected))]
        ((results, self._sum_bytes),) = collected
        return results

    def release(self) -> None:
        """Unpersist the shards cached on the executors."""
        self._packed.unpersist()


def _rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into chunks whose boundaries don't depend on the input batch sizes."""
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) > _CHUNK_ROWS:
            yield table.slice(0, _CHUNK_ROWS)
            table = table.slice(_CHUNK_ROWS)
        buffer = table.to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_shard(shard_id: int, arrays: Sequence) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": [shard_id], "data": [pickle.dumps(arrays, protocol=5)]}
    )


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Sequence]]:
    for batch in batches:
        for shard_id, data in zip(batch["shard"], batch["data"]):
            yield shard_id.as_py(), pickle.loads(data.as_buffer())


def _condense_totals(
    condensers: Sequence[Callable[[Sums], Any]], totals: list[Sums]
) -> tuple[list, int]:
    """Return the condensed totals and the serialized size of the original totals in bytes.

    A ``LinAlgError`` is returned in place of its result, so one failure doesn't affect the others.
    """
    results = []
    for condense, total in zip(condensers, totals):
        try:
            results.append(_to_builtin(condense(total)))
        except np.linalg.LinAlgError as error:
            results.append(error)
    return results, len(pickle.dumps(totals, protocol=5))


def _to_builtin(value: Any) -> Any:
    if isinstance(value, tuple):
        return tuple(map(_to_builtin, value))
    return list(map(_to_builtin, value)) if isinstance(value, list) else value


def _add_sums(first: list[Sums], second: list[Sums]) -> list[Sums]:
    return [[a + b for a, b in zip(*pair)] for pair in zip(first, second)]
