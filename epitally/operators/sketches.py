"""Weighted quantile sketches.

A sketch keeps values at evenly spaced ranks, each with the weight accumulated since the previous
one. A group's values are hash-partitioned into slices, and compressing each slice to ``points``
values bounds the rank error by ``1 / points`` of the group's weight.

Values are packed into arrays for the shuffle, so a key is sent once per packed row instead of once
per value. A small group is compressed in one step. A large group is split by slice: each slice is
read with its total weight first and then its bins in ascending order, so a task holds only one
bin in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.functions.expressions import named_columns, quoted
from epitally.operators.skew import HotKeys

# ``part`` is the slice id for groups that are split by slice, and null otherwise.
_GROUP_COLUMNS = ("overall", "member", "column_name", "part")
_ARRAY_COLUMNS = ("slice", "value", "weight")
_VALUES_PER_CHUNK = 2**18


def build_sketches(
    df: DataFrame,
    columns: Sequence[str],
    hot_keys: HotKeys,
    points: int,
    quantiles: int,
) -> DataFrame:
    """Build per-member and overall sketches of ``columns``; ``df`` needs ``member`` and ``weight``.

    Returns ``overall``, ``member``, ``column_name``, ``value`` and ``weight``. Sketches of members
    not in ``hot_keys`` are further compressed to ``quantiles`` values.
    """
    num_slices = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    schema = (
        f"overall BOOLEAN, member {dict(df.dtypes)['member']}, column_name STRING, part INT, "
        "bin DOUBLE, total BIGINT, slice ARRAY<INT>, value ARRAY<DOUBLE>, weight ARRAY<BIGINT>"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    projections = {"weight": "bigint(weight)"}
    for index, name in enumerate(map(quoted, columns)):
        projections[f"slice_{index}"] = f"int(pmod(xxhash64({name}), {num_slices}))"
        projections[f"value_{index}"] = f"double({name})"

    def repartition_and_sort(packed_df: DataFrame) -> DataFrame:
        return packed_df.repartition(*_GROUP_COLUMNS).sortWithinPartitions(
            *_GROUP_COLUMNS, "bin"
        )

    is_hot = xxhash64("member").isin(list(hot_keys))
    values_df = df.select("member", is_hot.alias("hot"), *named_columns(**projections))
    packed_df = values_df.mapInArrow(partial(_pack_rows, arrow_schema, columns), schema)
    packed_df = repartition_and_sort(packed_df).mapInArrow(
        partial(_compress_member_sketches, arrow_schema, points, quantiles), schema
    )
    packed_df = repartition_and_sort(packed_df).mapInArrow(
        partial(_compress_overall_sketches, points), schema
    )
    return packed_df.selectExpr(
        *_GROUP_COLUMNS[:-1], "inline(arrays_zip(value, weight))"
    )


def _pack_rows(
    schema: pa.Schema, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_batches in _chunk_by_size((batch, len(batch)) for batch in batches):
        chunk = pa.Table.from_batches(chunk_batches)
        for index, name in enumerate(columns):
            entries = chunk.select(
                ["member", "hot", f"slice_{index}", f"value_{index}", "weight"]
            )
            entries = entries.rename_columns(["member", "divided", *_ARRAY_COLUMNS])
            yield from _packed(
                schema, False, name, entries.filter(entries["value"].is_valid())
            )


def _compress_member_sketches(
    schema: pa.Schema, points: int, quantiles: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each member's final sketch, and repack the compressed values for the overall sketch."""
    for chunk in _chunk_by_size(
        (sketch, len(sketch[1][0])) for sketch in _compress_groups(points, batches)
    ):
        member_sketches, sketches_by_column = [], {}
        for (overall, member, name, part), arrays in chunk:
            sketches_by_column.setdefault(name, []).append(arrays)
            slices, values, weights = arrays
            if part is None:
                _, values, cum_weights = _compress_slices(
                    np.zeros_like(slices), values, weights, quantiles
                )
                weights = np.diff(cum_weights, prepend=0)
            member_sketches.append(
                _pack_group((overall, member, name, part), values, weights)
            )
        yield pa.RecordBatch.from_pylist(member_sketches, schema)
        for name, sketches in sketches_by_column.items():
            entries = dict(zip(_ARRAY_COLUMNS, map(np.concatenate, zip(*sketches))))
            size = len(entries["value"])
            entries["member"] = pa.nulls(size, schema.field("member").type)
            entries["divided"] = np.ones(size, bool)
            yield from _packed(schema, True, name, pa.table(entries))


def _compress_overall_sketches(
    points: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass through the member sketches, which sort first, and compress the overall sketches."""
    for batch in batches:
        num_member_rows = batch["overall"].false_count
        if num_member_rows:
            yield batch.slice(0, num_member_rows)
        if num_member_rows < len(batch):
            overall_batches = chain([batch.slice(num_member_rows)], batches)
            for group_key, (_, values, weights) in _compress_groups(
                points, overall_batches
            ):
                yield pa.RecordBatch.from_pylist(
                    [_pack_group(group_key, values, weights)], batch.schema
                )


def _pack_group(group_key: tuple, values: np.ndarray, weights: np.ndarray) -> dict:
    return dict(zip(_GROUP_COLUMNS, group_key), value=values, weight=weights)


def _packed(
    schema: pa.Schema, overall: bool, column_name: str, entries: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Pack one row per group and bin, plus a null-bin row with each split group's total weight."""
    if not len(entries):
        return
    # Bin values by truncating them to their two most significant bits, which preserves order.
    mantissas, exponents = np.frexp(np.fmin(entries["value"].to_numpy(), np.inf))
    bins = np.ldexp(np.trunc(4 * mantissas) / 4, exponents)
    entries = entries.append_column(
        "part", pc.if_else(entries["divided"], entries["slice"], None)
    )
    entries = entries.append_column("bin", pc.if_else(entries["divided"], bins, 0.0))
    by_part = entries.filter(entries["divided"]).group_by(
        ["member", "part"], use_threads=False
    )
    totals = by_part.aggregate([("weight", "sum")]).rename_columns(
        {"weight_sum": "total"}
    )
    packed_bins = (
        entries.group_by(["member", "part", "bin"], use_threads=False)
        .aggregate([(name, "list") for name in _ARRAY_COLUMNS])
        .rename_columns({f"{name}_list": name for name in _ARRAY_COLUMNS})
    )
    for table in (totals, packed_bins):
        columns = {field.name: pa.nulls(len(table), field.type) for field in schema}
        columns |= dict(zip(table.column_names, table.columns))
        columns["overall"] = pa.repeat(overall, len(table))
        columns["column_name"] = pa.repeat(column_name, len(table))
        yield from filter(len, pa.table(columns).cast(schema).to_batches())


def _compress_groups(
    points: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[tuple, tuple[np.ndarray, ...]]]:
    """Yield each group's key and compressed slices, values and weights from sorted packed rows."""
    for group_key, runs in groupby(_iter_group_runs(batches), lambda run: run[0][:-1]):
        total_weight = None
        weight_offset = 0
        compressed = []
        for value_bin, bin_runs in groupby(runs, lambda run: run[0][-1]):
            bin_batches = [run for _, run in bin_runs]
            if value_bin is None:
                total_weight = sum(sum(run["total"].to_pylist()) for run in bin_batches)
                continue
            arrays = [
                np.concatenate([run[name].flatten() for run in bin_batches])
                for name in _ARRAY_COLUMNS
            ]
            compressed.append(
                _compress_slices(*arrays, points, weight_offset, total_weight)
            )
            weight_offset += int(arrays[-1].sum())
        slices, values, cum_weights = map(np.concatenate, zip(*compressed))
        yield group_key, (slices, values, np.diff(cum_weights, prepend=0))


def _iter_group_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the runs of consecutive rows in each batch that share a group and bin."""
    for batch in batches:
        offset = 0
        for key, run in groupby(
            zip(*(batch[name].to_pylist() for name in (*_GROUP_COLUMNS, "bin")))
        ):
            run_length = len(list(run))
            yield key, batch.slice(offset, run_length)
            offset += run_length


def _chunk_by_size(sized_items: Iterable[tuple[object, int]]) -> Iterator[list]:
    chunk, chunk_size = [], 0
    for item, size in sized_items:
        chunk.append(item)
        chunk_size += size
        if chunk_size >= _VALUES_PER_CHUNK:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _compress_slices(
    slices: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    points: int,
    weight_offset: int = 0,
    total_weight: int | None = None,
) -> tuple[np.ndarray, ...]:
    """Compress each slice and return the retained slice ids, values and cumulative weights.

    The input holds complete slices unless ``total_weight`` is given. In that case it is a segment
    of a single slice with that total weight, starting after ``weight_offset``.
    """
    order = np.lexsort((values, slices))
    slices, values = slices[order], values[order]
    cum_weights = pc.cumulative_sum_checked(
        weights[order], start=weight_offset
    ).to_numpy()
    is_duplicate = (slices[1:] == slices[:-1]) & (
        (values[1:] == values[:-1]) | np.isnan(values[:-1])
    )
    is_last = np.append(~is_duplicate, True)
    slices, values, cum_weights = slices[is_last], values[is_last], cum_weights[is_last]
    prev_cum_weights, slice_start = np.append(weight_offset, cum_weights[:-1]), 0
    if total_weight is None:
        slice_start = prev_cum_weights[slices.searchsorted(slices)]
        total_weight = (
            cum_weights[slices.searchsorted(slices, "right") - 1] - slice_start
        )
    rank_buckets = [
        np.floor((rank - slice_start) / total_weight * points)
        for rank in (cum_weights, prev_cum_weights)
    ]
    keep_mask = (rank_buckets[0] > rank_buckets[1]) | (
        cum_weights - slice_start == total_weight
    )
    # Adding 0 normalizes -0.0 to 0.0.
    return slices[keep_mask], values[keep_mask] + 0, cum_weights[keep_mask]
