"""Bin-pack document chunks into as few training sequences as possible.

Chunks are hash-partitioned into bounded-size shards, each an independent bin-packing problem with
the corpus's length distribution. Each shard is solved with an island-model genetic algorithm.
Between epochs, a shuffle migrates each island's best individual to the next island. After the
last epoch, the best packing for each shard is selected.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays
from epitally.llm.bin_evolution import Island
from epitally.llm.shuffles import checkpoint

# One candidate packing of a shard. Each list has one entry per chunk.
_INDIVIDUAL_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("island", pa.int32()),
        ("items", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("bins", pa.list_(pa.int32())),
        ("offsets", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class GeneticPacker:
    """Assigns chunks to sequences of at most ``capacity`` tokens without splitting them.

    A shard has about ``shard_pieces`` chunks and leaves half a sequence unused on average. Each
    of its ``islands`` keeps ``population`` packings and produces up to ``generations`` offspring
    in each of the ``epochs``. The result is never worse than best-fit decreasing on the shard.
    """

    capacity: int = 4096
    shard_pieces: int = 4096
    islands: int = 2
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0

    def __post_init__(self):
        sizes = self.capacity, self.shard_pieces, self.islands, self.epochs
        if min(sizes) < 1 or self.population < 2:
            raise ValueError(
                "sizes must be positive, and a population needs two parents"
            )

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` column.

        Each row is placed independently, including duplicates. Existing columns with these names
        are overwritten and all others are preserved. Empty input returns no rows. Raises
        ``ValueError`` if a length is null, negative or exceeds the capacity.
        """
        items = checkpoint(
            chunks.drop("sequence_id", "offset").select(
                struct("*").alias("row"),
                col("length").cast("long").alias("length"),
                monotonically_increasing_id().alias("item"),
            )
        )
        is_valid_length = col("length").between(0, self.capacity)
        count, valid_count = items.agg(F.count("*"), count_if(is_valid_length)).first()
        if valid_count < count:
            raise ValueError(
                f"{count - valid_count} pieces have no length from 0 to {self.capacity}"
            )

        shard = pmod(
            xxhash64("item"), lit(max(math.ceil(count / self.shard_pieces), 1))
        )
        individuals = (
            items.groupBy(shard.alias("shard"))
            .agg(sort_array(collect_list(struct("item", "length"))).alias("problem"))
            .select(
                "shard",
                explode(sequence(lit(0), lit(self.islands - 1))).alias("island"),
                col("problem.item").alias("items"),
                col("problem.length").alias("lengths"),
            )
        )
        for epoch in range(self.epochs):
            individuals = self._run_epoch(individuals, epoch)

        ranked = struct(array_max("bins").alias("last"), "bins", "offsets", "items")
        assignments = (
            individuals.groupBy("shard")
            .agg(F.min(ranked).alias("best"))
            .select(
                "shard", inline(arrays_zip("best.items", "best.bins", "best.offsets"))
            )
            .toDF("shard", "item", "bin", "offset")
        )
        sequence_id = (shiftleft("shard", 32) + col("bin")).alias("sequence_id")
        return items.join(assignments, "item").select("row.*", sequence_id, "offset")

    def _run_epoch(self, individuals: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(table: pa.Table) -> pa.Table:
            shard, island_id, items, lengths = (
                table[name][0].as_py() for name in _INDIVIDUAL_SCHEMA.names[:4]
            )
            rng = random.Random(f"{self.seed} {shard} {island_id} {epoch}")
            island = Island(lengths, self.capacity, rng)
            initial_population = (
                [island.packing(bins) for bins in table["bins"].to_pylist()]
                if epoch
                else []
            )
            survivors = island.evolve(
                initial_population, self.population, self.generations
            )
            migrant = ((island_id + 1) % self.islands, survivors[0])
            output_rows = [
                (shard, destination, items, lengths, *island.places(packing))
                for destination, packing in [
                    migrant,
                    *((island_id, packing) for packing in survivors),
                ]
            ]
            return pa.Table.from_batches(
                [arrays.rows_to_batch(output_rows, _INDIVIDUAL_SCHEMA)]
            )

        islands = individuals.groupBy("shard", "island")
        return islands.applyInArrow(
            evolve_island, from_arrow_schema(_INDIVIDUAL_SCHEMA)
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``doc_ids``, ``offsets`` and ``ids`` for each packed sequence.

    The offsets mark document boundaries so that a trainer can mask cross-document attention.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
