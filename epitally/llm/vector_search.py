"""Approximate nearest neighbour search over balanced posting lists (SPANN, Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to adjacent lists. The centroids form a small graph that each task holds in memory. A
query probes the lists whose centroid distance is within a given ratio of the nearest centroid's.
That ratio is calibrated by measuring recall against brute-force search on a sample of the queries.

Input tables have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if
its vector is null, is all zeros, has a null or non-finite component, or differs from the most
common length. Rows that share an id are deduplicated, keeping the minimum distance. Other columns
are ignored.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from epitally.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    paired_distances,
    squared_distances,
)
from epitally.llm.shuffles import bounded_sample, checkpoint
from epitally.session import create_small_dataframe

_log = logging.getLogger(__name__)

# Number of vectors a task routes or compares at once, and number of queries per tile.
_BLOCK_SIZE = 512
_QUERIES_PER_TILE = 4096

_SAMPLES_PER_LIST = 8
_PAIR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# Candidate distance ratios for calibration; the last one probes every posting list.
_DISTANCE_RATIOS = (*(1 + 0.01 * 1.1**step for step in range(64)), 1e150)


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the index layout.

    Centroids are fitted on at most ``sample_size`` vectors; their count is roughly the square root
    of the row count. Each vector is assigned to up to ``replicas`` posting lists, whose centroids
    are at most ``boundary_ratio`` times as far as the nearest. Lists with more than ``tile_rows``
    rows are searched in slices, which limits the rows per task without dropping any.
    """

    sample_size: int = 32_768
    replicas: int = 3
    boundary_ratio: float = 1.1
    tile_rows: int = 4096
    seed: int = 0


class PostingIndex:
    """An index of all valid vectors, for finding the ``neighbors`` nearest by Euclidean distance.

    Ties are broken by the smaller id. Among identical vectors, only the first ``neighbors + 1``
    ids can appear in a result, so the rest are not indexed.
    """

    def __init__(
        self, vectors: DataFrame, neighbors: int, settings: IndexSettings | None = None
    ):
        if neighbors < 1:
            raise ValueError("ask for at least one neighbour")
        self.neighbors = neighbors
        self.settings = settings or IndexSettings()
        valid_df = _filter_valid_vectors(vectors)
        (self._dimensions,) = valid_df.agg(
            mode(size("embedding"), deterministic=True)
        ).first()
        dedup_window = Window.partitionBy("embedding").orderBy("vec_id")
        self._vectors = checkpoint(
            valid_df.filter(size("embedding") == lit(self._dimensions))
            .withColumn("copy", dense_rank().over(dedup_window))
            .filter(col("copy") <= neighbors + 1)
            .drop("copy")
            .distinct()
        )
        if self._dimensions:
            self._graph = self._fit_graph()
            self._lists_of = partial(_assign_posting_lists, self._graph, self.settings)
            self.postings = checkpoint(_route_to_lists(self._vectors, self._lists_of))

    def search(
        self, queries: DataFrame, recall: float = 0.97, measured: int = 512
    ) -> DataFrame:
        """Return each query's top matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        The score is the exact distance in double precision. A query never matches its own id, and
        an empty index returns no rows. Posting lists are pruned as far as the target ``recall``
        allows, calibrated on a sample of up to ``measured`` queries.
        """
        if not self._dimensions:
            return self._ranked(
                create_small_dataframe(queries.sparkSession, [], _PAIR_SCHEMA)
            )
        queries = _filter_valid_vectors(queries).filter(
            size("embedding") == self._dimensions
        )
        ratio, achieved_recall = self.calibrate(queries, recall, measured)
        _log.info(
            "a distance ratio of %.3g reaches a recall of %.3f", ratio, achieved_recall
        )
        select_lists = partial(
            self._graph.within_ratio, ratio=ratio, at_least=self.neighbors + 1
        )
        probes = checkpoint(_route_to_lists(queries, select_lists))

        # One row per posting list.
        tile_grid = _parts(self.postings, self.settings.tile_rows, "slices").join(
            _parts(probes, _QUERIES_PER_TILE, "blocks"), "list"
        )
        tile_grid = broadcast(checkpoint(tile_grid))
        query_tiles = _group_by_tile(
            probes.join(tile_grid, "list"), own="block", every="slice"
        )
        posting_tiles = _group_by_tile(
            self.postings.join(tile_grid, "list"), own="slice", every="block"
        )
        neighbors = self.neighbors

        def search_tile(tile_queries: pa.Table, postings: pa.Table) -> pa.Table:
            return _find_nearest_pairs(tile_queries, postings, neighbors).drop_columns(
                "embedding"
            )

        return self._ranked(
            query_tiles.cogroup(posting_tiles).applyInArrow(search_tile, _PAIR_SCHEMA)
        )

    def calibrate(
        self, queries: DataFrame, recall: float, measured: int
    ) -> tuple[float, float]:
        """Return the smallest distance ratio meeting ``recall`` on sampled queries, and its recall.

        Ground truth comes from a brute-force search of all vectors. A true neighbour is retrieved
        if and only if the query probes a posting list that contains it.
        """
        sample = bounded_sample(
            _filter_valid_vectors(queries), "vec_id", measured, self.settings.seed + 1
        )
        sample, neighbors = sample.toArrow().sort_by("vec_id"), self.neighbors

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(8 * _BLOCK_SIZE):
                    yield from _find_nearest_pairs(
                        sample, pa.table(chunk), neighbors
                    ).to_batches()

        vector_type = self._vectors.schema["embedding"].dataType.simpleString()
        pairs = self._vectors.mapInArrow(
            search_partition, f"{_PAIR_SCHEMA}, embedding {vector_type}"
        )
        ground_truth = _top_k_per_query(pairs, neighbors).toArrow()
        if not len(ground_truth):
            return _DISTANCE_RATIOS[0], 1.0
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        posting_mask = self._lists_of(_embedding_matrix(ground_truth))

        def recall_at(ratio: float) -> float:
            probe_mask = self._graph.within_ratio(
                _embedding_matrix(sample), ratio, neighbors + 1
            )
            return float((probe_mask[query_indices] & posting_mask).any(axis=1).mean())

        ratio = _DISTANCE_RATIOS[
            bisect_left(
                _DISTANCE_RATIOS, recall, hi=len(_DISTANCE_RATIOS) - 1, key=recall_at
            )
        ]
        return ratio, recall_at(ratio)

    def _fit_graph(self) -> CentroidGraph:
        sample_size = self.settings.sample_size
        seed = self.settings.seed
        sample = bounded_sample(self._vectors, "vec_id", sample_size, seed).toArrow()
        n_lists = min(
            math.isqrt(self._vectors.count()), max(len(sample) // _SAMPLES_PER_LIST, 1)
        )
        return CentroidGraph.over(
            fit_balanced_centroids(_embedding_matrix(sample), n_lists)
        )

    def _ranked(self, pairs: DataFrame) -> DataFrame:
        deduped = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return _top_k_per_query(deduped, self.neighbors).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)


def _route_to_lists(
    vectors: DataFrame, select_lists: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Emit each row once per posting ``list`` that ``select_lists`` selects for its vector."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BLOCK_SIZE):
                block = batch[offset : offset + _BLOCK_SIZE]
                rows, list_ids = np.nonzero(select_lists(_embedding_matrix(block)))
                for start in range(0, len(rows), 16 * _BLOCK_SIZE):
                    chunk = slice(start, start + 16 * _BLOCK_SIZE)
                    yield block.take(rows[chunk]).append_column(
                        "list", pa.array(list_ids[chunk])
                    )

    return vectors.mapInArrow(
        route_partition, vectors.withColumn("list", lit(None).cast("long")).schema
    )


def _parts(routed_df: DataFrame, rows_per_split: int, output_col: str) -> DataFrame:
    return routed_df.groupBy("list").agg(
        ceil(count("*") / rows_per_split).alias(output_col)
    )


def _group_by_tile(routed_df: DataFrame, own: str, every: str):
    """Group rows by tile, hash-partitioning along ``own`` and replicating along ``every``."""
    return routed_df.select(
        *(col(name).alias(name) for name in ("list", "vec_id", "embedding")),
        pmod(xxhash64("vec_id"), col(f"{own}s")).alias(own),
        explode(sequence(lit(0), col(f"{every}s") - 1)).alias(every),
    ).groupBy("list", "slice", "block")


def _assign_posting_lists(
    graph: CentroidGraph, settings: IndexSettings, vectors: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of assignments, with a row per vector and a column per posting list."""
    list_ids, distances = (
        result[:, : settings.replicas] for result in graph.nearest(vectors)
    )
    mask = np.zeros((len(vectors), len(graph.centroids)), bool)
    np.put_along_axis(
        mask, list_ids, distances <= settings.boundary_ratio * distances[:, :1], axis=1
    )
    return mask


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _find_nearest_pairs(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates, with their distances and embeddings."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        query_vectors = _embedding_matrix(queries)
        vectors = _embedding_matrix(candidates)
        for offset in range(0, len(query_vectors), _BLOCK_SIZE):
            is_self_match = (
                query_ids[offset : offset + _BLOCK_SIZE, None] == candidate_ids
            )
            rows, columns = _find_candidate_pairs(
                query_vectors[offset : offset + _BLOCK_SIZE], vectors, is_self_match, k
            )
            rows += offset
            scores = paired_distances(query_vectors, rows, vectors, columns)
            order = np.lexsort((candidate_ids[columns], scores, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            matches.append((rows[top_k], columns[top_k], scores[top_k]))
    rows, columns, scores = map(np.concatenate, zip(*matches, strict=True))
    pairs = {
        "query_id": query_ids[rows],
        "vec_id": candidate_ids[columns],
        "score": scores,
    }
    return pa.table(pairs | {"embedding": candidates["embedding"].take(columns)})


def _find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, excluded: np.ndarray, k: int
):
    """Return the pairs that may be in a query's top k, allowing for dot-product rounding error."""
    sq_distances = np.where(excluded, np.inf, squared_distances(queries, vectors))
    magnitude = (queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
    error_bound = 4 * (queries.shape[1] + 2) * np.finfo(float).eps * magnitude
    kth = min(k, len(vectors)) - 1
    threshold = np.partition(sq_distances, kth)[:, kth] + error_bound
    return np.nonzero(~(sq_distances > threshold[:, None]) & ~excluded)
