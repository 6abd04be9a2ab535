"""Near-duplicate removal by a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents are recursively partitioned by several independent trees. Each node samples MinHash
functions and buckets documents by the resulting values (tokens), so similar documents tend to
share a node. Small nodes are compared exhaustively on full shingle sets. Large nodes are split
again, unless their members are so similar that splitting no longer saves comparisons; those are
compared in tiles of bounded size. A tile emits one edge per connected member, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays, corpus
from epitally.llm.components import find_connected_components
from epitally.llm.shingles import minhash_signature, shingle_set, find_similar_groups
from epitally.llm.shuffles import checkpoint, with_group_totals

# MinHash tokens matched per tree level, and the size of the pool sampled below the root level.
_STEP_TOKENS = 2
_DEEP_TOKENS = 64

# Minimum and maximum number of documents per block, regardless of document length.
_FEWEST_IN_BLOCK, _MOST_IN_BLOCK = 8, 1024

_SKETCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_digest", pa.binary()),
        ("tokens", pa.list_(pa.int32())),
    ]
)
_EDGE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("other_id", pa.int64())])


@dataclass(frozen=True)
class ChosenPathJoin:
    """Clusters documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Every edge is verified on the full sets of 64-bit shingle hashes. A pair exactly at the
    threshold is compared with a probability of about ``recall`` regardless of tree depth, and
    more similar pairs with a higher probability. A task compares two blocks of about
    ``block_shingles`` shingles at a time.

    A text of fewer than ``shingle_words`` words is one shingle. Rows with null or blank text, or a
    null id, never match. Long texts are not truncated. Rows that share an id share their edges and
    are kept or dropped together. Empty input returns no rows. Other columns are ignored.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    block_shingles: int = 2**18
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and at least one word"
            )

    @property
    def fanout(self) -> int:
        """Splits per node, chosen so that a similar pair's expected number of shared paths grows."""
        return max(math.ceil(1.25 / self.threshold**_STEP_TOKENS), 2)

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        collision_prob = self.threshold**_STEP_TOKENS
        survival_prob = 1.0
        for _ in range(100):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** self.fanout
        miss_prob = 1 - collision_prob * survival_prob
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        Each connected component is labeled with its smallest id, and that document is kept.
        """
        texts = docs.select(corpus.doc_id(), corpus.text_bytes().alias("text"))
        sketches = checkpoint(
            texts.mapInArrow(self._sketch, from_arrow_schema(_SKETCH_SCHEMA))
        )
        return sketches.join(
            self._duplicates(texts, sketches), "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            isnull("component_id").alias("kept"),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``components`` keeps, with all their columns."""
        duplicate_ids = self.components(docs).where("NOT kept").select("doc_id")
        rows = docs.select(corpus.row_struct(), corpus.doc_id())
        return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")

    def _duplicates(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Map documents to their components, omitting the smallest id in each component."""
        valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_matches = with_group_totals(
            valid_sketches, ["set_digest"], other_id=(F.min, "doc_id")
        )
        min_weight = max(self.block_shingles // _MOST_IN_BLOCK, 1)
        max_weight = max(self.block_shingles // _FEWEST_IN_BLOCK, 1)
        weight = least(
            greatest(F.first("n_shingles"), lit(min_weight)), lit(max_weight)
        )
        distinct_sketches = valid_sketches.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"),
            weight.alias("weight"),
            F.first("tokens").alias("tokens"),
        )
        leaves = self._leaves(checkpoint(distinct_sketches.drop("set_digest")))

        # Compare each block with the next in a ring. This covers all pairs for up to three blocks,
        # and connects a larger near-duplicate cluster in linear time.
        n_blocks = self._blocks("volume")
        block_id = pmod(xxhash64("doc_id"), n_blocks)
        ring_tiles = when(
            n_blocks > 2, array(block_id, (block_id + 1) % n_blocks)
        ).otherwise(array(n_blocks))
        edges = self._compare(texts, leaves.withColumn("tile", explode(ring_tiles)))
        components = find_connected_components(
            edges.unionByName(exact_matches.select(*_EDGE_SCHEMA.names))
        )

        large_leaves = leaves.where(n_blocks > 3)
        if large_leaves.isEmpty():
            return components
        edges = self._compare(texts, self._undecided_tiles(large_leaves, components))
        return find_connected_components(edges.union(components))

    def _leaves(self, sketches: DataFrame) -> DataFrame:
        """Build all trees level by level; return ``leaf``, ``doc_id``, ``weight`` and ``volume``.

        The trees mostly produce the same clusters, so leaves with the same minimum document id are
        merged, which can only add candidate pairs.
        """
        roots = [
            _child_node(
                lit(tree), range(tree * _STEP_TOKENS, (tree + 1) * _STEP_TOKENS)
            )
            for tree in range(self.trees)
        ]
        children = [
            _child_node(xxhash64("node", lit(child)), self._chosen_positions(child))
            for child in range(self.fanout)
        ]
        volume_ratio = col("volume") / col("parent_volume")
        saves_comparisons = self.fanout * volume_ratio * volume_ratio < 1
        should_split = (col("volume") > self.block_shingles) & saves_comparisons

        leaves_by_level = []
        members = sketches.withColumn("volume", lit(math.inf))
        branches = roots
        while True:
            members = members.select(
                "doc_id",
                "weight",
                col("volume").alias("parent_volume"),
                explode(array(*branches)).alias("node"),
            )
            nodes = with_group_totals(
                members, ["node"], volume=(F.sum, "weight"), leaf=(F.min, "doc_id")
            )
            nodes = checkpoint(nodes.where("volume > weight"))
            leaves_by_level.append(
                nodes.where(~should_split).select("leaf", "doc_id", "weight")
            )
            if nodes.where(should_split).isEmpty():
                break
            members = nodes.where(should_split).join(sketches, ["doc_id", "weight"])
            branches = children
        merged_leaves = reduce(DataFrame.union, leaves_by_level).distinct()
        return checkpoint(
            with_group_totals(merged_leaves, ["leaf"], volume=(F.sum, "weight"))
        )

    def _chosen_positions(self, child: int) -> list[Column]:
        """Return the MinHash signature positions that a node samples for one of its splits."""
        hashes = (xxhash64("node", lit(child), lit(i)) for i in range(_STEP_TOKENS))
        offset = self.trees * _STEP_TOKENS
        return [
            offset + pmod(hash_col, lit(_DEEP_TOKENS)).cast("int")
            for hash_col in hashes
        ]

    def _undecided_tiles(self, leaves: DataFrame, components: DataFrame) -> DataFrame:
        """Build tiles for all pairs in a large leaf, except those within its largest component."""
        members = leaves.join(components, "doc_id", "left").withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        members = with_group_totals(
            checkpoint(members), ["leaf", "component_id"], together=(F.sum, "weight")
        )
        members = with_group_totals(
            checkpoint(members),
            ["leaf"],
            main=(F.max, struct("together", "component_id")),
        )
        # Number the blocks of the other components first, then those of the main (largest) one.
        n_other_blocks = self._blocks(col("volume") - col("main.together"))
        n_main_blocks = self._blocks("main.together")
        in_main = col("component_id") == col("main.component_id")
        id_hash = xxhash64("doc_id")
        block_id = when(
            in_main, n_other_blocks + pmod(id_hash, n_main_blocks)
        ).otherwise(pmod(id_hash, n_other_blocks))
        paired_blocks = sequence(
            lit(0),
            when(in_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
        )
        return (
            members.where(n_other_blocks > 0)
            .select(
                "leaf",
                "doc_id",
                block_id.alias("block"),
                explode(paired_blocks).alias("partner"),
            )
            .withColumn("tile", sort_array(array("block", "partner")))
        )

    def _blocks(self, volume: Column | str) -> Column:
        return ceil(try_divide(volume, lit(self.block_shingles)))

    def _compare(self, texts: DataFrame, tiles: DataFrame) -> DataFrame:
        """Compute similarity edges per tile, shuffling texts as they are smaller than shingle sets."""
        return (
            tiles.select("doc_id", xxhash64("leaf", "tile").alias("tile"))
            .join(texts, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(self._link_tiles, from_arrow_schema(_EDGE_SCHEMA))
        )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_hashes = self.trees * _STEP_TOKENS + _DEEP_TOKENS
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=n_hashes, dtype=np.uint32
        )
        multipliers |= 1
        for batch in arrays.split_batches_by_bytes(batches, "text", 2**20):
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                shingles = shingle_set(text, self.shingle_words)
                digest = xxhash.xxh3_128_digest(shingles)
                rows.append(
                    (
                        doc_id,
                        len(shingles),
                        digest,
                        minhash_signature(shingles, multipliers),
                    )
                )
            yield arrays.rows_to_batch(rows, _SKETCH_SCHEMA)

    def _link_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        for batch in arrays.align_batches_by_key(
            arrays.split_batches_by_bytes(batches, "text", 2**20), "tile"
        ):
            edges = []
            rows = zip(
                *(batch[name].to_pylist() for name in ("tile", "doc_id", "text"))
            )
            for _, members in groupby(rows, itemgetter(0)):
                _, ids, texts = zip(*members, strict=True)
                shingle_sets = [shingle_set(text, self.shingle_words) for text in texts]
                for first, *others in find_similar_groups(shingle_sets, threshold):
                    edges += [
                        (ids[other], ids[first])
                        for other in others
                        if len(shingle_sets[other])
                    ]
            yield arrays.rows_to_batch(edges, _EDGE_SCHEMA)


def _child_node(parent: Column, positions) -> Column:
    """Compute a child node id by hashing ``parent`` with the document's tokens at ``positions``."""
    return xxhash64(parent, *(get("tokens", position) for position in positions))
