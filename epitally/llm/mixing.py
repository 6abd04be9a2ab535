"""Weighted source mixing with exact word budgets, using only DataFrame operations.

Each document gets a pseudorandom hash key. Each source is bucketed by key range and sorted by key,
and a prefix sum over the ranges gives each document's word offset. The source is then sampled in
that order, over multiple epochs if needed, until its word budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_substr,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from epitally.llm import corpus
from epitally.llm.shuffles import checkpoint, get_shuffle_partitions
from epitally.session import create_small_dataframe


@dataclass(frozen=True)
class SourceMixer:
    """Allocates ``share`` times the corpus word count across sources, in proportion to weights.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is
    cycled over the sources in code-point order, nulls last. No source is sampled for more than
    ``max_epochs`` epochs; any shortfall is redistributed to the other sources by weight.

    Null is treated as a regular source. Null or empty text has no words and is never sampled; long
    texts are counted in full. Every row is a document, including duplicates and rows with null ids.
    Empty input returns no rows. The result depends only on the ids, sources, texts and seed;
    other columns have no effect, regardless of their names.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "need at least one weight, and no negative weight, share or epochs"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        Sizes are in words, and ``taken`` is the total across epochs. For each source, ``taken``
        sums to the rounded target; at most one of its documents is truncated to achieve this.
        """
        return self._cut(docs).select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, repeating each row as often as it is sampled, with all columns.

        The last copy of a partially sampled document is truncated after its last sampled word;
        the ``n_chars`` column, if present, is updated to match.
        """
        # Duplicate rows differ only by row number, and are sampled round-robin.
        key_cols = ["key", "doc_order"]
        doc_order = corpus.document_key()[0]
        allocations = (
            self._cut(docs)
            .groupBy("key", doc_order)
            .agg(
                F.max("size").alias("size"),
                F.sum("taken").alias("taken"),
                count("*").alias("copies"),
            )
        )
        duplicate_index = (
            row_number().over(Window.partitionBy(key_cols).orderBy(key_cols)) - 1
        )
        remaining_words = expr("explode(sequence(remaining, 1, -size * copies))")
        sampled_rows = (
            docs.select(corpus.row_struct(), self._key(), doc_order)
            .join(allocations.filter("taken > 0"), key_cols)
            .withColumn("remaining", col("taken") - duplicate_index * col("size"))
            .filter("remaining > 0")
            .select("row", "size", remaining_words.alias("words"))
        )
        prefix_pattern = format_string(
            f"^(?:[{corpus.WHITESPACE_CHARS}]*+{corpus.WORD_PATTERN}+){{%d}}+", "words"
        )
        text = regexp_substr("row.text", prefix_pattern)
        truncated_row = col("row").withField("text", text)
        if "n_chars" in docs.columns:
            n_chars = length(text).cast(docs.schema["n_chars"].dataType)
            truncated_row = truncated_row.withField("n_chars", n_chars)
        row = when(col("words") < col("size"), truncated_row).otherwise(col("row"))
        return sampled_rows.select(inline(array(row)))

    def _key(self) -> Column:
        fields = (
            col("doc_id").cast("long"),
            isnull("source"),
            "source",
            corpus.text_bytes(),
        )
        return xxhash64(lit(self.seed), *fields).alias("key")

    def _cut(self, docs: DataFrame) -> DataFrame:
        # Wrap the source in a struct so that joins are null-safe and nulls sort last.
        source = col("source").cast("string")
        source_key = struct(source.isNull().alias("missing"), source.alias("source"))
        word_count = regexp_count(corpus.text(), lit(corpus.WORD_PATTERN)).cast("long")
        doc_sizes = checkpoint(
            docs.select(
                corpus.doc_id(),
                source_key.alias("origin"),
                word_count.alias("size"),
                self._key(),
            )
        )
        # Keys are uniform, so ranges of equal width are balanced without sampling for bounds.
        key_range = shiftright(shiftright("key", 32) * get_shuffle_partitions(docs), 32)
        doc_sizes = doc_sizes.withColumn("key_range", key_range)
        range_sizes = checkpoint(
            doc_sizes.groupBy("origin", "key_range").agg(F.sum("size").alias("size"))
        )
        offsets = range_sizes.select(
            "origin",
            "key_range",
            _preceding_word_count(
                Window.partitionBy("origin").orderBy("key_range")
            ).alias("offset"),
        ).join(self._targets(range_sizes), "origin")

        range_window = Window.partitionBy("origin", "key_range").orderBy(
            "key", "doc_id"
        )
        budget = F.round("target").cast("long")
        last_epoch_budget = greatest(col("rest") - col("before"), lit(0))
        return (
            doc_sizes.join(offsets, ["origin", "key_range"])
            .withColumns(
                {
                    "before": col("offset") + _preceding_word_count(range_window),
                    "budget": budget,
                }
            )
            .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
            .withColumn("rest", expr("budget - epochs * source_size"))
            .withColumn(
                "taken", col("epochs") * col("size") + least(last_epoch_budget, "size")
            )
        )

    def _targets(self, range_sizes: DataFrame) -> DataFrame:
        """Compute each source's size and target, redistributing exhausted sources' shortfall."""
        source_sizes = range_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        sources = checkpoint(self._weighted(source_sizes))
        capacity = col("source_size") * float(self.max_epochs)
        words_per_weight = 0.0
        while True:
            is_exhausted = col("weight") * words_per_weight >= capacity
            remaining_budget, active_weight = sources.agg(
                F.sum(
                    col("source_size") * self.share
                    - when(is_exhausted, capacity).otherwise(0)
                ),
                F.sum(when(~is_exhausted, col("weight"))),
            ).first()
            if (
                not active_weight
                or remaining_budget / active_weight <= words_per_weight
            ):
                break
            words_per_weight = remaining_budget / active_weight
        target = least(col("weight") * words_per_weight, capacity)
        return sources.select("origin", "source_size", target.alias("target"))

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if not isinstance(self.weights, Mapping):
            weight_cycle = lit([float(weight) for weight in self.weights])
            index = (col("position") % len(self.weights)).cast("int")
            return _with_global_position(sources, "origin").withColumn(
                "weight", get(weight_cycle, index)
            )
        weight_rows = [
            (source, float(weight)) for source, weight in self.weights.items()
        ]
        weight_lookup = create_small_dataframe(
            sources.sparkSession, weight_rows, "name STRING, weight DOUBLE"
        )
        join_condition = col("origin.source").eqNullSafe(col("name"))
        return sources.join(broadcast(weight_lookup), join_condition, "left").fillna(
            0.0, ["weight"]
        )


def _preceding_word_count(window) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _with_global_position(df: DataFrame, order_col: str) -> DataFrame:
    """Add a 0-based global row number, ``position``, without a single-partition sort."""
    partitioned = checkpoint(
        df.repartitionByRange(order_col).withColumn("part", spark_partition_id())
    )
    counts = sorted(partitioned.groupBy("part").count().collect())
    offset_rows = zip(
        (partition_id for partition_id, _ in counts),
        accumulate((n for _, n in counts), initial=0),
    )
    # Safe to broadcast: one row per partition, regardless of table size.
    offsets = broadcast(
        create_small_dataframe(df.sparkSession, offset_rows, "part INT, first BIGINT")
    )
    local_row_number = row_number().over(Window.partitionBy("part").orderBy(order_col))
    return partitioned.join(offsets, "part").select(
        *df.columns, (col("first") + local_row_number - 1).alias("position")
    )
