"""Near-duplicate line removal using only DataFrame operations.

This is an exact set-similarity join based on PPJoin (Xiao et al., 2008). Each line's distinct
words are sorted by ascending frequency. Two similar lines must share a word among their first
few, the *prefix*, so only prefixes are joined. Length, positional and parity filters prune pairs
that can't reach the threshold, and the rest are verified by the Jaccard similarity of their words.

One earlier match is enough to remove a line. A first pass therefore compares each line with the
earliest line for each of its prefix words, which resolves a large near-duplicate cluster in linear
time. Only the lines still unmatched are then joined with all their candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count,
    explode,
    expr,
    first,
    floor,
    get,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from epitally.llm import corpus
from epitally.llm.corpus import DOCUMENT_KEY
from epitally.llm.shuffles import checkpoint, setting, with_group_totals

# A token is a word's hash with its frequency level in the high bits, so rare words sort first.
# Hash collisions only add candidates; no filter assumes that hashes are unique.
_LEVEL_SHIFT = 32
_LEVELS_PER_DOUBLING = 4

# For every this many words in a line, its prefix and the required prefix overlap both grow by
# one word. This avoids verifying long lines whose prefixes overlap only by chance.
_WORDS_PER_EXTRA_MATCH = 64

# Each word flips one of 64 parity bits, so the Hamming distance is a lower bound on the number of
# differing words. Lines with more words than this add a second bitmap over half of all words.
_WORDS_PER_PARITY = 80

_FILTER_COLUMNS = ("size", "largest_match", "parity", "half_parity")

# A word below this fraction of the corpus is never a hot key, regardless of corpus size.
_HOT_KEY_FRACTION = 2**-15

_FAST_MAP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes lines whose Jaccard similarity with any earlier line is at least ``threshold``.

    Text is split on line feeds. Each line is compared as a set of lowercase words, split on
    ASCII whitespace. Lines are ordered by document id, then line number, and a removed line
    can still match later lines.

    The number of lines containing each word is counted in ``counters`` hash buckets. A word in
    more than ``crowded_words`` distinct lines is a hot key if it is also frequent relative to the
    corpus, and is joined only in stages that can split it across tasks. Both settings affect
    performance only, never the result.
    """

    threshold: float = 0.8
    counters: int = 2**18
    crowded_words: int = 4096

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.counters.bit_count() != 1:
            raise ValueError(
                "need 0 < threshold <= 1, and counters that number a power of two"
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``removed_lines`` (0-based) and cleaned ``text`` per row.

        Blank lines are always kept; null text is treated as a single empty line. Long lines are
        not truncated. Null ids sort last, and rows that share an id are ordered by checksum. Rows
        with the same id and text count as one document and get the same result. Empty input
        returns no rows. Other columns are ignored.
        """
        key_cols = list(DOCUMENT_KEY)
        text = coalesce(col("text").cast("string"), lit("")).alias("text")
        texts = docs.select(corpus.doc_id(), *corpus.document_key(), text)
        word_sets = _distinct_word_sets(texts)
        entries = self._entries_with_candidates(word_sets, self._count_words(word_sets))
        kept_by_doc = (
            word_sets.join(self._matched(texts, entries), "line", "left_anti")
            .select("place.*")
            .groupBy(key_cols)
            .agg(collect_list("line_no").alias("surviving"))
        )
        line_numbers = sequence(lit(0), size("lines") - 1)
        removal_candidates = array_except(line_numbers, coalesce("surviving", array()))
        removed_lines = F.filter(
            removal_candidates, lambda n: get("lines", n).rlike(corpus.WORD_PATTERN)
        )
        kept_lines = transform(
            array_except(line_numbers, "removed_lines"), lambda n: get("lines", n)
        )
        return (
            texts.join(kept_by_doc, key_cols, "left")
            .withColumn("lines", split("text", "\n"))
            .withColumn("removed_lines", removed_lines)
            .select(
                "doc_id",
                size("lines").cast("long").alias("n_lines"),
                "removed_lines",
                array_join(kept_lines, "\n").alias("text"),
            )
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _count_words(self, word_sets: DataFrame) -> np.ndarray:
        """Count word occurrences across the word sets, per hash bucket."""
        bucket_counts = (
            word_sets.select(explode("hashes").alias("hash"))
            .groupBy(col("hash").bitwiseAND(self.counters - 1).alias("counter"))
            .count()
            .agg(collect_list("counter"), collect_list("count"))
        )
        # Size the aggregation's fast hash map to fit all buckets, within its 10 to 20 bit range.
        capacity_bits = min(max(self.counters.bit_length() - 1, 10), 20)
        with setting(word_sets.sparkSession, _FAST_MAP_BITS, str(capacity_bits)):
            bucket_ids, frequencies = bucket_counts.first()
        counts = np.zeros(self.counters, np.int64)
        counts[bucket_ids] = frequencies
        return counts

    def _prefix_entries(self, word_sets: DataFrame, counts: np.ndarray) -> DataFrame:
        """Return one row per line and prefix ``token``, with the filter columns."""
        levels = split(lit(",".join(map(str, _count_to_level(counts)))), ",").cast(
            "array<bigint>"
        )

        def encode_token(word_hash: Column) -> Column:
            # Non-nullable elements let Spark sort the tokens as primitives.
            level = coalesce(
                get(levels, word_hash.bitwiseAND(self.counters - 1)), lit(0)
            )
            return shiftleft(level, _LEVEL_SHIFT) + word_hash

        def compute_parity(bit_expr: str) -> Column:
            return expr(
                f"aggregate(hashes, 0L, (bits, hash) -> bits ^ shiftleft({bit_expr}, hash))"
            )

        p, q = self._ratio
        extra_words = f"size DIV {_WORDS_PER_EXTRA_MATCH}"
        prefix_length = expr(f"int(size * {q - p} DIV {q} + 1 + {extra_words})")
        prefix = F.slice(
            sort_array(transform("hashes", encode_token)), 1, prefix_length
        )
        # Length and positional filters: the maximum size of a matching line, assuming that the
        # overlap starts at this position.
        max_overlap = f"(size - position + {extra_words})"
        max_match_size = expr(
            f"least(size * {q} DIV {p}, {max_overlap} * {p + q} DIV {p} - size)"
        )
        is_long = col("size") > _WORDS_PER_PARITY
        return (
            word_sets.withColumn("parity", compute_parity("1L"))
            .withColumn(
                "half_parity", when(is_long, compute_parity("if(hash < 0, 1L, 0L)"))
            )
            .select("*", posexplode(prefix).alias("position", "token"))
            .withColumn("largest_match", max_match_size)
            .drop("place", "hashes", "position")
        )

    def _matched(self, texts: DataFrame, entries: DataFrame) -> DataFrame:
        """Return the ``line`` ids of the word sets that are similar to an earlier one."""
        contents = _fetch_line_contents(texts, entries)

        earliest_agg = (F.min, struct("place", "line", *_FILTER_COLUMNS))
        first_pass_pairs = (
            with_group_totals(entries, ["token"], spread_by="line", other=earliest_agg)
            .filter((col("line") != col("other.line")) & self._may_match())
            .select("line", col("other.line").alias("other_line"))
            .distinct()
        )
        first_pass_matches = checkpoint(self._verified(first_pass_pairs, contents))

        other_entries = entries.select(
            "token", struct("place", "line", *_FILTER_COLUMNS).alias("other")
        )
        candidates = (
            entries.join(first_pass_matches, "line", "left_anti")
            .join(other_entries, "token")
            .filter(self._may_match() & (col("other.place") < col("place")))
            .groupBy("line", col("other.line").alias("other_line"))
            .agg((count("*") > first(self._extra_matches())).alias("shares_enough"))
            .filter("shares_enough")
        )
        return checkpoint(
            first_pass_matches.union(self._verified(candidates, contents))
        )

    def _entries_with_candidates(
        self, word_sets: DataFrame, counts: np.ndarray
    ) -> DataFrame:
        """Prune the prefix entries to the few that may match, and add each line's ``place``."""
        entries = self._prefix_entries(word_sets, counts)
        hot_key_level = int(
            _count_to_level(max(self.crowded_words, counts.sum() * _HOT_KEY_FRACTION))
        )

        def is_hot_key(side: str) -> Column:
            return col(f"{side}.token") > hot_key_level << _LEVEL_SHIFT

        def build_join_key(side: str) -> Column:
            """Key by token, or by line for hot keys, which always pass and only need a self-match."""
            line_key = bitwise_not(f"{side}.line")
            return when(is_hot_key(side), line_key).otherwise(col(f"{side}.token"))

        is_candidate = self._may_match("own.") & (col("own.line") != col("other.line"))
        join_condition = (build_join_key("own") == build_join_key("other")) & (
            is_hot_key("own") | is_candidate
        )
        # Both sides of the self-join are identical, so they are computed and shuffled once.
        candidate_entries = entries.alias("own").join(
            entries.alias("other"), join_condition, "left_semi"
        )
        return checkpoint(
            candidate_entries.join(word_sets.select("line", "place"), "line")
        )

    def _may_match(self, own: str = "") -> Column:
        """Build the length, positional and parity filters between an entry and ``other``."""
        p, q = self._ratio
        parity_xor, half_xor = (
            f"({own}{name} ^ other.{name})" for name in ("parity", "half_parity")
        )
        hamming_distance = (
            f"bit_count({half_xor}) + bit_count({parity_xor} ^ {half_xor})"
        )
        return expr(
            f"""other.size <= {own}largest_match AND {own}size <= other.largest_match
            AND coalesce({hamming_distance}, bit_count({parity_xor})) * {q + p}
                <= ({own}size + other.size) * {q - p}"""
        )

    def _extra_matches(self) -> Column:
        """Return the minimum prefix overlap of two similar lines, excluding the first word."""
        p, q = self._ratio
        min_size = least("size", "other.size")
        return least(
            floor(min_size / _WORDS_PER_EXTRA_MATCH), ceil(min_size * p / q) - 1
        )

    def _verified(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the ``line`` ids of pairs whose exact Jaccard similarity meets the threshold."""
        p, q = self._ratio
        word_cols = {"words": _words("content"), "other_words": _words("other_content")}
        overlap = size(array_intersect("words", "other_words")).cast("long")
        total_size = (size("words") + size("other_words")).cast("long")
        return (
            pairs.join(contents.toDF("other_line", "other_content"), "other_line")
            .join(contents, "line")
            .withColumns(word_cols)
            .groupBy("line")
            .agg(F.max(overlap * (q + p) >= total_size * p).alias("similar"))
            .filter("similar")
            .select("line")
        )


def _count_to_level(counts: np.ndarray | float) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(counts, 1)) * _LEVELS_PER_DOUBLING).astype(int)


def _words(line: str) -> Column:
    """Tokenize a line into its distinct lowercase words."""
    # Most lines can be split on a single literal character, which avoids regex overhead.
    needs_regex = reduce(or_, (contains(line, lit(char)) for char in "\t\v\f\r"))
    normalized = when(needs_regex, regexp_replace(line, r"[\x09-\x0D]", " ")).otherwise(
        col(line)
    )
    return array_remove(array_distinct(split(lower(normalized), " ")), "")


def _distinct_word_sets(texts: DataFrame) -> DataFrame:
    """Deduplicate lines by their words; return the earliest ``place``, a ``line`` id and hashes."""
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "content")
    return checkpoint(
        texts.select(*DOCUMENT_KEY, numbered_lines)
        .select(
            struct(*DOCUMENT_KEY, "line_no").alias("place"),
            _words("content").alias("words"),
        )
        .select(
            "place",
            xxhash64("words").alias("digest"),
            transform("words", lambda word: F.hash(word)).alias("hashes"),
        )
        .groupBy("digest", "hashes")
        .agg(F.min("place").alias("place"))
        .select(
            "place",
            "hashes",
            size("hashes").cast("long").alias("size"),
            monotonically_increasing_id().alias("line"),
        )
    )


def _fetch_line_contents(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Fetch ``line`` and ``content`` for the lines referenced by ``entries``."""
    key_cols = list(DOCUMENT_KEY)
    lines_by_doc = (
        entries.select("line", "place.*")
        .groupBy(key_cols)
        .agg(collect_set(struct("line", "line_no")).alias("wanted"))
    )
    return checkpoint(
        texts.join(lines_by_doc, key_cols)
        .select(split("text", "\n").alias("lines"), "wanted")
        .select("lines", inline("wanted"))
        .select("line", get("lines", "line_no").alias("content"))
    )
