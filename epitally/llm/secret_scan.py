"""Finding credentials by fixed patterns and by how random they look, in SQL expressions only.

Two Markov chains over characters, one of random strings and one of ordinary identifiers, are
counted from labelled samples. A long token is reported when its log-likelihood ratio favours the
random chain. Scanning is a projection: it needs no shuffle and no Python.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    floor,
    get,
    initcap,
    inline,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from epitally.llm import corpus
from epitally.llm.shuffles import bounded_sample

# A value assigned to a telling name, a cloud access key, and a long hexadecimal number.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
_MIN_ASSIGNED_VALUE_LENGTH = 12

# The characters of base64 and its URL-safe form; the chains know no others.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128

# How many observations a chain's belief about a character's class of successors is worth.
_PRIOR_STRENGTH = 20.0


@dataclass(frozen=True)
class SecretScanner:
    """Reports pattern matches, and tokens that look random to a pair of Markov chains.

    ``log_ratios[128 * a + b]`` is how much likelier character ``b`` follows ``a`` in a random
    string than in an identifier, in nats. A token is a run of ``min_length`` or more base64
    characters, and is reported as kind ``random`` if its steps add up to ``min_log_ratio``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_log_ratio: float = 12.0

    @classmethod
    def fit(cls, samples: DataFrame, **settings) -> SecretScanner:
        """Count both chains from ``token`` and ``is_random``; rows with a null are ignored.

        Unless there are samples of both kinds, no token will look random.
        """
        steps = regexp_extract_all("token", lit(f"(?=({_ALPHABET_PATTERN}{{2}}))"), 1)
        counted = samples.select("is_random", explode(steps).alias("step"))
        counts = {True: Counter(), False: Counter()}
        # At most two rows for each pair of characters.
        for is_random, step, count in (
            counted.dropna().groupBy(counted.columns).count().collect()
        ):
            counts[is_random][step] = count
        log_ratios = [0.0] * _ASCII_SIZE**2
        if counts[True] and counts[False]:
            random = _transition_probabilities(counts[True])
            ordinary = _transition_probabilities(counts[False])
            for (first, second), likelihood in random.items():
                ratio = likelihood / ordinary[first + second]
                log_ratios[_ASCII_SIZE * ord(first) + ord(second)] = math.log(ratio)
        return cls(tuple(log_ratios), **settings)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id`` and its ``spans``, by start and then in the order of ``PATTERNS``.

        The matches of each pattern are leftmost and don't overlap. A random token is left out if
        a pattern already marks exactly that secret. Every row is scanned on its own whole text,
        also if it repeats, is very long or has no id. A null or empty text has no spans, and an
        empty table gives no rows. Other columns are ignored.
        """

        def value_length(assignment: Column) -> Column:
            return length(regexp_extract(assignment.found, PATTERNS["assign"], 2))

        token = f"(?<!{_ALPHABET_PATTERN}){_ALPHABET_PATTERN}{{{self.min_length},}}"
        matches = {kind: _locate_matches(pattern) for kind, pattern in PATTERNS.items()}
        matches["assign"] = F.filter(
            matches["assign"],
            lambda match: value_length(match) >= _MIN_ASSIGNED_VALUE_LENGTH,
        )
        matches["random"] = _locate_matches(
            token, lambda found: self.log_ratio(found) >= self.min_log_ratio
        )

        # As single numbers, extents are subtracted by hashing rather than pair by pair.
        marked = concat(
            transform(
                "assign",
                lambda match: _pack_span(match.end - value_length(match), match.end),
            ),
            transform(
                concat("access", "hex"),
                lambda match: _pack_span(match.start, match.end),
            ),
        )
        extents = {
            kind: transform(kind, lambda m: _pack_span(m.start, m.end))
            for kind in matches
        }
        extents["random"] = array_except(extents["random"], marked)
        return (
            docs.select(corpus.doc_id(), corpus.text().alias("text"))
            .withColumns(matches)
            .select("doc_id", _merge_spans(extents).alias("spans"))
        )

    def log_ratio(self, token: Column) -> Column:
        """An ASCII token's log-likelihood under the random chain, less that under the other."""
        listed = ",".join(f"{ratio:.4g}" for ratio in self.log_ratios)
        table = split(lit(listed), ",").cast("array<double>")

        def step(walk: Column, character: Column) -> Column:
            code = F.ascii(character)
            total = walk.total + get(table, walk.code * _ASCII_SIZE + code)
            return struct(code.alias("code"), total.alias("total"))

        start = struct(lit(0).alias("code"), lit(0.0).alias("total"))
        return aggregate(split(token, ""), start, step, lambda walk: walk.total)


def generate_training_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Training samples for a corpus that has none, from the texts of up to ``max_documents``.

    Neighbouring words are written as identifiers in the usual styles. Random strings are digests
    of the same words, in the encodings that keys are issued in.
    """
    chosen = bounded_sample(docs.select(corpus.doc_id()), "doc_id", max_documents)
    words = regexp_extract_all(
        corpus.text(), lit(r"(?<![\w+/=])[A-Z]?[a-z]{2,}(?![\w+/=])"), 0
    )
    pairs = (
        docs.select(corpus.doc_id(), "text")
        .join(broadcast(chosen), "doc_id", "left_semi")
        .select(words.alias("first"))
        .withColumn("second", F.slice("first", 2, size("first")))
        .select(inline(arrays_zip("first", "second")))
        .dropna()
        .withColumn("digest", sha2(concat_ws(" ", "first", "second"), 256))
    )
    draw = crc32("digest")
    number = (draw % 2100).cast("string")
    base64 = F.base64(unhex("digest"))
    identifier_styles = [
        concat("first", lower("second")),
        concat(lower("first"), initcap("second")),
        concat(initcap("first"), initcap("second")),
        lower(concat_ws("_", "first", "second")),
        upper(concat_ws("_", "first", "second")),
        concat_ws("-", "first", "second"),
        concat_ws("/", "first", "second"),
        concat("first", number, initcap("second")),
        concat_ws("_", "first", number, "second"),
        concat_ws("-", "first", number, "second"),
        concat_ws("/", "first", number, "second"),
    ]
    key_styles = [
        col("digest"),
        upper("digest"),
        base64,
        translate(base64, "+/", "-_"),
        upper(translate(base64, "+/", "")),
        lower(translate(base64, "+/", "")),
    ]

    def one_of(styles: list[Column]) -> Column:
        turn = draw % len(styles)
        return coalesce(
            *(when(turn == number, style) for number, style in enumerate(styles))
        )

    identifier = one_of(identifier_styles)
    key = substring(one_of(key_styles), 1, 16)
    both = stack(lit(2), identifier, lit(False), key, lit(True))
    return pairs.select(both.alias("token", "is_random"))


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """The probability of each step, smoothed towards that between the characters' classes."""

    def class_of(character: str) -> tuple[bool, bool, bool]:
        return character.islower(), character.isupper(), character.isdigit()

    class_sizes = Counter(map(class_of, _ALPHABET))
    between = Counter()
    for (first, second), count in counts.items():
        between[class_of(first), class_of(second)] += count
    probabilities = {}
    for first in _ALPHABET:
        onward = {kind: between[class_of(first), kind] + 1 for kind in class_sizes}
        seen = sum(counts[first + second] for second in _ALPHABET)
        for second in _ALPHABET:
            prior = (
                onward[class_of(second)]
                / sum(onward.values())
                / class_sizes[class_of(second)]
            )
            count = counts[first + second] + _PRIOR_STRENGTH * prior
            probabilities[first + second] = count / (seen + _PRIOR_STRENGTH)
    return probabilities


def _locate_matches(pattern: str, wanted=None) -> Column:
    """``found``, ``start`` and ``end`` of the matches in ``text``, or of those that are wanted.

    SQL has no function for the places of matches. They are the running sums of the lengths of
    the matches and of the gaps between them, and are worked out only for texts that have some.
    """

    def with_places(matches: Column) -> Column:
        strides = zip_with(
            split("text", pattern),
            matches,
            lambda gap, match: (length(gap) + length(match.found)).cast("long"),
        )
        places = zip_with(
            matches,
            _prefix_sums(strides, size(matches)),
            lambda match, end: when(
                match.wanted,
                struct(
                    match.found.alias("found"),
                    (end - length(match.found)).alias("start"),
                    end.alias("end"),
                ),
            ),
        )
        return when(exists(matches, lambda match: match.wanted), array_compact(places))

    matches = transform(
        regexp_extract_all("text", lit(pattern), 0),
        lambda found: struct(
            found.alias("found"),
            (wanted(found) if wanted else lit(True)).alias("wanted"),
        ),
    )
    # A lambda over a one-element array names the matches, so they are searched for only once.
    return coalesce(transform(array(matches), with_places)[0], array())


def _prefix_sums(values: Column, count: Column) -> Column:
    """The sums of an array's first 1, 2, ... ``count`` values, in passes that double the reach."""

    def add_earlier(sums: Column, level: Column) -> Column:
        reach = F.pow(lit(2), level).cast("int")
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - reach), lit(0))
        )

    return aggregate(sequence(lit(0), floor(log2(count))), values, add_earlier)


def _pack_span(start: Column, end: Column) -> Column:
    return shiftleft(start, 32) + end


def _merge_spans(extents: dict[str, Column]) -> Column:
    """Merge each kind's extents into one array of spans."""

    def sortable(rank: int, kind: str) -> Column:
        return transform(
            extents[kind],
            lambda extent: struct(
                shiftright(extent, 32).alias("start"),
                lit(rank).alias("rank"),
                (extent % 2**32).alias("end"),
                lit(kind).alias("kind"),
            ),
        )

    return transform(
        sort_array(
            concat(*(sortable(rank, kind) for rank, kind in enumerate(extents)))
        ),
        lambda span: struct(
            span.kind.alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            span.kind.isin(*PATTERNS).alias("plain"),
        ),
    )
