"""Detect plain and obfuscated PII: email and IP addresses, card numbers and phone numbers.

Detection runs on the original text, and again after transducers have normalised homoglyphs,
spelled-out digits, "at" and "dot". Matches in the normalised text are mapped back to their source
offsets. Each text is scanned independently, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from epitally.llm import corpus
from epitally.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, NormalisedText
from epitally.llm.spans import SPANS_TYPE

Span = tuple[str, int, int, bool]


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(found)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


_DIGIT_RUN_PATTERN = re.compile(r"([0-9](?:[\x20-]?[0-9])++)")

# Each kind maps to a prefilter, a pattern that captures the identifier in group 1, and a
# validator. A pattern that fails at the start of a run of its leading characters fails throughout
# that run, so a second alternative consumes the run to keep the search linear.
_DETECTORS = {
    "email": (
        re.compile("@"),
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
        ),
        lambda found: True,
    ),
    "ip": (
        re.compile(r"\.[0-9]"),
        re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
        _is_ip_address,
    ),
    "card": (re.compile("[0-9]"), _DIGIT_RUN_PATTERN, _is_card_number),
    "phone": (
        re.compile(r"\+"),
        re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
        _is_phone_number,
    ),
}
PII_KINDS = tuple(_DETECTORS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, with spans sorted by start, then ``PII_KINDS`` order.

    Plain matches of each kind are leftmost and non-overlapping. A match that fails validation is
    dropped, not shortened. Matches in the normalised text are added if not already present.

    Each row is scanned independently and in full, including duplicates, very long texts and rows
    without an id. Null or empty text has no spans, and empty input returns no rows. Other columns
    are ignored.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    @arrow_udf(SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(_scan_texts(texts)), arrow_type)

    return docs.select(corpus.doc_id(), detect_spans(corpus.text()).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match with a placeholder such as ``[EMAIL]``, preserving null text."""

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _scan_texts(texts), strict=True)
        return pa.array(
            [_redact_spans(text.as_py(), spans) for text, spans in texts_with_spans],
            pa.string(),
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), redact_texts(corpus.text()))
    )


def _scan_texts(texts: pa.Array) -> Iterator[list[Span]]:
    plain_hints = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    obfuscation_hints = pc.match_substring_regex(
        texts, OBFUSCATION_HINT_PATTERN
    ).to_pylist()
    for text, has_plain_hint, has_obfuscation_hint in zip(
        texts, plain_hints, obfuscation_hints
    ):
        plain = set(_find_identifiers(text.as_py())) if has_plain_hint else set()
        obfuscated = (
            set(_find_obfuscated_identifiers(text.as_py()))
            if has_obfuscation_hint
            else set()
        )
        spans = [(*span, span in plain) for span in plain | obfuscated]
        yield sorted(
            spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
        )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (prefilter, pattern, is_valid) in _DETECTORS.items():
        if prefilter.search(text):
            for match in pattern.finditer(text):
                if match.lastindex and is_valid(match[1]):
                    yield kind, *match.span()


def _find_obfuscated_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    normalised = NormalisedText(text)
    if normalised.text == text:
        return
    match_ends = set()
    for kind, start, end in _find_identifiers(normalised.text):
        match_ends.add(end)
        yield kind, *normalised.source_span(start, end)
    # Amounts aren't spelled out digit by digit, so treat these as phone numbers even without a "+".
    for match in _DIGIT_RUN_PATTERN.finditer(normalised.text):
        if match.end() not in match_ends and _is_phone_number(match[0]):
            start, end = normalised.source_span(*match.span())
            if any(map(str.isalpha, text[start:end])):
                yield "phone", start, end


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Redact spans, which must be sorted by start. Overlapping spans share the first placeholder."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
