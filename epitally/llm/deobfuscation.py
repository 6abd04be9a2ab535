"""Transducers that reverse common obfuscations of contact details and track source offsets."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field

# Map Cyrillic and Greek letters, dashes and the ideographic full stop to their ASCII lookalikes.
_HOMOGLYPHS = str.maketrans(
    "аеіјорсѕух АВЕІЈКМНОРСЅТХ αικνορυ ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ ‐‑‒–− 。",
    "aeijopcsyx ABEIJKMHOPCSTX aikvopu ABEZHIKMNOPTYX ----- .",
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAME_PATTERN = rf"(?:{'|'.join(_DIGIT_NAMES)})\b"


@dataclass
class Alignment:
    """Offset mapping for a transducer's length-changing replacements, ordered left to right."""

    starts: list[int] = field(default_factory=list)
    # (output end, source start, source end) for each output offset in ``starts``.
    rewrites: list[tuple[int, int, int]] = field(default_factory=list)

    def source(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        rewrite_index = bisect_right(self.starts, position) - 1
        if rewrite_index >= 0:
            end, source_start, source_end = self.rewrites[rewrite_index]
            if position < end:
                return source_start, source_end
            position += source_end - end
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its character alignment with ``text``."""
        alignment, shift = Alignment(), 0

        def rewrite_and_record(match: re.Match) -> str:
            nonlocal shift
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + shift
                alignment.starts.append(start)
                alignment.rewrites.append((start + len(replacement), *match.span()))
                shift += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(rewrite_and_record, text), alignment


def _normalise_character(character: str) -> str:
    """Convert a full-width, styled or circled character, or a digit in any script, to ASCII."""
    normalised = str(
        unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
    )
    return normalised if len(normalised) == 1 and normalised.isascii() else character


def _bracketed_pattern(word: str) -> str:
    return rf" ?[\[({{<] ?(?i:{word}) ?[\])}}>] ?"


_OBFUSCATED_DOT_PATTERN = _bracketed_pattern(r"dot|\.") + r"| (?<=\w )(?i:dot) (?=\w)"
# A bare "at" is common in prose, so match it only if uppercase or followed by an obfuscated dot.
_OBFUSCATED_AT_PATTERN = (
    _bracketed_pattern("at|@")
    + rf"| (?<=\w )(?:(?i:at) (?=[\w.-]++(?:{_OBFUSCATED_DOT_PATTERN}))"
    + rf"|(?:AT|@) (?=[\w-]++(?:\.\w|{_OBFUSCATED_DOT_PATTERN})))"
)

TRANSDUCERS = (
    # Strip soft hyphens, zero-width characters and direction marks.
    Transducer(re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda _: ""),
    Transducer(
        re.compile("[\u00a0\u0370-\U0010ffff]+"),
        lambda match: "".join(
            map(_normalise_character, match[0].translate(_HOMOGLYPHS))
        ),
    ),
    Transducer(
        re.compile(
            rf"\b((?ai:{_DIGIT_NAME_PATTERN}))\b(?:[ -](?=(?ai:{_DIGIT_NAME_PATTERN})))?"
        ),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(re.compile(r"[Pp](?<!\w.)(?i:lus) ?(?=[0-9])"), lambda _: "+"),
    Transducer(re.compile(_OBFUSCATED_AT_PATTERN), lambda _: "@"),
    Transducer(re.compile(_OBFUSCATED_DOT_PATTERN), lambda _: "."),
)

# Prefilter: the transducers never change text that doesn't match this pattern. It uses RE2 syntax,
# since RE2 can rule out most texts much faster than running the transducers.
OBFUSCATION_HINT_PATTERN = (
    r"[\x{a0}\x{ad}\x{370}-\x{10ffff}]| (AT|@) "
    rf"|(?i)\b({'|'.join(_DIGIT_NAMES)}|dot)\b|plus ?[0-9]|[\[({{<] ?(at|@|\.) ?[\])}}>]"
)


class NormalisedText:
    """Text with all transducers applied, plus alignments to map spans back to the original."""

    def __init__(self, original: str):
        self.text = original
        self._alignments = []
        for transducer in TRANSDUCERS:
            self.text, alignment = transducer.apply(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text back to the original. The span must not be empty."""
        for alignment in reversed(self._alignments):
            start = alignment.source(start)[0]
            end = alignment.source(end - 1)[1]
        return start, end
