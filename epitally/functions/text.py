"""Strict format validation for string values.

Spark's casts are lenient: they trim spaces and accept ``2021-3`` as a date or ``1d`` as a number.
These predicates accept only the standard formats and are never true for null.
"""

from __future__ import annotations


def matches(text: str, pattern: str) -> str:
    """Check whether the whole string matches a Java regex, which must not contain single quotes."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_date(text: str) -> str:
    """Check for a valid Gregorian date in ``yyyy-mm-dd`` format, in year 0001 or later."""
    has_valid_format = matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return f"({has_valid_format} AND try_cast({text} AS DATE) IS NOT NULL)"


def is_integer(text: str) -> str:
    """Check for an optionally signed decimal integer within the BIGINT range."""
    has_valid_format = matches(text, "[+-]?[0-9]+")
    return f"({has_valid_format} AND try_cast({text} AS BIGINT) IS NOT NULL)"


def is_float(text: str) -> str:
    """Check for a number in decimal or scientific notation, NaN or infinity."""
    number_pattern = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    return matches(text, f"[+-]?(?:{number_pattern}|(?i:inf|infinity))|(?i:nan)")
