"""Division and rounding expressions that never raise and never produce NaN from counts."""

from __future__ import annotations

# Above this, doubles have no fractional digits left to round.
_MAX_EXACT_INTEGER = f"{2**53}D"


def is_finite(expr: str) -> str:
    """Return false for NaN (which Spark orders above infinity) and infinities; null for null."""
    return f"(abs({expr}) < double('Infinity'))"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return f"if({is_finite(expr)}, {expr}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Apply true division, returning null if the denominator is 0 or either operand is null."""
    return f"try_divide({numerator}, {denominator})"


def guarded_ratio(numerator: str, denominator: str) -> str:
    """Apply true division, returning 0 if the denominator is 0, even for a null numerator."""
    return f"if(({denominator}) = 0, 0D, {ratio(numerator, denominator)})"


def round_half_even(expr: str, places: int = 4) -> str:
    """Round a double by its exact binary value, matching Python's ``round``.

    1/160 is stored slightly above 0.00625 and rounds up; 3/160 is slightly below 0.01875 and
    rounds down. Only an exact tie such as 1/32 rounds to even. Spark's ``round`` and ``bround``
    use the shortest decimal representation instead and treat all three as ties.

    Scaling by a power of ten can create a false tie. The rounding error of that multiplication
    is recovered exactly by scaling the value's high-order bits and the remainder separately
    (Dekker, 1971), and its sign determines the rounding direction.
    """
    if not 0 <= places <= 10:
        raise ValueError(f"places must be from 0 to 10, got {places}")
    expr, scale = f"({expr})", f"{10**places}D"
    scaled = f"({expr} * {scale})"
    high_part = f"double(float({expr}))"
    error = f"(({high_part} * {scale} - {scaled}) + ({expr} - {high_part}) * {scale})"
    return f"""CASE
        WHEN abs({scaled}) >= {_MAX_EXACT_INTEGER} THEN {expr}
        WHEN abs({scaled} - rint({scaled})) = 0.5D THEN rint({scaled} + sign({error}) / 2) / {scale}
        ELSE rint({scaled}) / {scale} END"""


def ratio_percent(numerator: str, denominator: str) -> str:
    """Round the ratio to four decimal places, then convert it to a percentage."""
    return f"({round_half_even(ratio(numerator, denominator))} * 100)"
