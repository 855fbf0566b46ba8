"""Numeric expressions that use null rather than NaN for missing values and divide safely."""

from barwright.functions.columns import double_literal


def finite(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def finite_or_zero(value: str) -> str:
    """Cast the value to double, replacing null, NaN and infinities with 0."""
    return f"IF(abs({value}) < double('inf'), double({value}), 0D)"


def is_price(value: str) -> str:
    """Check that the value is finite and positive; null input gives null."""
    return f"({value} > 0 AND {value} < double('inf'))"


def to_flag(condition: str) -> str:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return f"IF({condition}, 1, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 for a zero denominator, which is how oscillators treat a flat market."""
    return f"IF(({denominator}) = 0, 0D, try_divide({numerator}, {denominator}))"


def annualized_growth(total_growth: str, years: float) -> str:
    """Return the compound annual growth factor, or null if the total growth factor is negative."""
    exponent = double_literal(1 / years)
    return f"CASE WHEN {total_growth} >= 0 THEN pow({total_growth}, {exponent}) END"
