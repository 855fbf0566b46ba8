"""Expressions over the OHLCV columns of a bar."""

from barwright.functions.numbers import is_price

PRICES = ("open", "high", "low", "close")

HAS_VALID_PRICES = " AND ".join(map(is_price, PRICES))

TYPICAL_PRICE = "(high + low + close) / 3"

VOLUME = "coalesce(double(volume), 0D)"

# Volume signed and scaled by where the bar closed within its range.
MONEY_FLOW_VOLUME = f"IF(high > low, try_divide({VOLUME} * ((close - low) - (high - close)), high - low), 0D)"


def true_range(previous_close: str) -> str:
    """Return the high-low range extended to include the previous close, or null without one."""
    return (
        f"CASE WHEN {previous_close} IS NOT NULL "
        f"THEN greatest(high, {previous_close}) - least(low, {previous_close}) END"
    )


def signed_volume(previous_close: str) -> str:
    """Return volume signed by the change in close; the first bar counts as an up bar."""
    return f"{VOLUME} * coalesce(signum(close - {previous_close}), 1D)"
