"""A small DSL for candlestick pattern rules, compiled to SQL column expressions.

A rule is a SQL condition over terms such as ``close2`` or ``long1``: a name from ``CANDLE_TERMS``
followed by the bar's position within the pattern, oldest first. A term that needs more history than
a ticker has is null, and a rule that evaluates to null does not match.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

from barwright.functions.windows import lag, preceding_agg
from barwright.operators.panel import Study

# Lookback periods for the averages that candle sizes are compared to, excluding the bar itself.
LONG_HISTORY, SHORT_HISTORY = 10, 5

_ROLLING_AVERAGES = {
    "usual_body": preceding_agg("avg", "abs(close - open)", LONG_HISTORY),
    "usual_range": preceding_agg("avg", "high - low", LONG_HISTORY),
    "usual_shadows": preceding_agg(
        "avg",
        "(high - greatest(open, close)) + (least(open, close) - low)",
        LONG_HISTORY,
    ),
    "recent_range": preceding_agg("avg", "high - low", SHORT_HISTORY),
}

CANDLE_TERMS = {
    # OHLC prices, and the top and bottom of the body.
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "top": "greatest(open, close)",
    "bottom": "least(open, close)",
    # Body and shadow lengths.
    "body": "abs(close - open)",
    "upper": "high - greatest(open, close)",
    "lower": "least(open, close) - low",
    # Size and distance thresholds.
    "tiny": "0.1D * usual_range",
    "small": "usual_shadows / 2",
    "equal": "0.05D * recent_range",
    "near": "0.2D * recent_range",
    "far": "0.6D * recent_range",
    # Candle types.
    "white": "close >= open",
    "black": "close < open",
    "long": "abs(close - open) > usual_body",
    "short": "abs(close - open) < usual_body",
    "doji": "abs(close - open) <= 0.1D * usual_range",
}

# Term substitutions that invert the price axis. Unlisted terms are unchanged.
_MIRRORED_TERMS = {
    "open": "-open",
    "high": "-low",
    "low": "-high",
    "close": "-close",
    "top": "-bottom",
    "bottom": "-top",
    "upper": "lower",
    "lower": "upper",
    "white": "black",
    "black": "white",
}

_TERM_REGEX = re.compile(rf"\b({'|'.join(CANDLE_TERMS)})([1-9])\b")


class Pattern(NamedTuple):
    """The rules under which a pattern's last bar scores 100 (bullish) or -100 (bearish)."""

    bullish: str = "false"
    bearish: str = "false"


def all_of(*conditions: str) -> str:
    """Combine conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions)


def any_of(*conditions: str) -> str:
    """Combine conditions with OR."""
    return " OR ".join(f"({condition})" for condition in conditions)


def strictly_increasing(*values: str) -> str:
    """Build a rule that requires each value to be strictly greater than the previous one."""
    return " AND ".join(f"{lower} < {higher}" for lower, higher in pairwise(values))


def mirror_rule(rule: str) -> str:
    """Mirror a rule by inverting the price axis and swapping the candle colours."""
    return _TERM_REGEX.sub(
        lambda match: f"({_MIRRORED_TERMS.get(match[1], match[1])}{match[2]})", rule
    )


def bullish(*conditions: str) -> Pattern:
    """Build a bullish-only pattern, which scores 100 on a match."""
    return Pattern(bullish=all_of(*conditions))


def bearish(*conditions: str) -> Pattern:
    """Build a bearish-only pattern, which scores -100 on a match."""
    return Pattern(bearish=all_of(*conditions))


def bidirectional(*conditions: str) -> Pattern:
    """Build a pattern that is bullish as written and bearish when mirrored."""
    return Pattern(all_of(*conditions), mirror_rule(all_of(*conditions)))


def detect_patterns(patterns: Mapping[str, Pattern]) -> Study:
    """Compute one column per pattern: 100 or -100 on the last bar of a match, and 0 elsewhere."""
    lag_exprs: dict[str, str] = {}

    def count_bars(rule: str) -> int:
        return max(
            (int(position) for _, position in _TERM_REGEX.findall(rule)), default=1
        )

    def compile_rule(rule: str) -> str:
        def register_lag_column(match: re.Match[str]) -> str:
            offset = count_bars(rule) - int(match[2])
            column = f"candle_{match[1]}_{offset}_ago"
            lag_exprs[column] = lag(CANDLE_TERMS[match[1]], offset)
            return column

        return _TERM_REGEX.sub(register_lag_column, rule)

    scores = {
        name: f"IF({compile_rule(bullish_rule)}, 100, IF({compile_rule(bearish_rule)}, -100, 0))"
        for name, (bullish_rule, bearish_rule) in patterns.items()
    }
    max_bars = max(
        count_bars(rule) for pattern in patterns.values() for rule in pattern
    )
    return Study(
        [_ROLLING_AVERAGES, lag_exprs, scores], before=max_bars - 1 + LONG_HISTORY
    )


def hikkake(confirmation_bars: int = 3) -> Study:
    """Detect false breakouts from an inside bar (100 or -100) and their confirmation (200 or -200).

    A setup is confirmed by the first of the next ``confirmation_bars`` bars to close beyond the
    opposite end of the inside bar, unless a newer setup supersedes it. The modified form requires
    two consecutive inside bars, the first of them closing near the end that is then broken.
    """
    standard_conditions = (
        "high2 < high1",
        "low2 > low1",
        "high3 < high2",
        "low3 < low2",
    )
    modified_conditions = (
        strictly_increasing("high4", "high3", "high2", "high1"),
        strictly_increasing("low1", "low2", "low3"),
        "low4 < low3",
        "close2 <= low2 + near2",
    )
    setups = detect_patterns(
        {
            "cdlhikkake_setup": bidirectional(*standard_conditions),
            "cdlhikkakemod_setup": bidirectional(*modified_conditions),
        }
    )
    setup_offsets = range(1, confirmation_bars + 1)
    lag_exprs = {
        f"hikkake_close_{offset}": lag("close", offset)
        for offset in range(confirmation_bars)
    }
    for offset in setup_offsets:
        lag_exprs |= {
            f"hikkake_{column}_{offset}": lag(column, offset + 1)
            for column in ("high", "low")
        }
        lag_exprs |= {
            f"{setup}_{offset}": lag(setup, offset) for setup in setups.columns
        }

    def build_confirmation_expr(setup: str, setup_offset: int, bar_offset: int) -> str:
        close = f"hikkake_close_{bar_offset}"
        breakout_branches = f"{close} > hikkake_high_{setup_offset}, {close} < hikkake_low_{setup_offset}"
        return f"IF({setup}_{setup_offset} > 0, {breakout_branches})"

    def build_score_expr(setup: str) -> str:
        cases = [f"WHEN {setup} != 0 THEN {setup}"]
        for offset in setup_offsets:
            not_yet_confirmed = (
                f"NOT {build_confirmation_expr(setup, offset, bar_offset)}"
                for bar_offset in range(1, offset)
            )
            is_first_confirmation = all_of(
                build_confirmation_expr(setup, offset, 0), *not_yet_confirmed
            )
            cases.append(
                f"WHEN {setup}_{offset} != 0 THEN IF({is_first_confirmation}, 2 * {setup}_{offset}, 0)"
            )
        return f"CASE {' '.join(cases)} ELSE 0 END"

    scores = {
        setup.removesuffix("_setup"): build_score_expr(setup)
        for setup in setups.columns
    }
    return Study(
        [*setups.steps, lag_exprs, scores], before=setups.before + confirmation_bars
    )
