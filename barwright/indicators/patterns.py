"""Candlestick patterns by family, based on Nison, *Japanese Candlestick Charting Techniques* (1991).

See ``candles`` for the notation. The column names, including the misspelled ones, are kept for
compatibility with existing feature tables and models.
"""

from __future__ import annotations

from barwright.functions.columns import double_literal
from barwright.indicators.candles import (
    Pattern,
    all_of,
    any_of,
    strictly_increasing,
    bearish,
    bullish,
    detect_patterns,
    hikkake,
    bidirectional,
    mirror_rule,
)
from barwright.operators.panel import Study


def _has_no_shadows(bar: int) -> str:
    return f"upper{bar} < tiny{bar} AND lower{bar} < tiny{bar}"


def doji_patterns() -> Study:
    """Detect single bars whose open and close are nearly equal."""
    return detect_patterns(
        {
            "cdldoji": bullish("doji1"),
            "cdldragonflydoji": bullish("doji1", "upper1 < tiny1", "lower1 > tiny1"),
            "cdlgravestonedoji": bullish("doji1", "lower1 < tiny1", "upper1 > tiny1"),
            "cdllongleggeddoji": bullish("doji1", "upper1 > body1 OR lower1 > body1"),
            "cdlrickshawman": bullish(
                "doji1 AND upper1 > body1 AND lower1 > body1",
                "bottom1 <= (high1 + low1) / 2 + near1",
                "top1 >= (high1 + low1) / 2 - near1",
            ),
            "cdltakuru": bullish("doji1", "upper1 < tiny1", "lower1 > 2 * body1"),
        }
    )


def single_body_patterns() -> Study:
    """Detect single bars with a long or short body; the candle colour determines the sign."""
    return detect_patterns(
        {
            "cdlbelthold": bidirectional("white1 AND long1", "lower1 < tiny1"),
            "cdlclosingmarubozu": bidirectional("white1 AND long1", "upper1 < tiny1"),
            "cdlmarubozu": bidirectional("white1 AND long1", _has_no_shadows(1)),
            "cdllongline": bidirectional(
                "white1 AND long1", "greatest(upper1, lower1) < small1"
            ),
            "cdlshortline": bidirectional(
                "white1 AND short1", "greatest(upper1, lower1) < small1"
            ),
            "cdlspinningtop": bidirectional(
                "white1 AND short1", "least(upper1, lower1) > body1"
            ),
            "cdlhighwave": bidirectional(
                "white1 AND short1", "least(upper1, lower1) > 2 * body1"
            ),
        }
    )


def hammer_patterns() -> Study:
    """Detect a short body with one long shadow, classified by its position relative to the prior bar."""
    hammer = "short2 AND lower2 > body2 AND upper2 < tiny2"
    return detect_patterns(
        {
            "cdlhammer": bullish(hammer, "bottom2 <= low1 + near1"),
            "cdlhangingman": bearish(hammer, "bottom2 >= high1 - near1"),
            "cdlinvertedhammer": bullish(mirror_rule(hammer), "top2 < bottom1"),
            "cdlshootingstar": bearish(mirror_rule(hammer), "bottom2 > top1"),
        }
    )


def engulfing_harami_patterns() -> Study:
    """Detect patterns where one body lies strictly inside the body of an adjacent bar."""
    engulfing = "black1 AND white2 AND bottom2 < bottom1 AND top1 < top2"
    within_long_black = "black1 AND long1 AND bottom1 < bottom2 AND top2 < top1"
    return detect_patterns(
        {
            "cdlengulfing": bidirectional(engulfing),
            "cdl3outside": bidirectional(engulfing, "close3 > close2"),
            "cdlharami": bidirectional(within_long_black, "short2"),
            "cdlharamicross": bidirectional(within_long_black, "doji2"),
            "cdlhomingpigeon": bullish(within_long_black, "short2 AND black2"),
            "cdl3inside": bidirectional(
                within_long_black, "short2", "white3 AND close3 > open1"
            ),
        }
    )


def neckline_patterns(penetration: float = 0.0) -> Study:
    """Detect a bar that opens beyond a long bar and closes back towards or inside its body.

    ``penetration`` is the fraction of the long body that a dark cloud cover must retrace.
    """
    rebound = "long1 AND black1 AND white2 AND open2 < low1"
    midpoint = "close1 + body1 / 2"
    return detect_patterns(
        {
            "cdlonneck": bearish(rebound, "abs(close2 - low1) <= equal1"),
            "cdlinneck": bearish(
                rebound, "close2 >= close1", "close2 <= close1 + equal1"
            ),
            "cdlthrusting": bearish(
                rebound, "close2 > close1 + equal1", f"close2 <= {midpoint}"
            ),
            "cdlpiercing": bullish(
                rebound, "long2", strictly_increasing(midpoint, "close2", "open1")
            ),
            "cdldarkcloudcover": bearish(
                mirror_rule(rebound),
                strictly_increasing(
                    "open1", "close2", f"close1 - {double_literal(penetration)} * body1"
                ),
            ),
        }
    )


def matching_price_patterns() -> Study:
    """Detect two bars that open or close at nearly the same price."""
    same_close = "abs(close2 - close1) <= equal1"
    return detect_patterns(
        {
            "cdlcounterattack": bidirectional(
                "long1 AND black1", "long2 AND white2", same_close
            ),
            "cdlmatchinglow": bullish("black1 AND black2", same_close),
            "cdlseparatinglines": bidirectional(
                "black1 AND white2",
                "abs(open2 - open1) <= equal1",
                "long2 AND lower2 < tiny2",
            ),
            "cdlsticksandwich": bullish(
                "black1 AND white2 AND black3",
                "low2 > close1",
                "abs(close3 - close1) <= equal1",
            ),
        }
    )


def kicking_and_doji_star_patterns() -> Study:
    """Detect abrupt reversals across a price gap."""
    bullish_kicking = all_of(
        "long1 AND black1",
        "long2 AND white2",
        _has_no_shadows(1),
        _has_no_shadows(2),
        "low2 > high1",
    )
    return detect_patterns(
        {
            "cdlkicking": bidirectional(bullish_kicking),
            "cdlkickingbylength": bidirectional(
                any_of(bullish_kicking, mirror_rule(bullish_kicking)),
                "IF(body2 > body1, white2, white1)",
            ),
            "cdldojistar": bidirectional(
                "long1 AND black1", "doji2 AND top2 < bottom1"
            ),
            "cdltristar": bidirectional(
                "greatest(body1, body2, body3) <= tiny1",
                "top2 < bottom1",
                "bottom3 > bottom2",
            ),
        }
    )


def star_patterns(penetration: float = 0.0) -> Study:
    """Detect a small bar that gaps away from a long bar, followed by a reversal into the long body.

    ``penetration`` is the fraction of the long body that the third bar must retrace.
    """
    bullish_reversal = all_of(
        "long1 AND black1 AND white3 AND NOT short3",
        f"close3 > close1 + {double_literal(penetration)} * body1",
    )
    morning_star = all_of(bullish_reversal, "top2 < close1")
    return detect_patterns(
        {
            "cdleveningstar": bearish(mirror_rule(morning_star), "short2"),
            "cdlmorningstar": bullish(morning_star, "short2"),
            "cdleveningdojistar": bearish(mirror_rule(morning_star), "doji2"),
            "cdlmorningdojistar": bullish(morning_star, "doji2"),
            "cdlabandonedbaby": bidirectional(
                bullish_reversal, "doji2 AND high2 < least(low1, low3)"
            ),
        }
    )


def crow_patterns() -> Study:
    """Detect consecutive black bars that retrace an advance."""
    after_long_white = "long1 AND white1 AND black2 AND black3"
    return detect_patterns(
        {
            "cdl2crows": bearish(
                after_long_white,
                strictly_increasing(
                    "open1", "close3", "close1", "close2", "open3", "open2"
                ),
            ),
            "cdlupsidegap2crows": bearish(
                after_long_white,
                "short2 AND open3 > open2",
                strictly_increasing("close1", "close3", "close2"),
            ),
            "cdl3blackrows": bearish(
                "white1",
                *(f"black{bar} AND lower{bar} < tiny{bar}" for bar in (2, 3, 4)),
                strictly_increasing("close4", "close3", "close2", "high1"),
                strictly_increasing("close2", "open3", "open2"),
                strictly_increasing("close3", "open4", "open3"),
            ),
            "cdlidentical3crows": bearish(
                *(f"black{bar} AND lower{bar} < tiny{bar}" for bar in (1, 2, 3)),
                strictly_increasing("close3", "close2", "close1"),
                "abs(open2 - close1) <= equal1 AND abs(open3 - close2) <= equal2",
            ),
        }
    )


def soldier_patterns() -> Study:
    """Detect three rising white bars with sustained or weakening momentum."""
    advance = all_of(
        "white1 AND white2 AND white3",
        strictly_increasing("close1", "close2", "close3"),
        "open1 < open2 AND open2 <= close1 + near1",
    )
    third_opens_near_body = "open2 < open3 AND open3 <= close2 + near2"
    weakening = any_of(
        "body2 < body1 - far1 AND body3 < body2 + near2",
        "body3 < body2 - far2",
        "body3 < body2 AND body2 < body1 AND (upper2 > small2 OR upper3 > small3)",
        "body3 < body2 AND upper3 > body3",
    )
    return detect_patterns(
        {
            "cdl3whitesoldiers": bullish(
                advance,
                third_opens_near_body,
                "upper1 < tiny1 AND upper2 < tiny2 AND upper3 < tiny3",
                "body2 > body1 - far1 AND body3 > body2 - far2 AND NOT short3",
            ),
            "cdladvancedblock": bearish(
                advance, third_opens_near_body, "long1 AND upper1 < small1", weakening
            ),
            "cdlstalledpattern": bearish(
                advance,
                "long1 AND long2 AND upper2 < tiny2",
                "short3 AND open3 >= close2 - body3 - near2",
            ),
        }
    )


def gap_patterns() -> Study:
    """Detect continuation patterns after a gap between two bodies."""
    side_by_side_white = "white2 AND white3 AND abs(body3 - body2) <= near2 AND abs(open3 - open2) <= equal2"
    return detect_patterns(
        {
            "cdlgapsidesidewhite": Pattern(
                bullish=all_of(side_by_side_white, "least(open2, open3) > top1"),
                bearish=all_of(
                    side_by_side_white, "greatest(close2, close3) < bottom1"
                ),
            ),
            "cdltasukigap": bidirectional(
                "abs(body3 - body2) < near2",
                strictly_increasing("top1", "close3", "open2", "open3", "close2"),
            ),
            "cdlxsidegap3methods": bidirectional(
                strictly_increasing(
                    "open1", "close3", "close1", "open2", "open3", "close2"
                )
            ),
        }
    )


def bottom_reversal_patterns() -> Study:
    """Detect bullish reversals at the end of a run of black bars."""
    return detect_patterns(
        {
            "cdl3starsinsouth": bullish(
                "black1 AND long1 AND lower1 > body1",
                "black2 AND body2 < body1 AND lower2 > tiny2",
                "close1 < open2 AND open2 <= high1 AND low1 <= low2 AND low2 < close1",
                "black3 AND short3 AND low3 > low2 AND high3 < high2",
                _has_no_shadows(3),
            ),
            "cdlconcealbabyswall": bullish(
                "black1 AND black2 AND black3 AND black4",
                _has_no_shadows(1),
                _has_no_shadows(2),
                strictly_increasing("open3", "close2", "high3", "high4"),
                "upper3 > tiny3 AND low4 < low3",
            ),
            "cdlladderbottom": bullish(
                "black1 AND black2 AND black3 AND black4 AND upper4 > tiny4",
                strictly_increasing("open3", "open2", "open1"),
                strictly_increasing("close3", "close2", "close1"),
                "white5 AND open5 > open4 AND close5 > high4",
            ),
            "cdlunique3river": bullish(
                "long1 AND black1",
                "black2 AND close2 > close1 AND open2 <= open1 AND low2 < low1",
                "short3 AND white3 AND open3 > low2",
            ),
        }
    )


def _mat_hold(penetration: float) -> Pattern:
    if penetration <= 0:
        return Pattern()
    lower_bound = f"close1 - {double_literal(penetration)} * body1"
    return bullish(
        "long1 AND white1 AND short2 AND short3 AND short4",
        "black2 AND bottom2 > close1",
        strictly_increasing("top4", "top3", "top2"),
        strictly_increasing(lower_bound, "bottom3", "close1"),
        strictly_increasing(lower_bound, "bottom4", "close1"),
        "white5 AND open5 > close4 AND close5 > greatest(high2, high3, high4)",
    )


def multi_bar_patterns(penetration: float = 0.0) -> Study:
    """Detect four-bar and five-bar patterns.

    ``penetration`` is the maximum fraction of the first body that a mat hold's pullback may
    retrace. The pattern requires some retracement, so it never matches at 0.
    """
    return detect_patterns(
        {
            "cdl3linestrike": bidirectional(
                "white1 AND white2 AND white3 AND black4",
                strictly_increasing("close1", "close2", "close3", "open4"),
                "open1 - near1 <= open2 AND open2 <= close1 + near1",
                "open2 - near2 <= open3 AND open3 <= close2 + near2",
                "close4 < open1",
            ),
            "cdlbreakaway": bidirectional(
                "long1 AND black1 AND black2 AND black4 AND white5",
                strictly_increasing("high4", "high3", "high2"),
                strictly_increasing("low4", "low3", "low2"),
                strictly_increasing("open2", "close5", "close1"),
            ),
            "cdlrisefall3methods": bidirectional(
                "long1 AND white1",
                *(
                    f"short{bar} AND black{bar} AND open{bar} > low1"
                    for bar in (2, 3, 4)
                ),
                strictly_increasing("close4", "close3", "close2", "high1"),
                "long5 AND white5 AND open5 > close4 AND close5 > close1",
            ),
            "cdlmathold": _mat_hold(penetration),
        }
    )


def all_patterns(penetration: float = 0.0) -> list[Study]:
    """Return the studies that produce all 61 pattern columns."""
    return [
        doji_patterns(),
        single_body_patterns(),
        hammer_patterns(),
        engulfing_harami_patterns(),
        neckline_patterns(penetration),
        matching_price_patterns(),
        kicking_and_doji_star_patterns(),
        star_patterns(penetration),
        crow_patterns(),
        soldier_patterns(),
        gap_patterns(),
        bottom_reversal_patterns(),
        multi_bar_patterns(penetration),
        hikkake(),
    ]
