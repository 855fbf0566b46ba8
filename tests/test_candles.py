"""Tests for each candlestick pattern, using textbook formations and near misses."""

import pytest

from barwright.indicators.patterns import all_patterns
from barwright.operators.panel import get_output_columns
from barwright.plans.indicators import compute_bar_studies
from barwright.sources.bars import read_bars
from tests.comparison import assert_matches_definition, to_pandas
from tests.tables import make_bar, write_tables

# These bars set the thresholds: average body 20, very short shadow under 4, "near" within 8.
BASELINE_BARS = ["990 1020 980 1010"] * 10

WHITE = "1000 1062 998 1060"
BLACK = "1060 1062 998 1000"
LONG_LEGGED_DOJI = "1000 1020 980 1001"
DRAGONFLY_DOJI = "1000 1002 970 1001"
THREE_CROWS = "1060 1061 1029 1030, 1031 1032 999 1000, 1001 1002 969 970"
MORNING_STAR = f"{BLACK}, 980 985 975 981, 995 1042 990 1040"
EVENING_STAR = f"{WHITE}, 1080 1085 1075 1081, 1065 1070 1018 1020"
KICKING = f"{BLACK}, 1070 1111 1069 1110"
FALSE_BREAKOUT = (
    "1000 1050 950 1000, 1000 1040 960 962, 990 1030 970 1000, 990 1020 965 1000"
)

# Pattern name -> (OHLC prices of each bar, expected score of the last bar).
PATTERN_CASES = {
    "cdldoji": (LONG_LEGGED_DOJI, 100),
    "cdldragonflydoji": (DRAGONFLY_DOJI, 100),
    "cdlgravestonedoji": ("1000 1030 999 1001", 100),
    "cdllongleggeddoji": (LONG_LEGGED_DOJI, 100),
    "cdlrickshawman": (LONG_LEGGED_DOJI, 100),
    "cdltakuru": (DRAGONFLY_DOJI, 100),
    "cdlbelthold": ("1000 1080 999 1060", 100),
    "cdlclosingmarubozu": ("1060 1080 999 1000", -100),
    "cdlmarubozu": (WHITE, 100),
    "cdllongline": ("1060 1068 992 1000", -100),
    "cdlshortline": ("1000 1015 995 1010", 100),
    "cdlspinningtop": ("1010 1025 985 1000", -100),
    "cdlhighwave": ("1000 1040 970 1010", 100),
    "cdlhammer": ("975 986 950 985", 100),
    "cdlhangingman": ("1025 1026 990 1015", -100),
    "cdlinvertedhammer": ("970 1000 969 980", 100),
    "cdlshootingstar": ("1030 1060 1019 1020", -100),
    "cdlengulfing": ("1015 1020 980 985", -100),
    "cdl3outside": ("1015 1020 980 985, 985 990 960 970", -100),
    "cdlharami": (f"{BLACK}, 1020 1035 1015 1030", 100),
    "cdlharamicross": (f"{WHITE}, 1030 1035 1025 1031", -100),
    "cdlhomingpigeon": (f"{BLACK}, 1030 1035 1015 1020", 100),
    "cdl3inside": (f"{BLACK}, 1020 1035 1015 1030, 1030 1075 1025 1070", 100),
    "cdlonneck": (f"{BLACK}, 980 999 975 998", -100),
    "cdlinneck": (f"{BLACK}, 980 1002 975 1001", -100),
    "cdlthrusting": (f"{BLACK}, 980 1025 975 1020", -100),
    "cdlpiercing": (f"{BLACK}, 980 1045 975 1040", 100),
    "cdldarkcloudcover": (f"{WHITE}, 1080 1085 1015 1020", -100),
    "cdlcounterattack": (f"{BLACK}, 940 1005 935 1001", 100),
    "cdlmatchinglow": (f"{BLACK}, 1020 1025 995 1001", 100),
    "cdlseparatinglines": (f"{BLACK}, 1061 1125 1060 1120", 100),
    "cdlsticksandwich": (f"{BLACK}, 1010 1045 1005 1040, 1050 1055 995 1001", 100),
    "cdlkicking": (KICKING, 100),
    "cdlkickingbylength": (KICKING, -100),
    "cdldojistar": (f"{WHITE}, 1080 1085 1075 1081", -100),
    "cdltristar": (f"{LONG_LEGGED_DOJI}, 980 990 970 981, 995 1005 985 996", 100),
    "cdleveningstar": (EVENING_STAR, -100),
    "cdlmorningstar": (MORNING_STAR, 100),
    "cdleveningdojistar": (EVENING_STAR, -100),
    "cdlmorningdojistar": (MORNING_STAR, 100),
    "cdlabandonedbaby": (MORNING_STAR, 100),
    "cdl2crows": (f"{WHITE}, 1090 1095 1065 1070, 1080 1085 1025 1030", -100),
    "cdlupsidegap2crows": (f"{WHITE}, 1090 1095 1075 1080, 1100 1105 1065 1070", -100),
    "cdl3blackrows": (f"{WHITE}, {THREE_CROWS}", -100),
    "cdlidentical3crows": (THREE_CROWS, -100),
    "cdl3whitesoldiers": (f"{WHITE}, 1050 1111 1045 1110, 1100 1161 1095 1160", 100),
    "cdladvancedblock": (f"{WHITE}, 1050 1110 1045 1090, 1085 1130 1080 1100", -100),
    "cdlstalledpattern": (f"{WHITE}, 1050 1111 1045 1110, 1110 1120 1105 1115", -100),
    "cdlgapsidesidewhite": ("1030 1055 1025 1050, 1031 1055 1025 1052", 100),
    "cdltasukigap": ("1030 1055 1025 1050, 1040 1045 1015 1020", 100),
    "cdlxsidegap3methods": ("1030 1055 1025 1050, 1040 1045 995 1000", 100),
    "cdl3starsinsouth": ("1030 1031 950 1000, 1015 1016 970 995, 995 996 984 985", 100),
    "cdlconcealbabyswall": (
        f"{BLACK}, 1000 1001 959 960, 950 970 939 940, 975 976 929 930",
        100,
    ),
    "cdlladderbottom": (f"{THREE_CROWS}, 970 990 958 960, 980 1005 975 1000", 100),
    "cdlunique3river": (f"{BLACK}, 1030 1035 980 1010, 995 1008 990 1005", 100),
    "cdl3linestrike": (
        "1005 1035 1000 1030, 1025 1055 1020 1050, 1060 1065 975 980",
        100,
    ),
    "cdlbreakaway": (
        f"{BLACK}, 980 985 965 970, 970 975 955 960, 960 965 945 950, 950 995 945 990",
        100,
    ),
    "cdlrisefall3methods": (
        f"{WHITE}, 1055 1057 1040 1045, 1045 1047 1030 1035, 1035 1037 1020 1025, "
        "1030 1085 1028 1080",
        100,
    ),
    "cdlmathold": (
        f"{WHITE}, 1075 1077 1063 1065, 1065 1067 1053 1055, 1058 1060 1046 1048, "
        "1050 1095 1048 1090",
        100,
    ),
    "cdlhikkake": (FALSE_BREAKOUT, 100),
    "cdlhikkakemod": (f"{FALSE_BREAKOUT}, 1000 1045 960 1040", 200),
}


def make_pattern_bars(ticker, formation, close_shift=0.0, mirrored=False):
    candles = [
        [float(price) for price in candle.split()]
        for candle in BASELINE_BARS + formation.split(", ")
    ]
    candles[-1][3] += close_shift
    rows = []
    for hour, (open_, high, low, close) in enumerate(candles):
        high, low = max(high, close), min(low, close)
        if mirrored:
            open_, high, low, close = (
                2000 - price for price in (open_, low, high, close)
            )
        rows.append(make_bar(hour, close, ticker, open=open_, high=high, low=low))
    return rows


@pytest.fixture(scope="module")
def charts_dir(tmp_path_factory):
    """Write each formation, original and mirrored, with a range of shifts to its last close."""
    shifts = [
        sign * size
        for size in (0.5, 1, 2, 3, 4, 9, 10, 20, 30, 40, 60)
        for sign in (1, -1)
    ]
    rows = [
        row
        for name, (formation, _) in PATTERN_CASES.items()
        for shift in (0, *shifts)
        for mirrored in (False, True)
        for row in make_pattern_bars(
            f"{name} {shift} {mirrored}", formation, shift, mirrored
        )
    ]
    return write_tables(tmp_path_factory.mktemp("charts"), fx_bars=rows)


@pytest.fixture(scope="module")
def last_bars(spark, charts_dir):
    scores = to_pandas(
        compute_bar_studies(
            read_bars(spark, charts_dir), *all_patterns(penetration=0.3)
        )
    )
    return scores.sort_values("ts").groupby("ticker").last()


def test_every_pattern_has_a_test_case():
    assert list(PATTERN_CASES) == get_output_columns(*all_patterns())
    assert len(PATTERN_CASES) == 61


@pytest.mark.parametrize("name", PATTERN_CASES)
def test_pattern_detects_formation_and_rejects_near_miss(last_bars, name):
    assert last_bars.loc[f"{name} 0 False", name] == PATTERN_CASES[name][1]
    assert 0 in last_bars.filter(regex=f"^{name} .* False$", axis=0)[name].tolist()


def test_morning_star_requires_minimum_penetration(last_bars):
    assert last_bars.loc["cdlmorningstar -20 False", "cdlmorningstar"] == 100
    assert last_bars.loc["cdlmorningstar -30 False", "cdlmorningstar"] == 0


def test_all_formations_and_near_misses_match_sql_definition(spark, charts_dir):
    scores = compute_bar_studies(read_bars(spark, charts_dir), *all_patterns())
    assert_matches_definition(scores, charts_dir, "all_candles")
