"""Builders for small raw test tables. All tickers, prices and invalid values are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barwright.functions.prices import PRICES
from barwright.sources import raw

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)

SOURCES = [value for value in vars(raw).values() if isinstance(value, raw.Source)]
FLAG_COLUMNS = ("pred_rule", "pred_silent")
INVALID_PRICES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def make_arrow_table(source: raw.Source, rows) -> pa.Table:
    """Build an Arrow table from dicts. IDs default to the row number and other columns to null."""
    fields = [column.split() for column in source.schema.split(", ")]
    if source is raw.SCORED_BARS:
        fields += [(name, "INT") for name in FLAG_COLUMNS]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    rows_with_ids = [
        {source.id_column: row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_dataframe(spark, source: raw.Source, rows):
    return spark.createDataFrame(make_arrow_table(source, rows))


def write_tables(data_dir: Path, **tables) -> str:
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source, tables.get(source.name, [])),
            source.path(str(data_dir)),
        )
    return str(data_dir)


def make_bar(hour, close, ticker="AAA", **overrides):
    ts = START + hour * HOUR
    prices = {"open": close, "high": close, "low": close, "close": close}
    return {
        "ticker": ticker,
        "ts": ts,
        **prices,
        "volume": 1,
        "fetched_at": ts + HOUR,
        **overrides,
    }


def bars(closes, ticker="AAA"):
    return [make_bar(hour, close, ticker) for hour, close in enumerate(closes)]


def score(hour, probability, ticker="AAA", close=100.0, **overrides):
    prices = {"high": close, "low": close, "close": close}
    row = {
        "ticker": ticker,
        "ts": START + hour * HOUR,
        "split": "test",
        "probability": probability,
    }
    return {**row, **prices, **overrides}


def make_download(ticker, *lines, status="ok", **overrides):
    body = "\n".join(["Datetime,Open,High,Low,Close,Volume", *lines])
    return {
        "ticker": ticker,
        "fetched_at": START,
        "status": status,
        "body": body,
        **overrides,
    }


def line(row, offset_hours=0) -> str:
    """Serialize a bar as a CSV line in the provider's format."""
    local_ts = row["ts"].astimezone(dt.timezone(offset_hours * HOUR))
    values = [row[name] for name in ("open", "high", "low", "close", "volume")]
    return ",".join(
        [
            local_ts.isoformat(" "),
            *("" if value is None else repr(value) for value in values),
        ]
    )


def generate_random_walk(ticker, n_bars, seed, step=1.0, reversion=0.0, frozen=()):
    """Generate float32 bars with price gaps and ties. ``reversion`` is the fraction of each move the next reverses."""
    rng = random.Random(seed)
    rows = []
    close = 100.0
    move = 0.0
    for i in range(n_bars):
        if i in frozen:
            prices = [close] * 4
        else:
            move = rng.gauss(0, 0.2) * rng.choice([0.05, 1, 1, 2]) - reversion * move
            open_price = close + rng.choice([0, 0, rng.gauss(0, 0.2)])
            next_close = close + move
            upper_wick, lower_wick = (
                rng.choice([0, 0.02, 0.3]) * rng.random() for _ in range(2)
            )
            prices = [
                open_price,
                max(open_price, next_close) + upper_wick,
                min(open_price, next_close) - lower_wick,
                next_close,
            ]
        open_price, high, low, close = (
            float(np.float32(round(price, 3))) for price in prices
        )
        volume = (
            rng.choice([None, 0, 3_000_000_000]) if i % 17 == 0 else rng.randrange(5000)
        )
        values = {"open": open_price, "high": high, "low": low, "volume": volume}
        rows.append(make_bar(i * step, close, ticker, **values))
    return rows


def _inject_faults(rows, id_column, columns, rng):
    """Assign row IDs, add exact duplicates and valid or invalid corrections, then shuffle."""
    rows = [{**row, id_column: row_id} for row_id, row in enumerate(rows, 1)]
    for row_id, row in enumerate(rng.sample(rows, len(rows) // 12), len(rows) + 1):
        column = rng.choice(columns)
        corrected_value = float(np.float32(row[column] * 1.002))
        correction = {
            **row,
            id_column: row_id,
            column: rng.choice([corrected_value, rng.choice(INVALID_PRICES)]),
        }
        for arrival_column in {"fetched_at", "received_at"} & correction.keys():
            correction[arrival_column] += rng.choice([HOUR, 30 * DAY])
        rows.append(rng.choice([row, correction, correction]))
    rng.shuffle(rows)
    return rows


def generate_dirty_market_data(lead_bars=2600, other_bars=600):
    """Generate all seven tables with ticker skew, edge-case ticker names and data quality issues."""
    rng = random.Random(7)
    total_hours = other_bars * 2
    clean_bars = [
        *generate_random_walk(
            "LEAD=X", lead_bars, 1, step=0.25, reversion=0.5, frozen=range(900, 990)
        ),
        *generate_random_walk("lead=x ", other_bars, 2, step=2, reversion=0.5),
        *generate_random_walk("\U0001f4b6'\\", 200, 3, step=6, reversion=0.5),
        *generate_random_walk("￥", 40, 4, step=30),
        *generate_random_walk("PEG", 120, 5, step=10, frozen=range(120)),
        *generate_random_walk("", 12, 6),
        *(
            make_bar(-3200 + hour, 50.0 + hour % 3, "EARLY")
            for hour in range(0, 300, 20)
        ),
        make_bar(5, 2.0, "ONCE", high=1.0, low=3.0),
    ]
    raw_bars = _inject_faults(clean_bars, "bar_id", PRICES, rng)
    raw_bars += [raw_bars[0]] * 500

    new_bars = [
        {**row, "ts": row["ts"] + total_hours * HOUR}
        for row in generate_random_walk("", 40, 8)
    ]
    downloads = [
        make_download(
            "LEAD=X",
            *(line(row, 1) for row in new_bars),
            line({**clean_bars[-600], "volume": None}),
        ),
        make_download(
            "LEAD=X",
            *(line({**row, "close": 99.5}, -4) for row in new_bars[:5]),
            "2024-02-3",
        ),
        make_download(
            "lead=x ",
            line(make_bar(1, 98.0)),
            line(make_bar(400, 97.0)),
            line(make_bar(400, 96.0), 9),
        ),
        make_download("", *(line(row) for row in new_bars[:10])),
        make_download("￥", line(make_bar(30 * 15, 101.0))),
        make_download("NEW", *(line(row) + "\r" for row in new_bars), ""),
        make_download("PEG", line(make_bar(0, 1.0)), status="error"),
        make_download("GONE", status="empty", body=None),
    ]

    scores = [
        {
            **{name: row[name] for name in ("ticker", "ts", "high", "low", "close")},
            "split": rng.choice(["test"] * 12 + ["train", "validation", "Test", None]),
            "probability": round(rng.uniform(0.4, 0.62), 2),
            "pred_rule": rng.choice([0, 0, 1, 1, 2, None]),
            "pred_silent": 0,
        }
        for row in clean_bars
    ]
    ticks = [
        {
            "ticker": rng.choice(["LEAD=X", "LEAD=X", "lead=x ", None]),
            "ts": None if i % 50 == 0 else START + rng.randrange(400) * HOUR / 4,
            "price": rng.uniform(1, 2),
            "lots": rng.choice([None, 1, 2, 7]),
            "received_at": START + i * HOUR,
        }
        for i in range(1500)
    ]
    quotes = [
        {"symbol": symbol, "ts": row["ts"], "close": row["close"]}
        for seed, (symbol, step) in enumerate(
            [("snp500", 3), ("vix", 2), ("gold", 1), ("Gold", 1)]
        )
        for row in generate_random_walk(symbol, total_hours // step, seed, step)
    ]
    days = [dt.date(2023, 7, 1) + i * DAY for i in range(600)]
    dates_by_series = {
        "GDPPOT": [day for day in days if day.day == 1 and day.month % 3 == 1],
        **{
            series_id: [day for day in days if day.day == 1]
            for series_id in ("CPILFESL", "BOPGSTB")
        },
        "FEDFUNDS": [day for day in days if day.day == 1 and day.month != 2],
        **{series_id: rng.sample(days, 400) for series_id in ("DGS1", "DGS5")},
    }
    observations = [
        {"series_id": series_id, "obs_date": day, "value": rng.uniform(1, 5)}
        for series_id, dates in dates_by_series.items()
        for day in dates
    ]
    base_config = {
        "initial_capital": 100.0,
        "threshold": 0.55,
        "fees": 0.002,
        "top_k": 3,
    }
    price_levels = {"stop_loss": 0.99, "take_profit": 1.008, "lower_entry": 0.999}
    config_overrides = [
        {},
        {"top_k": None, "initial_capital": 2500.0},
        {"top_k": 0},
        {"top_k": 64, "threshold": 0.4, "stop_loss": 1.0},
        {"threshold": 0.99},
        {"initial_capital": 0.0},
        {"fees": 1.5},
    ]
    return {
        "fx_bars": raw_bars,
        "bar_downloads": downloads,
        "scored_bars": _inject_faults(
            scores, "score_id", (*PRICES[1:], "probability"), rng
        ),
        "fx_ticks": _inject_faults(ticks, "tick_id", ("price",), rng),
        "index_bars": _inject_faults(quotes, "quote_id", ("close",), rng),
        "macro_series": _inject_faults(observations, "obs_id", ("value",), rng),
        "strategy_configs": [
            {**base_config, **price_levels, **overrides}
            for overrides in config_overrides
        ],
    }
