"""Helpers for comparing a job's output with its reference SQL definition."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from barwright.plans.sql import load_sql_definition

RELATIVE_TOLERANCE = 1e-9

# Absolute tolerances for columns that lose precision by subtracting much larger numbers.
DEFAULT_ABSOLUTE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCES = {
    "cci": 1e-6,
    "fastk_rsi": 1e-4,
    "fastd_rsi": 1e-4,
    "ht_dcphase": 1e-3,
    "ht_sine_sine": 1e-3,
    "ht_sine_leadsine": 1e-3,
    "ad": 1e-3,
    "adosc": 1e-3,
    "stop_pnl": 1e-7,
    "target_pnl": 1e-7,
}


def run_sql(data_dir, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def run_sql_definition(data_dir, name: str) -> pd.DataFrame:
    return run_sql(data_dir, load_sql_definition(name)).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_matches_definition(df, data_dir, name: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, load_sql_definition(name))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pandas(), expected.to_pandas())


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    actual = _in_order(actual, expected)
    expected = _in_order(expected, expected)
    for name in expected:
        if pd.api.types.is_float_dtype(expected[name]):
            atol = ABSOLUTE_TOLERANCES.get(name, DEFAULT_ABSOLUTE_TOLERANCE)
            matches = np.isclose(
                actual[name], expected[name], RELATIVE_TOLERANCE, atol, equal_nan=True
            )
        else:
            matches = (actual[name] == expected[name]) | (
                actual[name].isna() & expected[name].isna()
            )
        mismatches = expected.iloc[:, :3].assign(
            expected=expected[name], actual=actual[name]
        )[~matches]
        assert (
            mismatches.empty
        ), f"{name} differs in {len(mismatches)} rows:\n{mismatches.head()}"


def _get_column_types(table: pa.Table) -> dict:
    return {
        field.name: getattr(field.type, "value_type", field.type)
        for field in table.schema
    }


def _in_order(pdf: pd.DataFrame, reference: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for name in pdf.select_dtypes(object):
        pdf[name] = [
            tuple(value) if isinstance(value, np.ndarray) else value
            for value in pdf[name]
        ]
    return pdf.sort_values(list(reference.columns[:4]), ignore_index=True)
