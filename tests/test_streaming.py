"""Test that streaming results are independent of arrival order, batch boundaries and replays."""

import random

import pytest
from barwright.sources import raw
from barwright.sources.layout import build_span_predicate
from barwright.sources.store import Table
from barwright.streaming.top_picks import DailyTopPicks
from tests.comparison import to_pandas
from tests.tables import make_arrow_table, make_dataframe, generate_random_walk, score

# Each of the three single-row batches in ``trickle`` writes another version of a per-minute summary.
REWRITES = 3


def test_rescoring_promotes_next_best_pick_or_clears_date(spark, tmp_path):
    job = DailyTopPicks(spark, str(tmp_path), k=1)
    signals = [score(0, 0.9, "A"), score(0, 0.8, "B"), score(24, 0.7)]
    job.apply(make_dataframe(spark, raw.SCORED_BARS, signals))
    assert [row.ticker for row in sorted(job.result().collect())] == ["A", "AAA"]

    retractions = [score(0, 0.1, "A", score_id=8), score(24, float("nan"), score_id=9)]
    job.apply(make_dataframe(spark, raw.SCORED_BARS, retractions))
    assert job.result().select("ticker", "place", "buy_signals").collect() == [
        ("B", 1, 1)
    ]


@pytest.fixture
def trickle(spark, monkeypatch):
    """Return a function that feeds a job ten hours of per-second rows in bulk and single-row batches.

    Each single-row batch must scan only a few minutes' worth of files, regardless of history size.
    """
    scanned_dfs, original_read = [], Table.read

    def read_spy(table, spans=None):
        scan_df = table._scan([version.number for version in table.versions.live()])
        scanned_dfs.append(
            scan_df if spans is None else scan_df.where(build_span_predicate(spans))
        )
        return original_read(table, spans)

    def feed_batches(job, source, rows, max_scanned_rows):
        rows = make_arrow_table(source, rows).to_pylist()
        start = 0
        for row_index in (3599, 35_998, 35_999):
            if start < row_index:
                job.apply(make_dataframe(spark, source, rows[start:row_index]))
            scanned_dfs.clear()
            job.apply(make_dataframe(spark, source, [rows[row_index]]))
            assert 0 < sum(df.count() for df in scanned_dfs) <= max_scanned_rows
            start = row_index + 1

    monkeypatch.setattr(Table, "read", read_spy)
    return feed_batches


@pytest.fixture(scope="module")
def second_bars():
    return generate_random_walk("LEAD", 36_000, 1, step=1 / 3600, reversion=0.5)
