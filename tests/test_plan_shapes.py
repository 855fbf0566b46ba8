"""Properties of the physical plans that only show at scale."""

import contextlib
import io
import re

import pytest

from barwright.plans import candles, features, indicators, reports, strategy
from barwright.session import BROADCAST_CELLS_CONF
from barwright.sources.store import Table
from tests.comparison import assert_matches_definition
from tests.tables import make_download, line, generate_random_walk, write_tables


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        df.explain("formatted")
    return printed.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        indicators.stochastic_oscillators,
        indicators.directional_movement,
        indicators.chaikin_oscillator,
        indicators.volume_lines,
        candles.candles_hikkake,
        strategy.forward_excursions,
    ],
)
def test_versions_and_windows_share_one_shuffle_in_the_jvm(spark, awkward_dir, job):
    found = get_plan_operators(job(spark, awkward_dir))
    assert found.count("Exchange") == 1
    assert found.count("Sort") <= 2
    assert not [name for name in found if re.search("Python|Pandas|Arrow", name)]


def test_filters_and_column_choice_reach_the_files(spark, awkward_dir):
    plan = get_query_plan(indicators.rate_of_change(spark, awkward_dir))
    assert "GreaterThan(open,0.0)" in plan
    assert "volume" not in plan and "fetched_at" not in plan


@pytest.mark.parametrize("job", [reports.momentum_leaders, reports.sample_test_signals])
def test_top_rows_are_cut_before_their_shuffle(spark, awkward_dir, job):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(job(spark, awkward_dir))
    )


def test_configurations_meet_predictions_in_an_equi_join(spark, awkward_dir):
    found = get_plan_operators(strategy.trade_outcomes(spark, awkward_dir))
    assert [name for name in found if "Join" in name] == ["BroadcastHashJoin"]


def test_context_is_broadcast_only_within_the_limit(spark, setting, awkward_dir):
    def broadcasts() -> int:
        found = get_plan_operators(
            features.bars_with_market_context(spark, awkward_dir)
        )
        return found.count("BroadcastExchange")

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert broadcasts() == 2
    setting(BROADCAST_CELLS_CONF, 100)
    assert broadcasts() == 0


@pytest.mark.parametrize("job", [features.incremental_feature_refresh])
def test_a_merge_reads_only_the_months_that_it_touches(
    spark, tmp_path, monkeypatch, job
):
    two_years = generate_random_walk("A", 1460, 1, step=12)
    fresh = [make_download("A", *map(line, two_years[-10:]))]
    data_dir = write_tables(
        tmp_path / "in", fx_bars=two_years[:-5], bar_downloads=fresh
    )
    reads, read = [], Table.read

    def noting_read(table, spans=None):
        reads.extend([read(table, spans)] if table.by_time else [])
        return read(table, spans)

    monkeypatch.setattr(Table, "read", noting_read)
    assert_matches_definition(
        job(spark, data_dir, str(tmp_path)), data_dir, job.__name__
    )
    *for_the_merge, _for_the_result = reads
    assert for_the_merge
    for rows in for_the_merge:
        assert re.search(
            r"PartitionFilters: .*_month#\d+ >= 2025-1\d-01", get_query_plan(rows)
        )
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(_minute", get_query_plan(rows)
        )
        assert rows.count() <= 3 * 56
