"""Tests for the command-line interface."""

import pytest

from barwright import cli
from barwright.functions.dates import utc_date
from barwright.plans.catalog import discover_jobs


@pytest.fixture(autouse=True)
def existing_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_accepts_settings_as_flags_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "sweep")
    assert (
        cli.main(
            ["parameter_sweep", awkward_dir, "--top-k", "0", "--save", output_path]
        )
        == 0
    )
    with_bids_df = (
        spark.read.parquet(output_path).filter("bids > 0").select("varied").distinct()
    )
    assert with_bids_df.collect() == [("top_k",)]


def test_run_options_are_passed_to_jobs(spark, awkward_dir, tmp_path):
    scope_args = [
        "--tickers",
        "PEG,NONE",
        "--first-date",
        "2024-01-11",
        "--train-percent",
        "0",
    ]
    assert (
        cli.main(
            ["temporal_split", awkward_dir, *scope_args, "--save", f"{tmp_path}/split"]
        )
        == 0
    )
    train_df = spark.read.parquet(f"{tmp_path}/split").filter("split = 'train'")
    assert set(train_df.selectExpr("ticker", "string(date)").collect()) == {
        ("PEG", "2024-01-11")
    }

    for job in ("daily_rank", "top_bottom_per_date", "confirmed_signals"):
        output_path = str(tmp_path / job)
        assert (
            cli.main([job, awkward_dir, "--day", "2024-01-03", "--save", output_path])
            == 0
        )
        dates_df = spark.read.parquet(output_path).selectExpr(f"string({utc_date()})")
        assert dates_df.distinct().collect() == [("2024-01-03",)]
