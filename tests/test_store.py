"""Test that stored tables survive interrupted writes, empty results and source failures."""

from pathlib import Path

import pandas as pd
import pytest

from barwright.errors import DuplicateKeyError, MissingDataError
from barwright.features.market_store import MarketStore
from barwright.plans.features import refresh_market_store
from barwright.sources import store as store_module
from barwright.sources.files import Folder, Manifest
from barwright.sources.layout import MAX_SPANS, collect_time_spans
from barwright.sources.store import Table
from tests.tables import START, bars, write_tables


@pytest.fixture
def rows(spark):
    def build_df(*records):
        pdf = pd.DataFrame(records, columns=["key", "rank", "note"])
        df = spark.createDataFrame(pdf, "key INT, rank INT, note STRING").coalesce(1)
        return df.selectExpr("*", "timestamp(key * 20 * 86400) AS ts")

    return build_df


@pytest.fixture(params=[False, True], ids=["flat", "by time"])
def open_table(request, spark, tmp_path):
    """Return a factory that reopens the same table, simulating a separate run."""
    path = str(tmp_path / "table")
    return lambda **options: Table(
        spark, path, ["key", "ts"], by_time=request.param, **options
    )


def collect_table_rows(table: Table) -> list[tuple]:
    return sorted(table.read().select("key", "rank", "note").collect())


def test_uncommitted_table_is_treated_as_missing(open_table, rows):
    open_table().write_draft(rows((1, 1, "half-written")))
    assert not open_table().exists()
    with pytest.raises(MissingDataError, match="No finished table"):
        open_table().read()


def test_failed_write_leaves_table_unchanged(open_table, rows):
    open_table().replace(rows((1, 1, "old")))
    failing_df = rows((1, 2, "new")).selectExpr(
        "key", "rank", "string(raise_error('lost')) AS note"
    )
    with pytest.raises(Exception, match="lost"):
        open_table().upsert(failing_df)
    assert collect_table_rows(open_table()) == [(1, 1, "old")]

    open_table().upsert(rows((1, 2, "new")))
    assert collect_table_rows(open_table()) == [(1, 2, "new")]


def test_empty_result_does_not_overwrite_table(open_table, rows):
    open_table().replace(rows((1, 1, "old")))
    assert open_table().replace_unless_empty(rows()).isEmpty()
    assert collect_table_rows(open_table()) == [(1, 1, "old")]


def test_latest_upsert_wins_and_compaction_preserves_rows(open_table, rows):
    table = open_table()
    snapshot_df = table.replace(rows((1, 5, "kept"), (2, 5, "old")))
    table.upsert(rows((2, 4, "first"), (3, 1, "added")))
    table.upsert(rows())
    table.upsert(rows((2, 3, None)))
    expected = [(1, 5, "kept"), (2, 3, None), (3, 1, "added")]
    assert collect_table_rows(open_table()) == expected

    table.compact()
    assert collect_table_rows(open_table()) == expected
    assert len(table.versions.live()) == 1
    assert len(table.versions.superseded()) == 4
    assert snapshot_df.count() == 2


def test_read_seldom_revised_matches_regular_read(open_table, rows):
    table = open_table()
    table.upsert(rows((1, 1, "kept"), (2, 1, "old"), (3, 1, "old")))
    table.upsert(rows((2, 2, "first"), (4, 2, "added")))
    table.upsert(rows((2, 3, None), (3, 3, "new")))
    assert sorted(table.read_seldom_revised().collect()) == sorted(
        table.read().collect()
    )


def test_precedence_columns_override_write_order(open_table, rows):
    table = open_table(precedence=["rank"])
    table.upsert(rows((1, 7, "newer")))
    table.compact()
    table.upsert(rows((1, 6, "older but late"), (2, 1, "added")))
    assert collect_table_rows(table) == [(1, 7, "newer"), (2, 1, "added")]


def test_upserts_are_compacted_without_rewriting_base_version(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDED_AT_ONCE", 2)
    table = Table(spark, str(tmp_path / "odd, name"), ["key"])
    table.replace(rows((0, 0, "base"), (1, 0, "base")))
    for rank in range(1, 6):
        table.upsert(rows((1 + rank % 2, rank, "upsert")))
    assert table.versions.live() == [(1, 0), (8, 2), (9, 9)]
    assert collect_table_rows(table) == [
        (0, 0, "base"),
        (1, 4, "upsert"),
        (2, 5, "upsert"),
    ]


def test_empty_table_preserves_schema(open_table, rows):
    open_table().replace(rows())
    assert open_table().read().dtypes == rows().dtypes


def test_open_and_write_avoid_directory_listing(
    spark, open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    for rank in range(3):
        open_table().upsert(rows((1, rank, "again")))
    assert collect_table_rows(open_table()) == [(1, 2, "again")]

    for revision in range(20):
        Manifest(spark, str(tmp_path / "manifest")).write(revision)
        assert Manifest(spark, str(tmp_path / "manifest")).read() == revision


def test_time_spans_cover_all_timestamps_and_split_at_largest_gaps(spark):
    hours = [i**2 - 50 for i in range(40)]
    timestamps_df = spark.range(40).selectExpr("timestamp(3600 * (id * id - 50)) AS ts")
    spans = collect_time_spans(timestamps_df, seconds=120)
    assert spans[0] == (60 * hours[0], 60 * hours[-MAX_SPANS] + 1)
    assert spans[1:] == [(60 * hour, 60 * hour + 1) for hour in hours[1 - MAX_SPANS :]]
    assert collect_time_spans(timestamps_df.limit(0)) == []


@pytest.fixture
def market(tmp_path):
    """Return a factory that writes a data directory with given closes, one index bar and one yield."""
    other_tables = {
        "index_bars": [{"symbol": "snp500", "ts": START, "close": 1.0}],
        "macro_series": [{"series_id": "DGS1", "obs_date": START.date(), "value": 1.0}],
    }
    return lambda name, closes: write_tables(
        tmp_path / name, fx_bars=bars(closes), **other_tables
    )


def run_refresh(spark, data_dir, store_dir) -> dict[str, tuple]:
    report = refresh_market_store(spark, data_dir, str(store_dir)).collect()
    return {row.table_name: (row.written, row.row_count) for row in report}


def test_market_store_keeps_existing_tables_on_empty_or_failed_source(
    spark, market, tmp_path
):
    store_dir = tmp_path / "store"
    unchanged = {"indexes": (False, 1), "macro": (False, 1)}
    assert run_refresh(spark, market("good", [1.0, 2.0]), store_dir)["bars"] == (
        True,
        2,
    )

    rewritten = {"indexes": (True, 1), "macro": (True, 1)}
    assert run_refresh(spark, market("empty", []), store_dir) == {
        "bars": (False, 2),
        **rewritten,
    }

    corrupt_dir = market("damaged", [1.0, 2.0, 3.0])
    Path(corrupt_dir, "macro_series.parquet").write_text(
        "made-up text in place of a Parquet file"
    )
    assert run_refresh(spark, corrupt_dir, store_dir) == {
        "bars": (False, 2),
        **unchanged,
    }
    assert run_refresh(spark, str(tmp_path / "nowhere"), store_dir) == {
        "bars": (False, 2),
        **unchanged,
    }


def test_market_store_raises_on_source_failure_without_stored_tables(spark, tmp_path):
    with pytest.raises(MissingDataError, match="no stored bars, indexes, macro table"):
        refresh_market_store(spark, str(tmp_path / "nowhere"), str(tmp_path / "store"))


def test_market_store_publishes_nothing_on_duplicate_keys(spark, tmp_path):
    store = MarketStore(spark, str(tmp_path))
    df = spark.range(2).selectExpr(
        "'A' AS ticker", "timestamp(id) AS ts", "current_date AS date"
    )
    with pytest.raises(DuplicateKeyError, match="The new macro table"):
        store.refresh(lambda: dict.fromkeys(store.tables, df))
    assert not any(table.exists() for table in store.tables.values())


def test_market_store_propagates_non_source_errors(spark, market, tmp_path):
    run_refresh(spark, market("good", [1.0, 2.0]), tmp_path / "store")
    store = MarketStore(spark, str(tmp_path / "store"))
    stored_dfs = store.load()
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        store.refresh(
            lambda: {**stored_dfs, "bars": stored_dfs["bars"].select("misspelt")}
        )

    (tmp_path / "file").write_text("made up: a file where a folder is needed")
    store.tables["macro"] = Table(spark, str(tmp_path / "file" / "macro"), ["date"])
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        store.refresh(lambda: stored_dfs)


@pytest.mark.parametrize(
    ("writes_before_the_stop", "generation"), [(0, 1), (1, 2), (2, 2)]
)
def test_interrupted_publish_leaves_all_tables_on_same_generation(
    spark, tmp_path, monkeypatch, writes_before_the_stop, generation
):
    def refresh(run_id):
        keys_df = spark.sql(
            "SELECT 'A' AS ticker, timestamp(0) AS ts, current_date AS date"
        )
        store = MarketStore(spark, str(tmp_path))
        store.refresh(
            lambda: dict.fromkeys(
                store.tables, keys_df.selectExpr("*", f"{run_id} AS run")
            )
        )

    refresh(1)
    allowed_writes = [Manifest.write] * writes_before_the_stop
    monkeypatch.setattr(Manifest, "write", lambda *args: allowed_writes.pop()(*args))
    with pytest.raises(IndexError):
        refresh(2)
    stored_dfs = MarketStore(spark, str(tmp_path)).load().values()
    assert [df.first().run for df in stored_dfs] == [generation] * 3
