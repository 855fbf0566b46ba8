"""Check jobs against their SQL definitions on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barwright.plans.catalog import discover_jobs
from barwright.plans.sql import has_sql_definition
from barwright.session import BROADCAST_CELLS_CONF, GROUP_ROWS_CONF
from tests.comparison import assert_matches_definition
from tests.tables import write_tables

JOBS_WITH_SQL_DEFINITION = [
    name for name in discover_jobs() if has_sql_definition(name)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, test_data, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since small jobs spend most of their time idle."""
    # Low limits force the edge-case tables through the code paths meant for very large tables.
    low_limit_session = spark.newSession()
    low_limit_session.conf.set(GROUP_ROWS_CONF, "64")
    low_limit_session.conf.set(BROADCAST_CELLS_CONF, "0")
    inputs = {
        "sample": (spark, str(test_data / "sf0.01")),
        "awkward": (low_limit_session, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(tables, name):
        session, data_dir = inputs[tables]
        assert_matches_definition(
            discover_jobs()[name](session, data_dir), data_dir, name
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (params["tables"], params["name"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()
