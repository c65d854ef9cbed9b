"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tallyhouse.crosscheck import statements
from tallyhouse.named_queries import get_named_queries
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tests.support.compare import assert_same_rows, compute_expected_rows
from tests.support.tables import LARGE_SCALE_SETTINGS, write_landing_tables, settings

QUERIES = get_named_queries()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark, samples, odd_folder, tmp_path_factory):
    """Run the selected queries concurrently, yielding the landing directory and result futures by query name."""
    landing_dir = {
        "sample": str(samples / "sf0.01"),
        "odd": odd_folder,
        "empty": write_landing_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
        ),
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [case["name"] for case in cases if case["results"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, landing_dir).toArrow()

    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "odd" else {}):
        pool = ThreadPoolExecutor(4)
        yield landing_dir, {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in statements()])
def test_query_matches_reference_sql(results, name):
    landing_dir, futures = results
    assert_same_rows(futures[name].result(), compute_expected_rows(name, landing_dir))


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in statements()])
def test_query_without_reference_sql_returns_rows_iff_input_is_nonempty(results, name):
    landing_dir, futures = results
    assert (futures[name].result().num_rows > 0) == (
        compute_expected_rows("stg_transactions", landing_dir).num_rows > 0
    )
