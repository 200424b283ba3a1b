"""Test each query against its reference SQL on sample, edge-case and empty tables.

The edge-case tables run twice: with the default limits (``awkward``) and with limits many groups exceed (``split``).
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from odograph.catalog import get_all_queries
from odograph.definitions import find_sql_files
from tests.awkward import GROUP_ROWS
from tests.comparing import Result, assert_matches_reference_sql, collect_result

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "split": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(
    request, spark, strained, folders
) -> Iterator[dict[tuple[str, str], Future[Result]]]:
    """Run the selected cases concurrently, since each is too small to use more than one core."""

    def run_case(name: str, tables: str) -> Result:
        session = strained(GROUP_ROWS) if tables == "split" else spark
        return collect_result(QUERIES[name](session, folders[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "split", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    assert_matches_reference_sql(result, name, folders[tables])
    assert result.rows or tables != "awkward"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().rows == []
