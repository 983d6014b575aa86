"""Compare each built-in query with its SQL definition, if it has one, on a deliberately corrupted and skewed sample."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from lakelens import definitions
from lakelens.catalog import discover_queries
from tests.support import assert_same_table, run_sql_definition

QUERIES = discover_queries()


def compare_with_sql(spark, odd: str, name: str) -> None:
    result_df = QUERIES[name](spark, odd)
    expected = run_sql_definition(odd, name)
    assert expected.num_rows > 0
    assert_same_table(result_df, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd):
    """Run the selected comparisons in a thread pool, since a single query on a small dataset leaves most cores idle."""
    cases = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    names = [case.callspec.params["name"] for case in cases]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, spark, odd, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() & definitions.find_sql_files().keys())
)
def test_query_matches_its_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "values", [[1.0], [1.0, 2.001], [1.0, None], [1, 2], [1.0, 2.0, 2.0]]
)
def test_assert_same_table_detects_mismatches(values):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"x": values}), pa.table({"x": [2.0, 1.0]}))
