"""Every query with a SQL equivalent matches its DuckDB result on sample, messy and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartlens.queries import sql
from chartlens.queries.catalog import get_all_queries
from tests.support import assert_same_rows, run_reference_sql, get_executed_plan

QUERIES = get_all_queries()
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_case(name: str, data_dir: str):
        result = QUERIES[name](spark, data_dir)
        return (
            result.toArrow(),
            run_reference_sql(data_dir, name),
            get_executed_plan(result),
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_case, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & sql.names()))
def test_query_matches_sql(outcomes, name, data):
    actual, expected, plan = outcomes[name, data].result()
    assert_same_rows(actual, expected)
    assert len(actual) or data == "empty_dir"
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]
