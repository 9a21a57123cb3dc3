"""Check that every query with reference SQL returns exactly what DuckDB computes from that SQL."""

import importlib
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

import riskloom.queries
from riskloom.sources.tables import OutputFolder
from tests.helpers import assert_same_rows, physical_plan, run_sql


def _discover_queries_with_sql():
    for module in pkgutil.iter_modules(riskloom.queries.__path__, "riskloom.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            statements = vars(importlib.import_module(module.name))
            queries = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, sql in statements.items():
                if name.isupper() and callable(queries.get(name.lower())):
                    yield pytest.param(queries[name.lower()], sql, id=name.lower())


QUERIES_WITH_SQL = list(_discover_queries_with_sql())
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def plans_checked_before_writing():
    """Check physical plans for unscalable operators at write time, since jobs only return a scan of their output."""

    def with_plan_check(write):
        def check_and_write(folder, name, df):
            assert not re.search(UNSCALABLE_OPERATOR_PATTERN, physical_plan(df))
            return write(folder, name, df)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("write_table", "write_csv"):
            patch.setattr(
                OutputFolder, method, with_plan_check(getattr(OutputFolder, method))
            )
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, plans_checked_before_writing):
    """Yield a future per selected query. Queries run concurrently because each mostly waits on small Spark jobs."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.toArrow(), physical_plan(result_df)

    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_standard_tables(outcomes, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    actual, plan = outcomes[query].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
