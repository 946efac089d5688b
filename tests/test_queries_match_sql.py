"""Check that each named query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from spikewatch.plans.catalog import get_named_queries
from tests.support import assert_same_rows, records, run_reference_sql


def _find_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


SQL_BY_QUERY = {
    name: sql
    for name, query in get_named_queries().items()
    if (sql := _find_reference_sql(query))
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_tables) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected query's rows. Queries run concurrently, as planning dominates their runtime.

    Automatic broadcast joins are disabled for the edge-case tables (``awkward_tables``), so Spark
    uses the same join strategies as it would on large tables.
    """

    def run_query(name: str, tables_dir: str) -> list[dict]:
        session = spark.newSession()
        if tables_dir == awkward_tables:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return records(get_named_queries()[name](session, tables_dir))

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_its_sql(results, tables, name):
    assert_same_rows(
        results[name, tables].result(), run_reference_sql(tables, SQL_BY_QUERY[name])
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_reference_sql_returns_rows_on_edge_case_tables(awkward_tables, name):
    assert run_reference_sql(awkward_tables, SQL_BY_QUERY[name])


@pytest.mark.parametrize(
    "other",
    [
        [{"a": 1, "b": 0.5}],
        [{"a": 1, "b": 0.5}, {"a": 2, "b": 0.5}],
        [{"a": 1, "b": 0.5}, {"a": 1, "b": 0.500001}],
        [{"a": 1, "b": 0.5}, {"a": 1, "b": None}],
        [{"b": 0.5, "a": 1}, {"b": 0.5, "a": 1}],
    ],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 0.5}] * 2, other)
