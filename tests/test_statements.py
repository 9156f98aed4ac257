"""Check each query that has a reference SQL statement against it, on both regular and edge-case tables."""

import pytest

from airloom.registry import discover_queries
from airloom.statements import NONDETERMINISTIC_COLUMNS, load_statement, statement_files
from tests.support import assert_same_rows, connect_duckdb

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in statement_files()]
)
def test_query_matches_reference_sql(spark, request, stage_plans, name, folder):
    tables_dir = request.getfixturevalue(folder)
    result_df = QUERIES[name](spark, tables_dir)
    expected = connect_duckdb(tables_dir).sql(load_statement(name)).to_arrow_table()

    assert set(result_df.columns) - set(
        expected.column_names
    ) == NONDETERMINISTIC_COLUMNS.get(name, set())
    assert_same_rows(result_df.toArrow(), expected)
    plans = "\n".join(
        [*stage_plans, result_df._jdf.queryExecution().executedPlan().toString()]
    )
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
