"""Helpers for comparing Spark results with DuckDB and inspecting physical plans."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.equivalent_sql import resolve_sql_dependencies
from spokewise.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_to_pandas(statement: str, data_dir: str):
    """Run a SQL statement that may reference the shared relations and return a pandas DataFrame."""
    return run_sql(resolve_sql_dependencies(statement), data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `result` matches the SQL result in columns, types and rows, ignoring row order."""
    actual = _sort_table(result.toArrow())
    expected = _sort_table(run_sql(statement, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def collect_sorted(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in result.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def executed_operators(result):
    """Return one line per executed operator, including subqueries but not reused shuffles."""
    return [node.simpleString(1000) for node in _executed_nodes(result)]


def groups_per_task(result):
    """Return the highest mean number of groups per task across the plan's hash aggregates."""
    return max(
        node.metrics().apply("numOutputRows").value()
        / node.inputRDDs().head().getNumPartitions()
        for node in _executed_nodes(result)
        if node.nodeName() == "HashAggregate"
    )


def buffered_shuffle_columns(result):
    """Return the columns of shuffles that buffered rows in memory before writing."""
    return {
        name
        for node in _executed_nodes(result)
        if node.nodeName() == "Exchange"
        and "BypassMergeSort" not in node.shuffleDependency().shuffleHandle().toString()
        for name in node.schema().fieldNames()
    }


def _executed_nodes(result):
    result.toArrow()
    executed = []
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            executed.append(node)
            for nodes in (node.children(), node.subqueries()):
                stack += [nodes.apply(i) for i in range(nodes.size())]
    return executed


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    with duckdb.connect() as connection:
        order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
        return connection.from_arrow(table).order(order_by).to_arrow_table()
