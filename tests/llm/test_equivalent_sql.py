"""Test corpus queries against their equivalent DuckDB SQL, including edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokewise.equivalent_sql import get_equivalent_sql
from spokewise.llm import queries
from tests.compare import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_equivalent_sql(spark, tmp_path, query):
    words = random_words(0, 200)
    separators = {0: " ", 3: "\v", 20: " \n", 21: "  "}
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(sep.join(words[start : start + 70]) for start, sep in separators.items()),
    ]
    items = [
        None,
        "",
        "TWO",
        "white, space",
        " ".join(words[65:80]),
        " ".join(words[72:85]),
    ]
    tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "benchmark": pa.table({"item_id": range(5, 5 + len(items)), "text": items}),
    }
    with duckdb.connect() as connection:
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        expected = connection.sql(get_equivalent_sql(query.__name__))
        result = query(spark, str(tmp_path))
        assert (result.columns, collect_sorted(result)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
