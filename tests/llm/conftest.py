from __future__ import annotations

import duckdb
import pytest


@pytest.fixture
def run_sql():
    """Return a function that runs a DuckDB query against a DataFrame of documents."""

    def run_query(query, docs):
        with duckdb.connect() as connection:
            connection.register(
                "documents", docs.select("doc_id", "text", "source").toArrow()
            )
            result = connection.sql(query)
            return [
                dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
            ]

    return run_query
