"""Helpers for comparing results, ignoring row order and small floating-point differences."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

from aerolag.sources.inputs import SCHEMAS, input_path
from aerolag.statements import build_statement


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sql_rows(data_dir: str, statement_name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_path(data_dir, table)}'"
            )
        result = connection.sql(build_statement(statement_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, actual_row
    assert len(actual) == len(expected)


def area_under_roc(rows: list[dict], label_col: str, score_col: str) -> float:
    """Compute ROC AUC from its definition by comparing every positive score with every negative score."""
    positives = [row[score_col] for row in rows if row[label_col]]
    negatives = [row[score_col] for row in rows if not row[label_col]]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / len(positives) / len(negatives)


def get_final_plan(df: DataFrame, capsys) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> list[str]:
    return [str(value) for value in row.values() if not isinstance(value, float)]
