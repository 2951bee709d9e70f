"""Helpers for building small test corpora. All words and pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus names that need quoting.
CLASHING_COLUMN_NAMES = """key row digest size kept score predicted value count times part bucket host shard length offset draw
    weight target keep_id group_size n_tokens n_links sequence_id block zones a.b back`tick""".split()


def table(
    spark: SparkSession, schema: str, rows: list[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.coalesce(partitions).select(
        "*", *[lit("extra").alias(name) for name in CLASHING_COLUMN_NAMES]
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return table(spark, "doc_id long, text string, source string", rows, partitions)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def words(rng: random.Random, count: int, vocab_size: int = 3000) -> list[str]:
    """Generate pronounceable pseudo-words with a heavily skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        "".join("bdfgklmnpt"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(n))
        for n in word_ids
    ]


def random_text(rng: random.Random, count: int, vocab_size: int = 3000) -> str:
    return " ".join(words(rng, count, vocab_size))


def make_edge_case_rows(first_id: int = 9000, long_words: int = 60_000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null and duplicate ids, and a fully duplicated row."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Ünï 字 😀\x00 x",
        random_text(random.Random(99), long_words),
    ]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    duplicate = (first_id + 50, "this very row is there twice, word for word")
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id + 50, "the same id with another text"),
        (None, "no id"),
        (None, None),
    ]


def connected_components(ids: list, edges: list[tuple[int, int]]) -> list[tuple]:
    """Return each row's degree and the smallest id in its connected component, using breadth-first search."""
    neighbours = [set() for _ in ids]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    results = []
    for node in range(len(ids)):
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[other] for other in frontier)) - visited
        results.append(
            (
                len(neighbours[node]),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return results
