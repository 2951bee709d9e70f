"""Look up values by category in a table whose dimensions vary widely in cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
)

from aerolag.operators.joins import broadcast_if_small, estimate_row_bytes


class Lookups:
    """A lookup table of (dimension, category, value) rows with a small, fixed set of dimensions.

    Dimensions in ``bounded_dims`` have a low, fixed cardinality (e.g. month) and are inlined in the query
    plan as literals. The others grow with the data, so they are joined, and broadcast only if their
    estimated size is within the threshold.
    """

    def __init__(self, entries: DataFrame, bounded_dims: Sequence[str]) -> None:
        self._entries = entries.toDF("_dimension", "_category", "_value")
        self._type = self._entries.schema["_value"].dataType
        pairs = collect_list(
            when(col("_dimension").isin(*bounded_dims), struct("_category", "_value"))
        )
        summary = (
            self._entries.groupBy("_dimension")
            .agg(F.sum(estimate_row_bytes(self._entries)), pairs)
            .collect()
        )
        self._bytes = {dimension: size for dimension, size, _ in summary}
        self._constants = {dimension: {} for dimension in bounded_dims}
        self._constants |= {
            dimension: dict(values) for dimension, _, values in summary if values
        }

    def only_value(self, dimension: str) -> Column:
        """Return the value of a single-category bounded dimension as a literal, or null if it is empty."""
        return lit(next(iter(self._constants[dimension].values()), None)).cast(
            self._type
        )

    def attach(
        self,
        df: DataFrame,
        name: str,
        dimension: str,
        category: Column,
        default: Column,
    ) -> DataFrame:
        """Add column ``name`` with the value for ``category``, falling back to ``default`` if unseen or null."""
        if dimension in self._constants:
            mapping = self._constants[dimension]
            map_col = create_map(
                *[lit(item) for pair in sorted(mapping.items()) for item in pair]
            )
            return df.withColumn(
                name,
                (
                    coalesce(try_element_at(map_col, category), default)
                    if mapping
                    else default
                ),
            )
        lookup_df = self._entries.filter(col("_dimension") == dimension).drop(
            "_dimension"
        )
        lookup_df = broadcast_if_small(lookup_df, self._bytes.get(dimension, 0))
        joined = df.join(lookup_df, category == col("_category"), "left")
        return joined.withColumn(name, coalesce("_value", default)).drop(
            "_category", "_value"
        )
