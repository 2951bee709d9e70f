"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from aerolag.operators.joins import lookup
from aerolag.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    node_cols = edges.columns
    graph = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    ).filter("node <> root")
    graph = materialize(graph.distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))))
    return graph


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    src = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        lookup(edges, min_neighbours, ["node"])
        .select(src.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return degrees.filter("is_larger = 1 AND degree > 1").isEmpty()
