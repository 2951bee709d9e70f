"""Turn hash buckets into verified matches and clusters without materializing candidate pairs.

These steps are common to all locality-sensitive hashing (LSH) joins:

1. Deduplicate rows with identical content into a single item.
2. Join items on their buckets. Items that share no bucket need no comparison.
3. Assign the remaining items to size-bounded blocks (``home``) that tend to co-locate items sharing buckets.
4. Compare each candidate group (``crowd``) that spans several blocks against its centroid. By the triangle
   inequality, items within half the distance threshold form a clique, so their matches are counted without
   pairwise comparison.
5. Build tiles: pairs of blocks that are not from the same clique. An item is sent to a tile only if it shares a
   bucket with the other block, and at most once, so every remaining candidate pair falls in exactly one tile.
6. Compare the two sides of each tile exactly using matrix operations. Each tile returns a match count per item
   and a spanning forest of the matches, from which connected components are computed.

Bucket sizes are not capped. The remainder of a skewed bucket is split into many tiles that run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from aerolag.llm.words import as_list
from aerolag.llm.workers import map_column, short_lived_shuffles
from aerolag.operators.components import connected_components
from aerolag.operators.joins import lookup, measure_and_broadcast
from aerolag.sources.scratch import materialize

MAX_BLOCK_ITEMS = 1024
MAX_BLOCK_BYTES = 2**22
# Clique members must be this far inside half the distance threshold, so rounding cannot cause a false match.
ROUNDING_MARGIN = 1e-9

# Safe as a sentinel: a clique id is the smallest node of a shared bucket, so it is never the maximum long.
_NO_CLIQUE = 2**63 - 1


class Similarity(Protocol):
    """Interface for the similarity measure of an LSH join. All methods run on the executors."""

    def contents(self, values: pa.Array) -> list[bytes]:
        """Encode each value for comparison. A value encoded as empty bytes matches nothing."""

    def buckets(self, contents: list[bytes]) -> pa.Array:
        """Return a list of 64-bit buckets for each encoded value. Similar values are likely to share one."""

    def matches(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a boolean matrix of pairwise matches. Identical contents always match."""

    def centre(self, contents: list[bytes]) -> bytes:
        """Return a centroid of ``contents``, which need not be one of the inputs."""

    def are_central(self, contents: list[bytes], centroid: bytes) -> np.ndarray:
        """Flag contents within half the distance threshold of ``centroid``. Any two flagged contents match."""


def link_similar(
    rows: DataFrame, similarity: Similarity, max_block_items: int = MAX_BLOCK_ITEMS
) -> DataFrame:
    """Cluster rows of ``key`` (see ``row_key``) and ``value``, returning ``key``, ``n_links`` and ``first``.

    ``n_links`` counts the other rows that a row matches directly. ``first`` is the smallest key in the
    row's connected component, including its own; keys with a null id sort last.
    """
    with short_lived_shuffles(rows.sparkSession):
        signatures = materialize(_compute_signatures(rows, similarity))
        items = materialize(_deduplicate_items(signatures))
        with_contents = partial(_with_contents, rows, items, similarity)
        shared_buckets = materialize(_find_shared_buckets(items))
        nodes = materialize(
            _split_candidate_groups(
                _assign_candidate_groups(shared_buckets, items), max_block_items
            )
        )
        cliques = _find_cliques(nodes.filter("parts > 1"), with_contents, similarity)
        comparisons = _plan_comparisons(
            shared_buckets, _assign_blocks(nodes, cliques, max_block_items)
        )
        tile_matches = _verify_candidates(
            _explode_to_tiles(with_contents(comparisons)), similarity
        )
        verified = materialize(
            tile_matches.unionByName(_clique_links(items.join(cliques, "node")))
        )
        roots = connected_components(
            verified.select("digest", "root")
        ).withColumnRenamed("node", "digest")

    match_counts = verified.groupBy("digest").agg(F.sum("partners").alias("partners"))
    linked = items.join(match_counts, "digest", "left").join(roots, "digest", "left")
    linked = linked.selectExpr(
        "digest",
        "rank",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "coalesce(root, digest) AS root",
    )
    linked = materialize(linked.filter("n_links > 0"))
    clusters = lookup(
        linked,
        linked.groupBy("root").agg(F.min("rank")["key"].alias("first")),
        ["root"],
    )
    return signatures.join(clusters, "digest", "left").select(
        "key",
        zeroifnull("n_links").alias("n_links"),
        coalesce("first", "key").alias("first"),
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from ``left`` to ``right``."""
    roots = np.arange(n_nodes, dtype=np.int32)
    while len(left):
        np.minimum.at(
            roots, np.maximum(left, right), np.minimum(left, right).astype(np.int32)
        )
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _compute_signatures(rows: DataFrame, similarity: Similarity) -> DataFrame:
    def hash_batch(values: pa.Array) -> list:
        contents = similarity.contents(values)
        return [
            list(map(xxh3_128_digest, contents)),
            list(map(len, contents)),
            similarity.buckets(contents),
        ]

    return map_column(
        rows.select("key", "value"),
        "value",
        hash_batch,
        "digest binary, size long, buckets array<long>",
    )


def _deduplicate_items(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct content. ``node`` is only a routing key, so collisions just add comparisons."""
    rank = struct(isnull("key.id").alias("is_unnamed"), "key")
    content_aggs = [first(name).alias(name) for name in ("size", "buckets")]
    by_content = signatures.filter("size > 0").groupBy("digest")
    items = by_content.agg(
        count("*").alias("copies"), F.min(rank).alias("rank"), *content_aggs
    )
    return items.withColumn("node", xxhash64("digest"))


def _find_shared_buckets(items: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-item ``bucket``, with the bucket's smallest node as ``anchor``."""
    node_buckets = items.select("node", explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("members")
    )
    return lookup(
        node_buckets, buckets.filter("members > 1").drop("members"), ["bucket"], "inner"
    )


def _assign_candidate_groups(shared_buckets: DataFrame, items: DataFrame) -> DataFrame:
    """Return each candidate ``node`` with its ``size`` and group id ``crowd``, the smallest anchor of its buckets."""
    groups = shared_buckets.groupBy("node").agg(F.min("anchor").alias("crowd"))
    return groups.join(items.groupBy("node").agg(F.sum("size").alias("size")), "node")


def _split_candidate_groups(nodes: DataFrame, max_block_items: int) -> DataFrame:
    """Split groups into block-sized partitions, adding the partition count ``parts`` and each node's ``part``."""
    n_parts = ceil(
        greatest(count("*") / max_block_items, F.sum("size") / MAX_BLOCK_BYTES)
    )
    with_parts = lookup(
        nodes, nodes.groupBy("crowd").agg(n_parts.alias("parts")), ["crowd"]
    )
    return with_parts.withColumn("part", pmod("node", "parts"))


def _find_cliques(
    large_groups: DataFrame,
    with_contents: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Return each ``node`` close to its candidate group's centroid, with its ``clique`` id.

    The centroid is estimated from the group's first partition. A poor estimate only leaves more pairs
    to compare in tiles.
    """

    def compute_centroid(part: pa.Table) -> pa.Table:
        centroid = similarity.centre(as_list(part.sort_by("digest")["content"]))
        return (
            part.select(["crowd", "parts"])
            .slice(0, 1)
            .append_column("centre", pa.array([centroid], pa.binary()))
        )

    def flag_central_nodes(part: pa.Table, centroids: pa.Table) -> pa.Table:
        is_central = np.zeros(len(part), bool)
        if len(part) and len(centroids):
            is_central = similarity.are_central(
                as_list(part["content"]), centroids["centre"][0].as_py()
            )
        return part.select(["node", "crowd"]).append_column(
            "is_central", pa.array(is_central)
        )

    if large_groups.isEmpty():
        return large_groups.selectExpr("node", "crowd AS clique").filter(lit(False))
    first_parts = with_contents(large_groups.filter("part = 0")).groupBy("crowd")
    centroids = materialize(
        first_parts.applyInArrow(
            compute_centroid, "crowd long, parts long, centre binary"
        )
    )
    centroids = centroids.withColumn("part", explode(expr("sequence(0L, parts - 1)")))
    by_part = (
        with_contents(large_groups)
        .groupBy("crowd", "part")
        .cogroup(centroids.groupBy("crowd", "part"))
    )
    flagged = by_part.applyInArrow(
        flag_central_nodes, "node long, crowd long, is_central boolean"
    )
    by_node = flagged.groupBy("node", col("crowd").alias("clique")).agg(
        every("is_central").alias("is_central")
    )
    return materialize(by_node.filter("is_central").drop("is_central"))


def _clique_links(members: DataFrame) -> DataFrame:
    """Derive each clique member's match count and root without pairwise comparison."""
    clique_stats = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("digest").alias("root")
    )
    return lookup(members, clique_stats, ["clique"]).selectExpr(
        "digest", "rows - copies AS partners", "root"
    )


def _assign_blocks(
    nodes: DataFrame, cliques: DataFrame, max_block_items: int
) -> DataFrame:
    """Return each ``node`` with its ``clique`` and block id ``home``. Cliques get their own blocks."""
    labelled = nodes.join(cliques, "node", "left").selectExpr(
        "node",
        "size",
        f"coalesce(clique, {_NO_CLIQUE}) AS clique",
        "xxhash64(crowd, isnull(clique)) AS crowd",
    )
    return _split_candidate_groups(labelled, max_block_items).selectExpr(
        "node", "clique", "xxhash64(crowd, part) AS home"
    )


def _plan_comparisons(shared_buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each ``node`` to compare, with its own block (``home``) and the blocks to compare it to (``others``)."""
    bucket_blocks = materialize(shared_buckets.drop("anchor").join(blocks, "node"))
    by_bucket = (
        bucket_blocks.groupBy("bucket", "clique", "home").count().groupBy("bucket")
    )
    blocks_outside_clique = expr(
        f"filter(present, other -> other.clique <> clique OR clique = {_NO_CLIQUE})"
    )
    # Filter out a clique's own blocks before the join replicates the list to every member.
    neighbours = (
        by_bucket.agg(collect_list(struct("clique", "home", "count")).alias("present"))
        .withColumn("clique", explode(array_distinct("present.clique")))
        .withColumn("present", blocks_outside_clique)
    )
    candidate_blocks = expr(
        "filter(present, other -> other.home <> home OR other.count > 1).home"
    )
    by_node = lookup(bucket_blocks, neighbours, ["bucket", "clique"]).groupBy(
        "node", "home"
    )
    comparisons = by_node.agg(
        array_distinct(flatten(collect_list(candidate_blocks))).alias("others")
    )
    return comparisons.filter("size(others) > 0")


def _with_contents(
    rows: DataFrame, items: DataFrame, similarity: Similarity, nodes: DataFrame
) -> DataFrame:
    """Add each item's ``digest``, ``copies`` and ``content`` to ``nodes``, recomputing contents from ``rows``."""

    def encode_batch(values: pa.Array) -> list:
        return [similarity.contents(values)]

    required_items = materialize(
        items.select("node", "rank.key.*", "digest", "copies").join(nodes, "node")
    )
    join_condition = expr("key.id <=> id AND key.hash = hash")
    values = rows.join(
        measure_and_broadcast(required_items.select("id", "hash")),
        join_condition,
        "left_semi",
    ).dropDuplicates(["key"])
    joined = values.join(required_items.withColumn("key", struct("id", "hash")), "key")
    return map_column(
        joined.drop("key", "id", "hash"), "value", encode_batch, "content binary"
    )


def _explode_to_tiles(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("other", explode("others")).selectExpr(
        "least(home, other) AS low",
        "greatest(home, other) AS high",
        "home",
        "digest",
        "copies",
        "content",
    )


def _verify_candidates(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each tile's matched items with their matching row count and component ``root`` within the tile."""

    def verify_tile(block_ids: tuple, tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(tile["home"].to_numpy() == block_id.as_py()).astype(np.int32)
            for block_id in block_ids
        )
        contents = as_list(tile["content"])
        copies = tile["copies"].to_numpy()
        matches = similarity.matches(
            [contents[i] for i in left], [contents[i] for i in right]
        )
        src, dst = np.nonzero(
            np.triu(matches, 1) if block_ids[0] == block_ids[1] else matches
        )
        src, dst = left[src], right[dst]
        match_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = tile["digest"].take(find_component_roots(src, dst, len(tile)))
        result = pa.table(
            {
                "digest": tile["digest"],
                "partners": match_counts.astype(np.int64),
                "root": roots,
            }
        )
        return result.filter(match_counts > 0)

    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "digest binary, partners long, root binary"
    )
