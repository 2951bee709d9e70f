"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle. Uses only built-in functions.

Misra-Gries summaries identify candidate heavy hitters. Their exact counts and the ids to keep are computed
and broadcast, so their duplicates are resolved map-side. Every other digest is too rare to cause a hot
partition and is shuffled as usual. Summaries are merged as in Agarwal et al., "Mergeable
Summaries" (PODS 2012).

Texts are duplicates if they are identical after ASCII lower-casing; null is treated as an empty string. In
each duplicate group, the row with the largest ``doc_id`` is kept. Null ids sort lowest, and if several rows
share the largest id, exactly one is kept. Empty input produces an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    lower,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    when,
)

from aerolag.llm.corpus import read_table
from aerolag.sources.scratch import materialize, materialize_and_count

DEFAULT_COUNTERS = 4096
_MERGE_GROUPS = 64

DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return flag_exact_duplicates(read_table(spark, data_dir, "documents"))


def flag_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    digests, total_rows = materialize_and_count(docs.select("doc_id", _text_digest()))
    joined_df = digests.join(
        broadcast(find_heavy_hitters(digests, total_rows, counters)), "digest", "left"
    )
    superseded_df = joined_df.filter(_is_superseded()).withColumn("kept", lit(False))
    flagged_df = superseded_df.unionByName(
        _resolve_duplicates_by_shuffle(joined_df.filter(~_is_superseded()))
    )
    return flagged_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate documents, preserving all columns. Duplicates of heavy hitters are dropped before the shuffle."""
    heavy_hitters = find_heavy_hitters(
        *materialize_and_count(docs.select("doc_id", _text_digest())), counters
    )
    joined_df = docs.select("doc_id", _text_digest(), struct("*").alias("row")).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    return (
        _resolve_duplicates_by_shuffle(joined_df.filter(~_is_superseded()))
        .filter("kept")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, total_rows: int, counters: int) -> DataFrame:
    """Return each ``digest`` in over ``total_rows / (counters + 1)`` rows, with its ``keep_id`` and ``group_size``.

    The result has at most ``counters`` rows, so it is safe to broadcast.
    """
    candidates = digests.join(
        broadcast(misra_gries(digests, counters)), "digest", "left_semi"
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return materialize(groups.filter(col("group_size") > total_rows // (counters + 1)))


def misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most ``counters`` digests, each with a ``count`` that undercounts by at most rows / (counters + 1).

    Each input partition is summarized separately, and the summaries are merged in two stages.
    """
    summaries = digests.select(
        spark_partition_id().alias("part"), "digest", lit(1).alias("count")
    )
    for merge_key in (col("part"), col("part") % _MERGE_GROUPS, col("part") % 1):
        summaries = _merge_and_prune_counts(
            summaries.withColumn("part", merge_key), counters
        )
    return summaries.drop("part")


def _merge_and_prune_counts(counts: DataFrame, counters: int) -> DataFrame:
    """Sum the digest counts within each ``part``, then decrement them until at most ``counters`` remain positive."""
    merged_counts = counts.groupBy("part", "digest").agg(F.sum("count").alias("count"))
    rank_window = Window.partitionBy("part").orderBy(desc("count"))
    top_counts = merged_counts.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= counters + 1)
    decrement = F.max(when(col("place") > counters, col("count")).otherwise(0)).over(
        Window.partitionBy("part")
    )
    return top_counts.select(
        "part", "digest", (col("count") - decrement).alias("count")
    ).filter("count > 0")


def _text_digest() -> Column:
    normalised = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return unhex(sha2(normalised, 256)).alias("digest")


def _is_superseded() -> Column:
    return isnotnull("group_size") & ~col("doc_id").eqNullSafe(col("keep_id"))


def _resolve_duplicates_by_shuffle(df: DataFrame) -> DataFrame:
    """Flag one row to keep per digest, given all rows of rare digests and the ``keep_id`` rows of heavy hitters."""
    rank_window = Window.partitionBy("digest").orderBy(desc("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
