"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source's documents are shuffled, concatenated, repeated if needed, and split into blocks with a fixed
word count. Slot ``i`` of the mix is assigned to the source whose cumulative target interval contains the
``i``-th van der Corput point. Its block index is its rank among that source's slots. A full period of the
sequence hits each block's interval exactly once, so every source meets its target word count exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from aerolag.llm.corpus import read_table, repeat_rows, row_key
from aerolag.operators.joins import measured, measure_and_broadcast
from aerolag.operators.running import (
    id_blocks,
    number_rows,
    aggregate_preceding_rows,
    total,
)
from aerolag.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (3, 1, 2)

# Number of leading bits used to bucket points and source intervals, so the range join runs as an equi-join.
_CELL_BITS = 12

SOURCE_TARGETS_SQL = rf"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 1.5::DOUBLE * sum(sum(size)) OVER () AS budget,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT 0 AS pass, 0::DOUBLE AS level
    UNION ALL
    SELECT pass + 1, (SELECT (max(budget) - sum(if(weight * level > 2 * source_size, 2 * source_size, 0)))
                             / sum(if(weight * level > 2 * source_size, 0, weight)) FROM sources)
    FROM levels WHERE pass < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""


@dataclass(frozen=True)
class Mix:
    """The block schedule and per-document word counts of a source mix."""

    # One row per span: ``length`` words of ``doc_id`` (from ``source``), starting at word ``start`` of the
    # document and placed at word ``offset`` of block ``slot``.
    schedule: DataFrame
    # One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``key``.
    documents: DataFrame


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_stats = mix_sources(docs, assign_cyclic_weights(docs)).documents
    return doc_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(cycle)), source_index % len(cycle)))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_ratio`` times the total word count according to the ``weight`` of each ``source``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null and
    empty texts have size 0. Rows with null or duplicate ids are included. The result is deterministic for
    the same rows and ``seed``. Empty input produces an empty mix.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    row_no = monotonically_increasing_id()
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _key(), row_no.alias("row_no")
        )
    )
    sources = materialize(
        _compute_source_targets(
            doc_sizes, weights, budget_ratio, max_epochs, block_words
        )
    )
    enriched_docs = _join_on_source(doc_sizes, measure_and_broadcast(sources))

    spans = _split_into_blocks(enriched_docs, block_words, seed).join(
        _rank_slots(sources), ["source_no", "block"]
    )
    sampled_counts = spans.groupBy("row_no").agg(F.sum("length").alias("taken"))
    doc_stats = enriched_docs.join(sampled_counts, "row_no", "left").withColumn(
        "taken", zeroifnull("taken")
    )
    return Mix(
        spans.select("slot", "offset", "source", "doc_id", "start", "length"),
        doc_stats.select(
            "doc_id", "source", "size", "source_size", "target", "taken", "key"
        ),
    )


def materialize_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each document as many times as ``mix`` samples it, preserving all columns.

    Texts are never truncated: a source's one partially sampled document is rounded to the nearest whole count.
    """
    repeats = (
        mix.documents.filter("taken > 0")
        .groupBy("key")
        .agg(expr("round(sum(taken) / max(size)) AS times"))
    )
    return repeat_rows(docs, _key(), repeats)


def _key() -> Column:
    return row_key("doc_id", "source", "text")


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    right = source_lookup.withColumnRenamed("source", "other_source")
    return df.join(right, expr("source <=> other_source"), "left").drop("other_source")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute source targets by water-filling. The unpartitioned windows only process one row per source.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all preceding ones
    are capped gives a candidate level (words per unit of weight) for the rest. The true level is the maximum.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_on_source(
        totals, weights.filter("weight > 0").select("source", "weight")
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, max_epochs * col("source_size")).otherwise(0)

    by_cap = Window.orderBy(try_divide(cap, weight), "source")
    by_name = Window.orderBy(asc_nulls_last("source"))
    budget = budget_ratio * F.sum("source_size").over(Window.partitionBy())
    allocated = zeroifnull(
        F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    )
    level = try_divide(
        budget - allocated,
        F.sum(weight).over(by_cap.rowsBetween(0, Window.unboundedFollowing)),
    )
    return (
        sources.withColumn("level", level)
        .withColumn(
            "target", least(cap, weight * F.max("level").over(Window.partitionBy()))
        )
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("words") / block_words))
        .withColumn("first_point", F.sum("blocks").over(by_name) - col("blocks"))
        .withColumn("source_no", row_number().over(by_name))
        .drop("level", "weight")
    )


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to a ``source_no`` and ``block``. Points past the last source leave gaps in the slots."""
    num_blocks = sources.agg(F.sum("blocks")).first()[0] or 1
    bits = max(num_blocks - 1, 1).bit_length()
    shift = max(bits - _CELL_BITS, 0)
    bit_reversed = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(2**bits).select(
        col("id").alias("slot"), bit_reversed.alias("point")
    )

    intervals = sources.filter("blocks > 0").selectExpr(
        "source_no", "first_point", "first_point + blocks - 1 AS last"
    )
    cells = explode(
        sequence(shiftright("first_point", shift), shiftright("last", shift))
    )
    intervals_by_cell = measured(intervals.withColumn("cell", cells))
    candidates = points.withColumn("cell", shiftright("point", shift)).join(
        intervals_by_cell, "cell"
    )
    slots = candidates.filter("point BETWEEN first_point AND last").select(
        "slot", "source_no"
    )
    return number_rows(slots, ["source_no"], ["slot"], id_blocks("slot")[:2], "block")


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into spans, one row for each ``block`` they overlap in their source's word stream."""
    epochs = sequence(lit(0), expr("(words - 1) div source_size"))
    doc_epochs = docs.filter("size > 0 AND words > 0").withColumn(
        "epoch", explode(epochs)
    )
    doc_epochs = doc_epochs.withColumn("draw", xxhash64("key", "epoch", lit(seed)))
    with_offsets = aggregate_preceding_rows(
        doc_epochs,
        ["source_no", "epoch"],
        ["draw", "row_no"],
        [shiftright("draw", 44), shiftright("draw", 56)],
        {"before": total("size")},
    )
    spans = (
        with_offsets.withColumn("first", expr("epoch * source_size + before"))
        .withColumn("last", expr("least(first + size, words) - 1"))
        .filter("first <= last")
        .withColumn(
            "block",
            explode(expr(f"sequence(first div {block_words}, last div {block_words})")),
        )
    )
    block_start = col("block") * block_words
    begin = greatest("first", block_start)
    end = least(col("last") + 1, block_start + block_words)
    span_columns = {
        "offset": begin - block_start,
        "start": begin - col("first"),
        "length": end - begin,
    }
    return spans.withColumns(span_columns)
