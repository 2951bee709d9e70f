"""Bin-pack tokenized documents into fixed-length sequences and report lower bounds on the sequence count.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). The pieces are hashed into partitions of bounded size and packed with best-fit decreasing. A partition
that meets its lower bound is final. The others keep their full sequences and redistribute the rest, which
are repacked and checked against the bound again. Repacking shuffles only lengths, not token ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aerolag.llm.bins import best_fit_decreasing, lower_bound
from aerolag.llm.corpus import read_table, sanitize_text
from aerolag.llm.tokenizing import Vocabulary, get_tokenizer_uri
from aerolag.llm.words import lengths_to_bounds, split_bytes, concat_ranges
from aerolag.llm.workers import map_column, prepare_workers
from aerolag.sources.scratch import materialize

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1

_PLACEMENT_SCHEMA = """piece_no long, length long, sequence_id long, offset long, fill long,
    partition long, sequences long, lower_bound long, saved long"""


@dataclass(frozen=True)
class PackingResult:
    """Piece placements and per-partition optimality certificates."""

    # The input columns plus ``sequence_id`` and ``offset``.
    placements: DataFrame
    # The ``sequences`` count and its ``lower_bound`` per ``exchange`` (0 is the initial packing) and ``partition``.
    certificates: DataFrame


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in a training sequence."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(docs, get_tokenizer_uri(VOCABULARY))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).placements


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian uint32). A null or empty text produces one piece containing only ``eos_token_id``.
    Rows with a null or duplicate ``doc_id`` are included.
    """
    vocabulary = Vocabulary.read(docs.sparkSession, vocabulary_file)

    def tokenize_and_split(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = vocabulary.encode(texts)
        ids = np.insert(ids, bounds[1:], eos_token_id)
        bounds = bounds + np.arange(len(bounds))
        piece_counts = -(-np.diff(bounds) // capacity)
        starts = np.repeat(bounds[:-1], piece_counts) + capacity * concat_ranges(
            0, piece_counts
        )
        pieces = split_bytes(ids, 4 * np.append(starts, len(ids))).cast(pa.binary())
        return [
            pa.ListArray.from_arrays(
                pa.array(lengths_to_bounds(piece_counts), pa.int32()), pieces
            )
        ]

    encoded = map_column(
        docs.select("doc_id", sanitize_text()),
        "text",
        tokenize_and_split,
        "pieces array<binary>",
    )
    return encoded.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr("octet_length(ids) div 4").alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign each row to a sequence. A ``length`` outside 1 to ``capacity`` raises an error.

    Exchanges stop early when at most one partition can still improve, or when the sequence count does not drop.
    Every row is assigned regardless of when they stop. Empty input produces no placements.
    """
    prepare_workers(pieces.sparkSession)
    is_valid = col("length").between(1, capacity)
    length = when(is_valid, col("length")).otherwise(
        raise_error(f"lengths must be from 1 to {capacity}")
    )
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("piece_no"),
            length.cast("long").alias("length"),
            struct("*").alias("piece"),
        )
    )
    singletons = indexed_pieces.selectExpr(
        "piece_no", "length", "piece_no AS sequence_id", "0L AS offset"
    )
    pending = singletons.filter(col("length") < capacity)
    pending_count = pending.count()
    finalized = [singletons.filter(col("length") == capacity)]
    certificates = []
    for exchange in range(max_exchanges + 1):
        packed = materialize(
            _repack(
                pending, capacity, -(-pending_count // partition_pieces) or 1, exchange
            )
        )
        certificates.append(
            packed.select(
                lit(exchange).alias("exchange"), "partition", "sequences", "lower_bound"
            )
        )
        is_open = (col("sequences") > col("lower_bound")) & (col("fill") < capacity)
        stats = packed.groupBy("partition").agg(
            count_if(is_open).alias("open"), F.max("saved").alias("saved")
        )
        pending_count, num_open, num_saved = stats.selectExpr(
            "sum(open)", "count_if(open > 0)", "sum(saved)"
        ).first()
        if num_open < 2 or not num_saved or exchange == max_exchanges:
            finalized.append(packed.select(singletons.columns))
            break
        finalized.append(packed.filter(~is_open).select(singletons.columns))
        pending = packed.filter(is_open).select(singletons.columns)

    assignments = reduce(DataFrame.unionByName, finalized).drop("length")
    placements = indexed_pieces.join(assignments, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )
    return PackingResult(
        placements, reduce(DataFrame.unionByName, certificates).distinct()
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its concatenated ``ids`` and piece start ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = placements.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _repack(
    placements: DataFrame, capacity: int, num_partitions: int, exchange: int
) -> DataFrame:
    """Hash-partition by sequence and repack each partition, keeping the result only if it uses fewer sequences."""

    def repack_partition(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("piece_no")
        piece_ids, lengths, sequence_ids, offsets = (
            table[name].to_numpy() for name in placement_columns
        )
        first_items, new_offsets = best_fit_decreasing(lengths, capacity)
        num_saved = np.count_nonzero(offsets == 0) - np.count_nonzero(new_offsets == 0)
        if num_saved > 0:
            sequence_ids = piece_ids[first_items]
            offsets = new_offsets
        sequences, sequence_indices = np.unique(sequence_ids, return_inverse=True)
        sequence_lengths = np.bincount(sequence_indices, lengths).astype(np.int64)
        summary = {
            "partition": key[0].as_py(),
            "sequences": len(sequences),
            "lower_bound": lower_bound(lengths, capacity),
            "saved": max(num_saved, 0),
        }
        assignments = dict(
            zip(
                placement_columns,
                (piece_ids, lengths, sequence_ids, offsets),
                strict=True,
            )
        )
        summary_columns = {
            name: np.full(len(table), value, np.int64)
            for name, value in summary.items()
        }
        return pa.table(
            assignments | {"fill": sequence_lengths[sequence_indices]} | summary_columns
        )

    placement_columns = placements.columns
    keyed = placements.withColumn(
        "partition", pmod(xxhash64("sequence_id", lit(exchange)), lit(num_partitions))
    )
    return keyed.groupBy("partition").applyInArrow(repack_partition, _PLACEMENT_SCHEMA)
