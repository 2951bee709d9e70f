import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolag.llm.bins import best_fit_decreasing, lower_bound
from aerolag.llm.packing import (
    VOCABULARY,
    assemble_sequences,
    tokenize_into_pieces,
    pack,
    build_packing_manifest,
)
from aerolag.llm.tokenizing import get_tokenizer_uri
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    random_text,
    table,
    collect_row_counts,
)


def min_bin_count(lengths, capacity, fills=()):
    if not lengths:
        return len(fills)
    first, *rest = lengths
    candidates = [
        (*fills[:i], fill + first, *fills[i + 1 :])
        for i, fill in enumerate((*fills, 0))
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def gapless_fills(rows, capacity):
    fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert max(fills.values()) <= capacity
    return fills


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.choice([1, 9, 20])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 7))]
        bins, _ = best_fit_decreasing(np.array(lengths), capacity)
        bound = lower_bound(np.array(lengths), capacity)
        assert (
            sum(lengths) / capacity
            <= bound
            <= min_bin_count(lengths, capacity)
            <= len(set(bins))
        )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_best_fit_places_item_in_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_pieces_match_reference_tokenizer_and_are_packed_contiguously(spark):
    rng = random.Random(4)
    rows = [
        *[(n, random_text(rng, rng.randrange(900))) for n in range(40)],
        *make_edge_case_rows(long_words=9000),
    ]
    rows += [(500, "a " * 4095), (501, "a " * 4096)]
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected[
                doc_id,
                piece,
                start,
                len(ids[start:][:4096]),
                zlib.crc32(ids[start:][:4096]),
            ] += 1
    placements = build_packing_manifest(documents(spark, rows)).collect()
    assert Counter(row[:5] for row in placements) == expected
    assert (
        len(gapless_fills(placements, 4096))
        <= lower_bound(np.array([row.length for row in placements]), 4096) + 1
    )


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    rng = random.Random(5)
    rows = [(doc_id, rng.randint(20, 70)) for doc_id in range(1500)]
    pieces_df = (
        table(spark, "doc_id long, tokens long", rows)
        .drop("length")
        .withColumnRenamed("tokens", "length")
    )
    packing = pack(pieces_df, capacity=100, partition_pieces=60, max_exchanges=2)
    placements = packing.placements.collect()
    certificates = packing.certificates.collect()
    assert sorted((row.doc_id, row.length) for row in placements) == rows
    assert all(row.lower_bound <= row.sequences for row in certificates)
    assert len(gapless_fills(placements, 100)) < sum(
        row.sequences for row in certificates if row.exchange == 0
    )


def test_assembled_sequences_split_back_into_original_pieces(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, make_edge_case_rows(long_words=40)),
        get_tokenizer_uri(VOCABULARY),
        capacity=16,
    )
    recovered_pieces = Counter()
    for _, ids, offsets in assemble_sequences(
        pack(pieces_df, capacity=16).placements
    ).collect():
        recovered_pieces.update(
            (bytes(ids[4 * start : 4 * end]),)
            for start, end in zip(offsets, [*offsets[1:], 16])
        )
    assert recovered_pieces == collect_row_counts(pieces_df.select("ids"))


def test_pack_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(Exception, match="lengths must be from 1 to 4"):
        pack(spark.range(3, 6).toDF("length"), capacity=4)


def test_empty_input_returns_empty_manifest(spark):
    assert build_packing_manifest(documents(spark, [])).isEmpty()
