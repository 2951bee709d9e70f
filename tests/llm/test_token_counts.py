import json
import os
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerolag.llm.corpus import read_table
from aerolag.llm.token_counts import VOCABULARY, count_tokens, document_token_counts
from aerolag.llm.tokenizing import Encoder, Vocabulary, get_tokenizer_uri
from tests.llm.support import documents, make_edge_case_rows, collect_row_counts

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　᠎​́",
    *".,;:!?#$%&*'-|<»İΣßé字😀9\x00",
    *[
        "  ",
        "'s",
        "'ll",
        "word",
        "The",
        "é",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def read_tokenizer_definition(name=VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_counts(rows, name=VOCABULARY):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return Counter(
        (n, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for n, text in texts
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "without pre-splitting"]
)
def test_fragment_encoding_matches_full_text_encoding(name):
    if name.endswith(".json"):
        definition = read_tokenizer_definition(name)
    else:
        config = json.loads(read_tokenizer_definition())
        config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
        definition = json.dumps(config)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(6000)
    ]
    ids, offsets = Encoder(definition).encode(pa.array(texts))
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


def test_sentencepiece_ids_and_counts_match_reference_tokenizer(spark, tmp_path):
    name = "piece_bpe_32k.model"
    rng = random.Random(25)
    tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], name))
    )
    texts = [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, "<s>", "</s>"], k=rng.randrange(12)))
        for _ in range(300)
    ]
    ids, offsets = Vocabulary.read(spark, get_tokenizer_uri(name)).encode(
        pa.array(texts)
    )
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == tokenizer.encode(texts)

    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = Counter(
        (n, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for n, text in rows
    )
    assert (
        collect_row_counts(
            count_tokens(documents(spark, rows), get_tokenizer_uri(name), str(tmp_path))
        )
        == expected
    )


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.read(spark, "words.txt")


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def check_and_get_cache_size(rows, name=VOCABULARY):
        assert collect_row_counts(
            count_tokens(documents(spark, rows), get_tokenizer_uri(name), cache_dir)
        ) == expected_counts(rows, name)
        return spark.read.parquet(cache_dir).count()

    cache_dir = str(tmp_path / "cache")
    rows = [
        *[(doc_id, f"text {doc_id % 3}") for doc_id in range(30)],
        *make_edge_case_rows(),
    ]
    distinct_count = len({text or "" for _, text in rows})
    assert check_and_get_cache_size(rows) == distinct_count
    assert (
        check_and_get_cache_size([*rows[:33], (77, "a new text")]) == distinct_count + 1
    )
    assert check_and_get_cache_size(rows[:3], "word_bpe_49k.json") == distinct_count + 4


def test_cache_hit_returns_cached_count(spark, tmp_path):
    docs_df = documents(spark, [(1, "two words")])
    count_tokens(docs_df, get_tokenizer_uri(VOCABULARY), str(tmp_path))
    (cache_dir,) = tmp_path.iterdir()
    # Write a sentinel count to prove that the result comes from the cache.
    spark.read.parquet(str(cache_dir)).select(
        "digest", expr("999L AS n_tokens")
    ).write.parquet(f"{cache_dir}/run=x")
    assert count_tokens(
        docs_df, get_tokenizer_uri(VOCABULARY), str(tmp_path)
    ).collect() == [(1, 9, 999)]


def test_document_token_counts_match_reference_tokenizer(spark, small_dir):
    expected = expected_counts(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_row_counts(document_token_counts(spark, small_dir)) == Counter(
        (*row, row[2] > 512) for row in expected
    )


def test_empty_input_returns_no_rows_and_writes_no_cache(spark, tmp_path):
    assert count_tokens(
        documents(spark, []), get_tokenizer_uri(VOCABULARY), str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.iterdir())
