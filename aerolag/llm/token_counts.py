"""Count tokens, caching by content digest to avoid re-encoding a text within or across runs.

The cache is an append-only Parquet dataset of ``(tokenizer, digest, n_tokens)``. It is partitioned by
``tokenizer``, a digest of the vocabulary file and the library version. Concurrent runs may append
duplicate entries, which are deduplicated on read.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from aerolag.llm.corpus import read_table, sanitize_text
from aerolag.llm.tokenizing import Vocabulary, get_tokenizer_uri
from aerolag.llm.workers import map_column
from aerolag.operators.joins import lookup, measure_and_broadcast
from aerolag.sources.files import SharedPath, join
from aerolag.sources.scratch import materialize, materialize_and_count, new_scratch_path

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over ``limit``. Creates a new cache if none is given."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        get_tokenizer_uri(VOCABULARY),
        cache_dir or new_scratch_path(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def count_tokens(
    docs: DataFrame, vocabulary_file: str, cache_dir: str, content: Column | None = None
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of its content.

    ``content`` is the normalised text and must not be null. It defaults to ``text`` with nulls replaced by
    empty strings, since further normalisation could change the count. Empty texts have no tokens. Null and
    duplicate ids are allowed. Empty input produces an empty result and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(spark, vocabulary_file)
    partition_dir = join(cache_dir, f"tokenizer={vocabulary.version()}")

    texts = docs.select(
        "doc_id", (sanitize_text() if content is None else content).alias("text")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    digests = materialize(
        texts.select(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )
    uncached = (
        digests.select("digest")
        .distinct()
        .join(_read_cache(spark, partition_dir), "digest", "left_anti")
    )
    misses, miss_count = materialize_and_count(uncached)
    if miss_count:
        new_texts = (
            texts.drop("doc_id")
            .join(measure_and_broadcast(misses), "digest", "left_semi")
            .dropDuplicates(["digest"])
        )
        _append_to_cache(_compute_token_counts(new_texts, vocabulary), partition_dir)
    return lookup(digests, _read_cache(spark, partition_dir), ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return map_column(
        texts,
        "text",
        lambda batch: [np.diff(vocabulary.encode(batch)[1])],
        "n_tokens long",
    )


def _append_to_cache(counts: DataFrame, partition_dir: str) -> None:
    """Write to a per-run directory, since Spark writers sharing one would delete each other's temporary files."""
    counts.write.parquet(join(partition_dir, f"run={uuid.uuid4()}"))


def _read_cache(spark: SparkSession, partition_dir: str) -> DataFrame:
    if not SharedPath(spark, partition_dir).exists():
        return spark.range(0).select(
            lit(b"").alias("digest"), col("id").alias("n_tokens")
        )
    entries = spark.read.schema("digest binary, n_tokens long").parquet(partition_dir)
    return entries.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
