"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the
last return the columns of ``documents``. Results are written as Parquet between stages, so losing an
executor only triggers recomputation within one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolag.llm.corpus import read_table
from aerolag.llm.exact_dedup import drop_exact_duplicates
from aerolag.llm.jaccard import drop_near_duplicates
from aerolag.llm.mixing import assign_cyclic_weights, mix_sources, materialize_mix
from aerolag.llm.packing import build_packing_manifest
from aerolag.llm.toxicity import drop_toxic, fit_toxicity, read_training_labels
from aerolag.sources.files import SharedPath, join
from aerolag.sources.scratch import new_scratch_path, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
        ),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the document with the largest id. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Texts without words are dropped."""
    return materialize_mix(docs, mix_sources(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence; a document repeated by mixing is packed twice."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest (empty if none remain).

    Each stage's output is saved under its name in ``out_dir``. Rerunning with the same directory resumes
    after the last completed stage.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_dir = join(out_dir, name)
        if not SharedPath(spark, result_dir).exists():
            staging_dir = join(out_dir, f"draft-{name}-{uuid.uuid4().hex}")
            with temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
            SharedPath(spark, staging_dir).rename(result_dir)
        docs = spark.read.parquet(result_dir)
    return docs
