import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, random_text, table


def write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_resumes_after_failure(
    spark, tmp_path, out_dir, monkeypatch
):
    rng = random.Random(21)
    # "zorch" is a synthetic placeholder for an abusive word.
    texts = [
        (" zorch " if n % 5 == 0 else " ").join(random_text(rng, 25) for _ in range(4))
        for n in range(150)
    ]
    rows = [
        (doc_id, text, "big" if doc_id % 7 else "small")
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (200, texts[1].upper(), "big"),
        (201, texts[2] + " more", "big"),
        *make_edge_case_rows(long_words=5000),
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(120)]
    )

    def failing_stage(spark, docs_df, sf_dir):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], ("mixing", failing_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, failing_stage) for name, _ in stages[:3]], *stages[3:]],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, out_dir)

    ids_by_stage = [Counter(row[0] for row in rows)]
    for name, _ in stages[:4]:
        stage_df = spark.read.parquet(f"{out_dir}/{name}")
        assert stage_df.columns == documents(spark, []).columns
        ids_by_stage.append(
            Counter(row.doc_id for row in stage_df.select("doc_id").collect())
        )
    assert ids_by_stage[0] - ids_by_stage[1] == Counter(range(0, 150, 5))
    assert ids_by_stage[1] - ids_by_stage[2] == Counter([1, 9000, 9050, None])
    assert ids_by_stage[2] - ids_by_stage[3] == Counter([201])
    assert set(ids_by_stage[4]) <= set(ids_by_stage[3]) - {9001, 9002} and {
        ids_by_stage[4][n] for n in range(150)
    } == {0, 1, 2}
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == ids_by_stage[4]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
