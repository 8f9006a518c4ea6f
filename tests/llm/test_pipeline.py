import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_texts_survive_encoding(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(5), root).columns == docs.columns
    found = corpus_pipeline.run(spark, root)
    assert 0 < found.count() < docs.count() and found.where("NOT exact").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_odd_rows_and_own_columns(spark, data_dir, name, stage):
    root = f"{data_dir}/sf0.001"
    rows = [(-1, None), (-2, ""), (-3, "a"), (None, "Without an id, but clean."), (-5, "One more line.\n \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.select("*", *[F.lit("own").alias(c) for c in ("Score", "N_Lines", "others", "meta.url", "record", "row")])
    found = stage(spark, docs, root)
    assert found.columns == docs.columns
    kept = found.collect()
    assert sorted((r[0] or 0, r[1] or "") for r in kept) == sorted((i or 0, text or "") for i, text in rows)
    assert all(value == "own" for r in kept for value in r[2:])
    assert stage(spark, docs.limit(0), root).collect() == []
