import duckdb
from pyspark.sql import functions as F

from quarry.operators.sampling import assign_batches, split_train_valid
from quarry.plans import models, profiling
from quarry.sources import csv_io


def test_split_is_exact_and_partition_independent(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id")
    n = docs.count()
    a = split_train_valid(docs.repartition(1), "doc_id")
    b = split_train_valid(docs.repartition(7).orderBy(F.rand(3)), "doc_id")
    valid_a = {r.doc_id for r in a.filter("split = 'valid'").collect()}
    valid_b = {r.doc_id for r in b.filter("split = 'valid'").collect()}
    assert len(valid_a) == round(0.2 * n) and valid_a == valid_b and a.count() == n
    other = {r.doc_id for r in split_train_valid(docs, "doc_id", seed=7).filter("split = 'valid'").collect()}
    assert other != valid_a


def test_batches(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id")
    out = assign_batches(split_train_valid(docs, "doc_id"), "doc_id", size=32).collect()
    valid = sorted((r for r in out if r.split == "valid"), key=lambda r: r.doc_id)
    assert [(r.batch, r.position) for r in valid] == [(i // 32, i % 32) for i in range(len(valid))]
    train = [r for r in out if r.split == "train"]
    slots = sorted((r.batch, r.position) for r in train)
    assert slots == [(i // 32, i % 32) for i in range(len(train))]
    again = {r.doc_id: (r.batch, r.position) for r in assign_batches(split_train_valid(docs.repartition(5), "doc_id"), "doc_id").collect()}
    assert again == {r.doc_id: (r.batch, r.position) for r in out}


def test_text_quality_held_out_accuracy(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    preds = models.run_text_quality_classifier(spark, root, f"{scratch_dir}/tq")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert preds.count() == docs.count() and preds.select("doc_id").distinct().count() == docs.count()
    assert preds.filter((F.col("quality_prob") < 0) | (F.col("quality_prob") > 1)).count() == 0
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = models.labelled_split(docs, labels, "quality").filter("split = 'valid'").select("doc_id", "label")
    joined = held.join(preds, "doc_id").collect()
    accuracy = sum(1 for r in joined if r.quality_pred == int(r.label)) / len(joined)
    majority = max(sum(1 for r in joined if r.label == 1), sum(1 for r in joined if r.label == 0)) / len(joined)
    assert accuracy >= majority - 0.05


def test_csv_roundtrip_is_exact(spark, data_dir, scratch_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        back = csv_io.run_export_csv_roundtrip(spark, root, f"{scratch_dir}/{folder}")
        src = spark.read.parquet(f"{root}/article_pages.parquet")
        assert back.schema == src.schema
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_null_and_empty_survive(spark, scratch_dir):
    # A quote, a newline, a non-ASCII letter, an empty text and a NULL.
    df = spark.createDataFrame([(1, 'a "q"\nb, é'), (2, ""), (3, None)], "id long, t string")
    csv_io.write_csv(df, f"{scratch_dir}/x")
    back = csv_io.read_csv(spark, f"{scratch_dir}/x", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_profile_counts_match_duckdb(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.table, r.column): (r.rows, r.non_missing) for r in profiling.run_profile_tables(spark, root).collect()}
    con = duckdb.connect()
    for t in profiling.PROFILED_TABLES:
        cols = con.execute(f"DESCRIBE SELECT * FROM '{root}/{t}.parquet'").fetchall()
        for name, typ, *_ in cols:
            present = f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if typ in ("DOUBLE", "FLOAT") else "")
            rows, nm = con.execute(f"SELECT count(*), count(*) FILTER (WHERE {present}) FROM '{root}/{t}.parquet'").fetchone()
            assert got[(t, name)] == (rows, nm)
