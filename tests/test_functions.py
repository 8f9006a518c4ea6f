import datetime as dt

from pyspark.sql import functions as F
from quarry.operators import relational as rel
from quarry.sources import csv_io


def test_relational_helpers(spark):
    # Prefix and deny-list filters keep NULLs.
    df = spark.createDataFrame(
        [("90A", "x", 1, None, "no conclusion"), (None, "y", 2, 5, "text"), ("01B", None, 3, None, None)],
        "code string, fac string, n int, m int, s string",
    )
    assert rel.exclude_prefix(df, "code", "90").count() == 2
    assert rel.exclude_values(df, "fac", ["x"]).count() == 2
    assert rel.where_equal(df, n=2).count() == 1
    assert rel.facet_filter(df, {"fac": ["x", "y"]}).count() == 2 and rel.facet_filter(df, {"fac": []}).count() == 0
    assert rel.facet_filter(df, {"fac": None}).count() == 3
    assert rel.fill_missing(df, 0, ["m"]).filter("m = 0").count() == 2
    assert rel.fill_from(df.withColumn("t", F.lit("orig")), "s", "t").filter("s = 'orig'").count() == 1
    assert rel.drop_sentinel(df, "s", "no conclusion").count() == 1
    assert [r.n for r in rel.slice_rows(df, ["n"], 1, 3).collect()] == [2, 3]
    assert [r.n for r in rel.head(df, 1, ["n"]).collect()] == [1] and [r.n for r in rel.tail(df, 1, ["n"]).collect()] == [3]
    assert [r.code for r in rel.first_keys(df, "code", 2).collect()] == ["01B", "90A"]
    assert rel.distinct_values(df, "fac").count() == 3
    assert rel.count_by(df, ["fac"], ["m"]).filter("fac = 'y'").first().m == 1
    series = rel.series_by(spark.createDataFrame([("r", 2, 5), ("r", 1, 4)], "k string, t int, v int"), "k", "t", "v").first()
    assert [(p.t, p.v) for p in series.series] == [(1, 4), (2, 5)]
    assert rel.append(df.select("n"), df.select("n", "m")).count() == 6


def test_csv_dialects(spark, scratch_dir):
    # A semicolon-separated ISO-8859-1 file with accented names (made up for the test).
    path = f"{scratch_dir}/regions.csv"
    with open(path, "wb") as f:
        f.write("num;nom\n1;Île-de-France\n2;Bretagne\n".encode("latin-1"))
    df = csv_io.read_csv(spark, path, "num int, nom string", sep=";", encoding="ISO-8859-1", nullValue="")
    assert sorted((r.num, r.nom) for r in df.collect()) == [(1, "Île-de-France"), (2, "Bretagne")]
    text_only = csv_io.read_csv(spark, path, sep=";", encoding="ISO-8859-1")
    assert [f.dataType.simpleString() for f in text_only.schema.fields] == ["string", "string"]
