import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import distributions as dist
from quarry.operators import relational as rel
from quarry.operators.windows import stack_bands, trailing_windows, with_position


def test_sum_and_distinct_by_drop_null_keys(spark):
    # NULL keys are dropped, an all-NULL group sums to 0.
    df = spark.createDataFrame([("a", 1, "x"), ("a", None, "x"), ("b", None, "y"), (None, 5, "z")], "k string, v int, s string")
    assert {r.k: r.v for r in rel.sum_by(df, ["k"], ["v"]).collect()} == {"a": 1, "b": 0}
    assert {r.k: r.n_distinct for r in rel.count_distinct_by(df, ["k"], ["s"]).collect()} == {"a": 1, "b": 1}
    assert {r.k: r.n_distinct for r in rel.count_distinct_by(df, ["k"], ["v"]).collect()} == {"a": 1, "b": 0}
    assert {r.k: r.v for r in rel.count_by(df, ["k"], ["v"]).collect()} == {"a": 1, "b": 0}


def test_null_safe_left_join_and_lookup(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, "n"), ("a", "x")], "k string, w string")
    assert {r.v: r.w for r in rel.left_join(left, right, ["k"], null_safe=True).collect()} == {1: "n", 2: "x"}
    assert {r.v: r.w for r in rel.left_join(left, right, ["k"]).collect()} == {1: None, 2: "x"}
    assert {r.v: r.w for r in rel.lookup(left, right, "k", "k", ["w"]).collect()} == {1: None, 2: "x"}


def test_wide_series_has_a_column_for_each_key(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 7), (2, "a", None), (2, "c", 9), (1, "a", 6), (3, None, 1)], "t int, k string, v int")
    got = rel.wide_series(df, "k", "t", "v", ["b", "a"])
    assert got.columns == ["t", "b", "a"]
    assert sorted(map(tuple, got.collect())) == [(1, 7, 6), (2, None, None), (3, None, None)]


def test_join_on_time_grain(spark):
    t = dt.datetime(2021, 3, 1, 0, 0, 1)
    fine = spark.createDataFrame([(1, t + dt.timedelta(milliseconds=300)), (1, t + dt.timedelta(seconds=5))], "m long, ts timestamp_ntz")
    coarse = spark.createDataFrame([(1, t, 9.0)], "m long, cts timestamp_ntz, v double")
    got = rel.join_on_time_grain(fine, coarse, "ts", "cts", "second", by=["m"], how="left").collect()
    assert sorted((r.ts, r.v) for r in got) == [(t + dt.timedelta(milliseconds=300), 9.0), (t + dt.timedelta(seconds=5), None)]


def test_windows(spark):
    df = spark.createDataFrame([("x", 1, 3.0), ("x", 2, 5.0), ("x", 3, 4.0), ("y", 1, 1.0)], "k string, t int, v double")
    got = {(r.k, r.t): (r.v_change, r.v_window, r.position) for r in with_position(trailing_windows(df, "t", ["v"], 2, ["k"]), ["t"], ["k"]).collect()}
    assert got[("x", 3)] == (-1.0, [5.0, 4.0], 2) and got[("y", 1)] == (0.0, [1.0], 0)
    bands = {r.k: (r.lower, r.upper) for r in stack_bands(df.filter("t = 1"), "t", "k", "v").collect()}
    assert bands == {"x": (0, 3), "y": (3, 4)}


def test_trailing_windows_of_a_large_group_are_cut_into_blocks(spark):
    rows = [(None if i % 3 else "x", i, float(i * i % 17)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(5)
    want = {}
    for k in ("x", None):
        series = [(t, v) for g, t, v in rows if g == k]
        for i, (t, v) in enumerate(series):
            want[t] = (v - series[i - 1][1] if i else 0.0, [v for _, v in series[max(i - 3, 0) : i + 1]])
    for block in (2, 7, 1000):  # also blocks shorter than a window
        got = trailing_windows(df, "t", ["v"], 4, ["k"], block)
        assert got.columns == ["k", "t", "v", "v_change", "v_window"] and got.count() == 60
        assert {r.t: (r.v_change, r.v_window) for r in got.collect()} == want


def test_long_series_are_stored_in_chunks(spark):
    df = spark.range(25).selectExpr("if(id < 20, 'a', 'b') AS k", "100 - id AS t", "id AS v").repartition(4)
    got = {(r.k, r.chunk): [(p.t, p.v) for p in r.series] for r in rel.series_by(df, "k", "t", "v", points=8).collect()}
    assert {place: len(points) for place, points in got.items()} == {("a", 0): 8, ("a", 1): 8, ("a", 2): 4, ("b", 0): 5}
    assert sum((got["a", i] for i in range(3)), []) == [(100 - i, i) for i in range(19, -1, -1)]


def test_generic_box_stats(spark):
    df = spark.createDataFrame([(1, v) for v in (1.0, 2.0, 4.0, 7.0, 8.0, 100.0, None, float("nan"))], "g int, x double")
    values = dist.long_values(df, ["x"], by=["g"])
    r = dist.box_stats(values, ["g", "column"]).first()
    assert (r.n, r.q1, r.q3, r.high_whisker, r.beyond) == (6, 2.5, 7.75, 8.0, 1)


def test_stream_results_before_first_batch_are_empty(spark, scratch_dir):
    from quarry.streaming import jobs

    assert jobs.read_emergency_visits(spark, f"{scratch_dir}/none").count() == 0
    assert jobs.read_national_daily(spark, f"{scratch_dir}/none").columns == ["jour", "hosp", "rea", "dc", "ratio"]
    assert jobs.read_vibration_minute_stats(spark, f"{scratch_dir}/none").count() == 0
    assert jobs.read_readings_by_mode(spark, f"{scratch_dir}/none").count() == 0
