import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import order_statistics
from quarry.operators.ranking import positions
from quarry.plans import channels
from tests.oracle import assert_matches_sql

CASES = [
    (channels.run_channel_quartiles, channels.CHANNEL_QUARTILES_SQL),
    (channels.run_sensor_outliers, channels.SENSOR_OUTLIERS_SQL),
    (channels.run_outlier_counts, channels.OUTLIER_COUNTS_SQL),
    (channels.run_channel_histograms, channels.CHANNEL_HISTOGRAMS_SQL),
    (channels.run_channel_density, channels.CHANNEL_DENSITY_SQL),
    (channels.run_channel_box_stats, channels.CHANNEL_BOX_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_channels_match_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), sql, root)


def test_quartiles_and_outliers_by_hand(spark):
    # 1, 2, 4, 7, 8, 100 give Q1 2.5 and Q3 7.75; only 100 is an outlier.
    vals = spark.createDataFrame([(1, "A", None, float(v)) for v in (1, 2, 4, 7, 8, 100)], "machine_id long, channel string, reading_ts timestamp_ntz, value double")
    q = channels.quartiles(vals).first()
    assert (q.q1, q.q3) == (2.5, 7.75)
    assert [r.value for r in channels.outliers(vals).collect()] == [100.0]
    # An IQR of 0 flags every value with inclusive fences and none without.
    flat = spark.createDataFrame([(1, "A", None, 5.0)] * 4, vals.schema)
    assert channels.outliers(flat).count() == 4
    assert channels.outliers(flat, inclusive=False).count() == 0


def test_positions_do_not_depend_on_partitioning(spark):
    # One hot group holding most rows, spread over many range partitions.
    df = spark.range(0, 5000).select((F.when(F.col("id") % 10 == 0, F.col("id") % 3).otherwise(F.lit(7))).alias("g"), ((F.col("id") * 7919) % 5000).alias("v"))
    for n in (1, 7, 16):
        got = positions(df, ["g"], ["v"], num_partitions=n)
        bad = got.groupBy("g").agg(F.min("position").alias("lo"), F.max("position").alias("hi"), F.count(F.lit(1)).alias("n"), F.countDistinct("position").alias("d"))
        for r in bad.collect():
            assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n
        ordered = got.filter(F.col("g") == 7).orderBy("position").select("v").collect()
        assert [r.v for r in ordered] == sorted(r.v for r in ordered)


def test_order_statistics_null_group_and_single_value(spark):
    df = spark.createDataFrame([(None, 3.0), (None, 1.0), ("x", 4.0)], "g string, v double")
    got = {r.g: (r.n, r.q1, r.q3) for r in order_statistics(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    assert got == {None: (2, 1.5, 2.5), "x": (1, 4.0, 4.0)}


def test_histogram_counts_sum_and_constant_group(spark):
    # Values 0, 5, 10 in 2 bins give counts 1, 2; a constant group gets one bin.
    df = spark.createDataFrame([("a", 0.0), ("a", 5.0), ("a", 10.0), ("b", 3.0), ("b", 3.0)], "g string, value double")
    got = {(r.g, r.bin): r["count"] for r in channels.histograms(df, ["g"], bins=2).collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("b", 1): 2}


def test_approx_quantiles_within_rank_window(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = channels._values(spark, root)
    approx = channels.run_approx_channel_quantiles(spark, root).collect()
    exact = {(r.machine_id, r.channel): sorted(x.value for x in values.filter((F.col("machine_id") == r.machine_id) & (F.col("channel") == r.channel)).collect()) for r in approx[:6]}
    for r in approx[:6]:
        vals = exact[(r.machine_id, r.channel)]
        n = len(vals)
        assert r.n == n and r.q1 <= r.median <= r.q3
        slack = math.ceil(0.01 * n)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert any(abs(k - target) <= slack for k in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_quartiles_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(channels.run_channel_daily_quartiles(spark, root), channels.CHANNEL_DAILY_QUARTILES_SQL, root)


def test_selected_quantiles_equal_sorted_ones(spark):
    sizes = [1, 2, 3, 199, 200, 201, 9_999, 10_000, 60_000]
    pick = np.random.default_rng(4)
    groups = {n: np.round(pick.normal(size=n) * 10 ** pick.integers(0, 4), 2) for n in sizes} | {100_000: np.full(100_000, 2.5)}
    frames = [pd.DataFrame({"g": n, "v": values}) for n, values in groups.items()]
    values = spark.createDataFrame(pd.concat(frames)).repartition(6)
    probs = {"least": 0.0, "low": 0.001, "q1": 0.25, "median": 0.5, "high": 0.9999, "most": 1.0}
    found = {row.g: row for row in order_statistics(values, ["g"], "v", probs).collect()}
    assert set(found) == set(groups)
    for n, row in found.items():
        assert row.n == n and np.allclose(row[2:], np.quantile(groups[n], list(probs.values())), atol=1e-9)
