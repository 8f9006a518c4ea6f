"""Cases at the edges of the data: one category, no rows, changing clocks, repeated deliveries, odd texts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import parse_time_text
from quarry.operators.ranking import positions
from quarry.plans import claims, scores, sensors
from quarry.sources.csv_io import read_csv, write_csv
from quarry.sources.tables import read_table

CLEAN = "machine_id long, date_ab timestamp_ntz, value_a double, value_b double, value_c double, value_d double, programme string, mode string"


@pytest.mark.parametrize("modes", [[], ["1"], ["1", "1"], ["1", "2", "3"]])
def test_features_with_few_categories(spark, modes):
    rows = [(i, dt.datetime(2021, 3, 1), float(i), 1.0, 2.0, 3.0, "1", mode) for i, mode in enumerate(modes)]
    found = sensors.features(spark.createDataFrame(rows, CLEAN))[0].collect()
    assert len(found) == len(modes)
    assert all(len(r.prog_mode_vec) == len(set(modes)) - 1 and r.scaled_b == 0 for r in found)


def test_deliveries_of_one_day_all_stay(spark, scratch_dir):
    day = dt.datetime(2021, 3, 1, 8)
    rows = [(1, f"2021-03-01 07:00:{i:02d}", float(i), 0.0, day + dt.timedelta(seconds=i)) for i in range(40)]
    schema = "machine_id long, date_ab string, value_a double, value_b double, received_at timestamp_ntz"
    for name, part in (("one", rows[:25]), ("two", rows[20:])):
        spark.createDataFrame(part, schema).write.parquet(f"{scratch_dir}/{name}/vibration_ab.parquet")
    for k, order in enumerate((["one", "two"], ["two", "one", "two"])):
        for name in order:
            found = sensors.run_merge_sensor_readings(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/table-{k}")
        assert sorted(r.value_a for r in found.collect()) == [float(i) for i in range(40)]


def test_positions_with_other_columns(spark):
    rows = spark.range(400_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 20).alias("extra"))
    found = positions(rows, ["g"], ["v"], num_partitions=16)
    ordered = found.groupBy("g").agg(F.countDistinct("position").alias("d"), F.max("position").alias("top"), F.count("*").alias("n"))
    assert all(r.d == r.n == r.top + 1 for r in ordered.collect())
    at = found.where("position % 1000 IN (0, 1)").orderBy("g", "position").collect()
    assert all(a.v <= b.v for a, b in zip(at, at[1:]) if a.g == b.g)


def test_times_do_not_depend_on_the_session_zone(spark):
    log = [(1, f"2021-03-28 0{h}:30:00", "1", str(h)) for h in (1, 2, 4)]
    modes = spark.createDataFrame(log, "machine_id long, debut_prog_mode string, programme string, mode string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # clocks skip from 2 to 3 that night
        assert {r.mode: r.seconds for r in sensors.mode_durations(modes).collect()} == {"1": 3600, "2": 7200}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = [" a ", "\\N", "\\\\N", "", None, "a\nb", '"', "N", "\t", "\\"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(docs, f"{scratch_dir}/csv")
    assert [r.text for r in read_csv(spark, f"{scratch_dir}/csv", docs.schema).orderBy("id").collect()] == texts


def test_csv_with_inferred_types(spark, scratch_dir):
    write_csv(spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string"), f"{scratch_dir}/csv")
    assert [t for _, t in read_csv(spark, f"{scratch_dir}/csv", inferSchema=True).dtypes] == ["int", "double", "string"]


def test_time_text_with_a_newline_is_bad(spark):
    rows = spark.createDataFrame([("2021-03-01 00:00:00\n",), ("2021-03-01 00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_time_text("t")).collect()] == [True, False]


def test_cross_entropy_of_a_hopeless_guess_is_finite(spark):
    rows = spark.createDataFrame([("a", [0.0, 900.0], 0), ("a", [5.0, 5.0], 1)], "split string, x array<double>, target int")
    found = scores.classification_metrics(rows, "split", "x", "target").first()
    assert found.rows == 2 and abs(found.cross_entropy - 450.3465) < 1e-3


def test_filters_reach_the_scan(spark, data_dir):
    plan = claims.run_stays_per_facility(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull" in plan or "PushedFilters: [Is" in plan or "PushedFilters: [Not" in plan or "PushedFilters: [Or" in plan
    assert read_table(spark, f"{data_dir}/sf0.001", "documents", ["doc_id"]).columns == ["doc_id"]
