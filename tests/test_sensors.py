import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.plans import sensors
from tests.oracle import assert_matches_sql

CASES = [
    (sensors.run_consolidate_sensors, sensors.CONSOLIDATE_SENSORS_SQL),
    (sensors.run_align_sensors, sensors.ALIGN_SENSORS_SQL),
    (sensors.run_clean_sensors, sensors.CLEAN_SENSORS_SQL),
    (sensors.run_sensor_features, sensors.SENSOR_FEATURES_SQL),
    (sensors.run_readings_by_mode, sensors.READINGS_BY_MODE_SQL),
    (sensors.run_mode_durations, sensors.MODE_DURATIONS_SQL),
    (sensors.run_join_readings_by_second, sensors.JOIN_READINGS_BY_SECOND_SQL),
    (sensors.run_ingest_sensor_files, sensors.INGEST_SENSOR_FILES_SQL),
    (sensors.run_merge_sensor_readings, sensors.MERGE_SENSOR_READINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensors_match_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), sql, root)


def _t(s):
    return dt.datetime(2021, 3, 1, 0, 0, s)


def test_merge_batches_any_order_is_idempotent(spark, scratch_dir):
    rows = [
        (1, "2021-03-01 00:00:01.5", 1.0, 1.0, dt.datetime(2021, 3, 1, 0, 0, 5)),
        (1, "2021-03-01 00:00:01.500", 2.0, 1.0, dt.datetime(2021, 3, 1, 1, 0, 0)),
        (1, "2021-03-01 00:00:01.5", 9.0, None, dt.datetime(2021, 3, 1, 1, 0, 0)),
        (1, "2021-03-01T00:00:02", 7.0, 7.0, dt.datetime(2021, 3, 1, 0, 0, 5)),
    ]
    raw = spark.createDataFrame(rows, "machine_id long, date_ab string, value_a double, value_b double, received_at timestamp_ntz")
    b1, b2 = raw.limit(0).unionByName(spark.createDataFrame(rows[:1], raw.schema)), spark.createDataFrame(rows[1:], raw.schema)
    sensors.merge_batch(f"{scratch_dir}/x", b2, 2)
    sensors.merge_batch(f"{scratch_dir}/x", b1, 1)
    sensors.merge_batch(f"{scratch_dir}/x", b2, 2)
    got = sensors.read_reading_table(spark, f"{scratch_dir}/x").collect()
    assert [(r.value_a, r.value_b) for r in got] == [(9.0, None)]


def test_clean_drops_nan_rows(spark):
    ts = _t(1)
    row = (1, ts, float("nan"), 1.0, ts, 1.0, ts, 1.0, ts, "1", "2")
    ok = (1, ts, 2.0, 1.0, ts, 1.0, ts, 1.0, ts, "1", "2")
    schema = ", ".join(f"{c} {t}" for c, t in zip(sensors.CONSOLIDATED_COLUMNS, ["long", "timestamp_ntz", "double", "double", "timestamp_ntz", "double", "timestamp_ntz", "double", "timestamp_ntz", "string", "string"]))
    assert sensors.clean(spark.createDataFrame([row, ok], schema)).count() == 1


def test_feature_categories_and_scaling(spark):
    # ('1','12') and ('11','2') stay apart; frequency order with alphabetical ties.
    ts = _t(1)
    vals = [1.0, 2.0, 3.0, 6.0]
    modes = [("1", "12"), ("11", "2"), ("2", "1"), ("2", "1")]
    rows = [(1, ts + dt.timedelta(seconds=i), v, 5.0, v, v, ts, p, m) for i, (v, (p, m)) in enumerate(zip(vals, modes))]
    df = spark.createDataFrame(rows, "machine_id long, date_ab timestamp_ntz, value_a double, value_b double, value_c double, value_d double, debut_prog_mode timestamp_ntz, programme string, mode string")
    out, _ = sensors.features(df.withColumn("date_d", F.lit(ts)).withColumn("date_c", F.lit(ts)))
    got = {r.prog_mode: r.prog_mode_vec for r in out.collect()}
    assert got == {"2_1": [1.0, 0.0], "11_2": [0.0, 1.0], "1_12": [0.0, 0.0]}
    scaled = sorted(round(r.scaled_a, 4) for r in out.collect())
    assert scaled == [-0.9258, -0.4629, 0.0, 1.3887]
    assert {r.scaled_b for r in out.collect()} == {0.0}


def test_sensor_job_restarts_to_same_rows(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    sources = {n: f"{root}/{n}.parquet" for n in sensors.SENSOR_TABLES}
    first = sensors.sensor_job(spark, sources, f"{scratch_dir}/job")
    again = sensors.sensor_job(spark, sources, f"{scratch_dir}/job")
    assert first.count() == again.count() and first.exceptAll(again).count() == 0
    with pytest.raises(FileNotFoundError):
        sensors.sensor_job(spark, {**sources, "vibration_c": f"{root}/missing.parquet"}, f"{scratch_dir}/job2")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensor_sessions_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(sensors.run_sensor_sessions(spark, root), sensors.SENSOR_SESSIONS_SQL, root)


def test_sessions_across_bucket_edges(spark):
    base = dt.datetime(2021, 3, 1, 23, 59, 30)
    rows = [(1, (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), 1.0, 1.0, base) for s in (0, 40, 70, 200, 230)]
    df = spark.createDataFrame(rows, "machine_id long, date_ab string, value_a double, value_b double, received_at timestamp_ntz")
    got = sorted((r.session, r.readings) for r in sensors.sensor_sessions(df, bucket_hours=1).collect())
    assert got == [(1, 3), (2, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mode_transitions_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(sensors.run_mode_transition_counts(spark, root), sensors.MODE_TRANSITION_COUNTS_SQL, root)


def test_alignment_keeps_unmatched_rows_and_fills_each_column_alone(spark, scratch_dir):
    def text(hours, rest):
        return f"2021-03-01 {hours:02d}:{rest}"

    ab = spark.createDataFrame([(1, text(3, "00:00.200"), 1.0, None, _t(0)), (1, text(3, "00:00.700"), 2.0, 2.0, _t(0)), (2, "not a time", 9.0, 9.0, _t(0))],
                               "machine_id long, date_ab string, value_a double, value_b double, received_at timestamp_ntz")
    d = spark.createDataFrame([(1, text(0, "00:05"), 5.0), (1, text(3, "00:00"), None), (1, text(7, "00:00"), float("nan"))], "machine_id long, date_d string, value_d double")
    c = spark.createDataFrame([(1, text(3, "00:00"), 7.0)], "machine_id long, date_c string, value_c double")
    modes = spark.createDataFrame([(1, text(1, "00:00"), "1", None), (1, text(2, "00:00"), None, "12")], "machine_id long, debut_prog_mode string, programme string, mode string")
    got = sensors.align_by_second(ab, c, d, modes, f"{scratch_dir}/seconds").orderBy("second", "date_ab").collect()
    assert [(r.second.hour, r.value_a, r.value_d, r.value_c, r.programme, r["mode"]) for r in got[:-1]] == [
        (0, None, 5.0, None, None, None),
        (1, None, 5.0, None, "1", None),
        (2, None, 5.0, None, "1", "12"),
        (3, 1.0, 5.0, 7.0, "1", "12"),
        (3, 2.0, 5.0, 7.0, "1", "12"),
    ]
    assert got[-1].value_d != got[-1].value_d and got[-1].value_c == 7.0


def test_modes_are_recognised_on_held_out_rows(spark, data_dir, scratch_dir):
    found = sensors.run_recognise_mode(spark, f"{data_dir}/sf0.01", scratch_dir)
    held_out = found.where("split = 'valid'")
    n = held_out.count()
    right = held_out.where("predicted = prog_mode").count()
    most = held_out.groupBy("prog_mode").count().agg(F.max("count")).first()[0]
    assert n >= 1000 and right >= most - 0.05 * n
    assert abs(n / found.count() - 0.2) < 0.02 and found.where("predicted IS NULL").count() == 0


def test_recognising_distinct_few_or_no_modes(spark, scratch_dir):
    rows = [(i, _t(i % 60), float(i % 3), 0.0, 0.0, 1.0, f"{i % 3}_1") for i in range(600)]
    schema = "machine_id long, date_ab timestamp_ntz, scaled_a double, scaled_b double, scaled_c double, scaled_d double, prog_mode string"
    features = spark.createDataFrame(rows, schema)
    found = sensors.write_recognised_modes(features, scratch_dir)
    assert found.where("predicted <> prog_mode").count() == 0
    again, _ = sensors.recognise_modes(features.repartition(7))
    assert sorted(again.select("machine_id", "split").collect()) == sorted(found.select("machine_id", "split").collect())
    single = sensors.write_recognised_modes(features.where("prog_mode = '1_1'"), scratch_dir)
    assert single.count() == 200 and single.where("predicted <> '1_1'").count() == 0
    one_row = sensors.write_recognised_modes(features.limit(1), scratch_dir)
    assert [r.predicted for r in one_row.collect()] == ["0_1"]
    assert sensors.write_recognised_modes(features.limit(0), scratch_dir).collect() == []


def test_training_rows_are_bounded_and_all_count(spark):
    """Twice the rows in the same ranges make no more rows to learn from, only heavier ones."""
    channels = [F.pmod(F.xxhash64(F.lit(i), "id"), F.lit(3)).cast("double").alias(c) for i, c in enumerate(sensors.SCALED_CHANNELS)]
    rows = spark.range(4000).select((F.col("id") % 2).cast("double").alias("target"), *channels)
    once, twice = (sensors.alike_rows(r).agg(F.count("*"), F.sum("weight")).first() for r in (rows, rows.union(rows)))
    assert tuple(once) == (2 * 3**4, 4000) and tuple(twice) == (2 * 3**4, 8000)
