"""Plan checks: relational jobs stay in the JVM and never window over a whole table."""

import pytest

from quarry.plans import channels, claims, epidemic, sensors

JOBS = [
    claims.run_stays_per_facility,
    claims.run_emergency_visits,
    claims.run_stays_per_procedure,
    claims.run_approx_stays_per_facility,
    claims.run_parse_admission_dates,
    epidemic.run_regional_daily,
    epidemic.run_regional_stack_bands,
    epidemic.run_panel_consistency,
    sensors.run_readings_by_mode,
    sensors.run_mode_durations,
    sensors.run_join_readings_by_second,
    sensors.run_sensor_sessions,
    sensors.run_mode_transition_counts,
    claims.run_procedure_codes_by_facility_top,
    claims.run_facility_monthly_stays,
    channels.run_channel_histograms,
    channels.run_channel_density,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(df) -> int:
    """Number of window operators without a partition key in the physical plan."""
    count = 0
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            count += 1
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return count


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_global_window(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A window without a partition key moves the whole input to one task.
    assert _global_windows(job(spark, f"{data_dir}/sf0.001")) == 0


def test_scans_read_only_needed_columns(spark, data_dir):
    df = claims.run_stays_per_facility(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("ent_mod" not in line for line in scan)


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _global_windows(df) == 1
    assert _global_windows(spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))) == 0
