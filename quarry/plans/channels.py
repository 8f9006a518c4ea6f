"""Distribution statistics of the four vibration channels per machine.

Channel values are one long table (machine_id, channel, reading_ts, value): A and B from the
latest version of each A/B reading, C and D from their distinct good-time rows; NULL and NaN are
left out. Quartiles are exact order statistics computed without gathering a machine's values in
one task (``quarry.operators.quantiles``); histograms and densities aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import distributions as dist
from quarry.operators.distributions import densities, histograms
from quarry.operators.quantiles import approx_quantiles, order_statistics
from quarry.plans.sensors import _ts, latest_readings, with_time
from quarry.session import materialize
from quarry.sources import read_table

GROUP = ["machine_id", "channel"]


def channel_values(ab: DataFrame, c: DataFrame, d: DataFrame) -> DataFrame:
    """Long table of usable channel values with their reading time."""
    readings = latest_readings(ab)
    ab_long = readings.select(
        "machine_id",
        F.explode(
            F.array(
                F.struct(F.lit("A").alias("channel"), F.col("value_a").alias("value")),
                F.struct(F.lit("B").alias("channel"), F.col("value_b").alias("value")),
            )
        ).alias("v"),
        F.col("date_ab").alias("reading_ts"),
    ).select("machine_id", "v.channel", "reading_ts", "v.value")
    c_long = with_time(c, "date_c").select("machine_id", F.col("date_c").alias("reading_ts"), F.col("value_c").alias("value")).distinct()
    d_long = with_time(d, "date_d").select("machine_id", F.col("date_d").alias("reading_ts"), F.col("value_d").alias("value")).distinct()
    singles = c_long.withColumn("channel", F.lit("C")).unionByName(d_long.withColumn("channel", F.lit("D")))
    values = ab_long.unionByName(singles.select("machine_id", "channel", "reading_ts", "value"))
    return values.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def quartiles(values: DataFrame) -> DataFrame:
    """n, q1, q3 (linear interpolation) and iqr per machine and channel."""
    return dist.quartiles(values, GROUP)


def outliers(values: DataFrame, k: float = 1.5, inclusive: bool = True) -> DataFrame:
    """Values on or beyond a fence (strictly beyond with ``inclusive=False``); 'low' wins ties."""
    return dist.iqr_outliers(values, GROUP, k, inclusive).select(*GROUP, "reading_ts", "value", "side")


def outlier_counts(values: DataFrame, k: float = 1.5) -> DataFrame:
    return dist.outlier_counts(values, GROUP, k)


def box_stats(values: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles, median, whiskers (extreme values inside the fences) and count beyond them."""
    return dist.box_stats(values, GROUP, k)


def daily_quartiles(values: DataFrame) -> DataFrame:
    """n, q1, median and q3 per machine, channel and day of reading, to follow slow drifts."""
    daily = values.withColumn("day", F.to_date("reading_ts"))
    return order_statistics(daily, [*GROUP, "day"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).select(
        *GROUP, "day", "n", "q1", "median", "q3"
    )


# --------------------------------------------------------------------------------------------
# Jobs on table folders
# --------------------------------------------------------------------------------------------


def _values(spark: SparkSession, root: str) -> DataFrame:
    """Channel values of the tables below ``root``."""
    return channel_values(
        read_table(spark, root, "vibration_ab", ["machine_id", "date_ab", "value_a", "value_b", "received_at"]),
        read_table(spark, root, "vibration_c", ["machine_id", "date_c", "value_c"]),
        read_table(spark, root, "vibration_d", ["machine_id", "date_d", "value_d"]),
    )


def run_channel_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return quartiles(materialize(_values(spark, root)))


def run_sensor_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers(materialize(_values(spark, root)))


def run_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    return outlier_counts(materialize(_values(spark, root)))


def run_channel_histograms(spark: SparkSession, root: str) -> DataFrame:
    return histograms(materialize(_values(spark, root)), GROUP)


def run_channel_density(spark: SparkSession, root: str) -> DataFrame:
    return densities(materialize(_values(spark, root)), GROUP)


def run_channel_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(materialize(_values(spark, root)))


def run_channel_daily_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return daily_quartiles(materialize(_values(spark, root)))


def run_approx_channel_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(_values(spark, root), GROUP, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})


# --------------------------------------------------------------------------------------------
# SQL statements of the same results
# --------------------------------------------------------------------------------------------

CHANNEL_VALUES_SQL = f"""
WITH r AS (
  SELECT machine_id, date_ab, value_a, value_b FROM (
    SELECT machine_id, {_ts('date_ab')} AS date_ab, value_a, value_b,
           row_number() OVER (PARTITION BY machine_id, {_ts('date_ab')}
                              ORDER BY received_at DESC, value_a DESC NULLS LAST, value_b DESC NULLS LAST) AS rn
    FROM vibration_ab WHERE {_ts('date_ab')} IS NOT NULL) WHERE rn = 1),
v AS (
  SELECT machine_id, 'A' AS channel, date_ab AS reading_ts, value_a AS value FROM r
  UNION ALL SELECT machine_id, 'B', date_ab, value_b FROM r
  UNION ALL SELECT * FROM (SELECT DISTINCT machine_id, 'C', {_ts('date_c')}, value_c FROM vibration_c WHERE {_ts('date_c')} IS NOT NULL)
  UNION ALL SELECT * FROM (SELECT DISTINCT machine_id, 'D', {_ts('date_d')}, value_d FROM vibration_d WHERE {_ts('date_d')} IS NOT NULL))
SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)
"""

CHANNEL_QUARTILES_SQL = f"""
WITH v AS ({CHANNEL_VALUES_SQL})
SELECT machine_id, channel, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM v GROUP BY machine_id, channel
"""

_FENCES_SQL = f"""
v AS ({CHANNEL_VALUES_SQL}),
q AS (SELECT machine_id, channel, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1, 2),
f AS (SELECT v.*, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM v JOIN q USING (machine_id, channel))
"""

SENSOR_OUTLIERS_SQL = f"""
WITH {_FENCES_SQL}
SELECT machine_id, channel, reading_ts, value, CASE WHEN value <= lf THEN 'low' ELSE 'high' END AS side
FROM f WHERE value <= lf OR value >= hf
"""

OUTLIER_COUNTS_SQL = f"""
WITH {_FENCES_SQL}
SELECT machine_id, channel, count(*) AS n, count(*) FILTER (WHERE value <= lf OR value >= hf) AS outliers,
       count(*) FILTER (WHERE value <= lf OR value >= hf) / count(*) AS share
FROM f GROUP BY machine_id, channel
"""

CHANNEL_HISTOGRAMS_SQL = f"""
WITH v AS ({CHANNEL_VALUES_SQL}),
s AS (SELECT machine_id, channel, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 20 AS w FROM v GROUP BY 1, 2),
b AS (SELECT v.machine_id, v.channel,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((value - lo) / w) AS BIGINT) + 1, 20) END AS bin
      FROM v JOIN s USING (machine_id, channel)),
c AS (SELECT machine_id, channel, bin, count(*) AS cnt FROM b GROUP BY 1, 2, 3),
g AS (SELECT machine_id, channel, lo, hi, w, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 21) END) AS bin FROM s)
SELECT g.machine_id, g.channel, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * w END AS upper, CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON c.machine_id = g.machine_id AND c.channel = g.channel AND c.bin = g.bin
"""

CHANNEL_DENSITY_SQL = f"""
WITH v AS ({CHANNEL_VALUES_SQL}),
s AS (SELECT machine_id, channel, min(value) AS lo, max(value) AS hi, count(*) AS n, stddev_samp(value) AS sd FROM v GROUP BY 1, 2),
k AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT machine_id, channel, n, h, CAST(unnest(range(0, 50)) AS INTEGER) AS point, lo, hi FROM k),
x AS (SELECT *, lo + point * (hi - lo) / 49 AS x FROM g)
SELECT x.machine_id, x.channel, x.point, x.x,
       sum(exp(-0.5 * ((x.x - v.value) / x.h) * ((x.x - v.value) / x.h)) / sqrt(2 * pi())) / (x.n * x.h) AS density,
       x.h AS bandwidth
FROM x JOIN v ON v.machine_id = x.machine_id AND v.channel = x.channel
GROUP BY x.machine_id, x.channel, x.point, x.x, x.n, x.h
"""

CHANNEL_BOX_STATS_SQL = f"""
WITH v AS ({CHANNEL_VALUES_SQL}),
q AS (SELECT machine_id, channel, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.machine_id, f.channel, f.n, f.q1, f.median, f.q3,
       min(value) FILTER (WHERE value >= lf) AS low_whisker, max(value) FILTER (WHERE value <= hf) AS high_whisker,
       count(*) FILTER (WHERE value < lf OR value > hf) AS beyond
FROM f JOIN v USING (machine_id, channel)
GROUP BY f.machine_id, f.channel, f.n, f.q1, f.median, f.q3
"""

CHANNEL_DAILY_QUARTILES_SQL = f"""
WITH v AS ({CHANNEL_VALUES_SQL})
SELECT machine_id, channel, CAST(reading_ts AS DATE) AS day, count(*) AS n, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM v GROUP BY machine_id, channel, CAST(reading_ts AS DATE)
"""
