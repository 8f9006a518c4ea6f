"""Incremental versions of the claims, epidemic and sensor jobs on Structured Streaming.

Every job reads a folder of parquet files as a stream, keeps its progress in a checkpoint folder
and writes a results table of per-batch parts (``quarry.streaming.parts``). Stopping a job and
starting it again with the same checkpoint neither loses nor double-counts rows. ``read_*``
functions fold a results table into the final answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import ratio, truncate_time
from quarry.operators.asof import AsOfSource, asof_join
from quarry.plans.claims import DEFAULT_DENY_LIST, emergency_visit_rows
from quarry.plans.epidemic import ALL_AGES, MEASURES
from quarry.plans.sensors import with_time
from quarry.streaming.parts import latest_per_key, read_parts, write_part


def _stream(spark: SparkSession, source: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


# Sensor jobs remember every reading, which is more than the memory of a machine may hold.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Stores of a small state, such as a row for each facility or day. Every batch opens and saves each store, however
# little it holds, so a session that shuffles large tables into hundreds of partitions would mostly wait for them.
STATE_STORES = 12


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Streams started within keep these settings; the session's own come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _few_stores(spark: SparkSession, most: int) -> dict[str, str]:
    """Spark keeps a state store for each shuffle partition, as many as when the checkpoint was new."""
    partitions = "spark.sql.shuffle.partitions"
    return {partitions: str(min(most, int(spark.conf.get(partitions))))}


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --------------------------------------------------------------------------------------------
# Emergency visits: streaming aggregation in the state store, current totals upserted per batch
# --------------------------------------------------------------------------------------------


def start_emergency_visits(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    results: str,
    deny_list: Sequence[str] = DEFAULT_DENY_LIST,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_stores: int = STATE_STORES,
) -> StreamingQuery:
    """The totals of all facilities lie in at most ``state_stores`` stores; raise it for many millions of facilities."""
    rows = emergency_visit_rows(_stream(spark, source, schema, files_per_batch), deny_list)
    totals = rows.groupBy("eta_num").agg(
        F.coalesce(F.sum("act_nbr"), F.lit(0)).cast("bigint").alias("nb_urg_ext"),
        F.count(F.lit(1)).alias("visits_rows"),
    )
    with _settings(spark, _few_stores(spark, state_stores)):
        return _start(totals, checkpoint, lambda df, batch_id: write_part(df, results, batch_id), "update", available_now)


def _parts_or_empty(spark: SparkSession, results: str, schema: str) -> DataFrame:
    """Result parts, or an empty table of ``schema`` (plus batch) before the first batch wrote one."""
    parts = read_parts(spark, results)
    return parts if parts is not None else spark.createDataFrame([], f"{schema}, batch int")


def read_emergency_visits(spark: SparkSession, results: str) -> DataFrame:
    parts = _parts_or_empty(spark, results, "eta_num string, nb_urg_ext bigint, visits_rows bigint")
    return latest_per_key(parts, ["eta_num"]).select("eta_num", "nb_urg_ext", "visits_rows")


# --------------------------------------------------------------------------------------------
# National daily totals: repeated deliveries dropped by the state store, day deltas per batch
# --------------------------------------------------------------------------------------------


def start_national_daily(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    results: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_stores: int = STATE_STORES,
) -> StreamingQuery:
    """The panel rows seen so far lie in at most ``state_stores`` stores; raise it for many millions of rows."""
    cols = ["reg", "cl_age90", "jour", *MEASURES]
    rows = _stream(spark, source, schema, files_per_batch).filter(F.col("cl_age90") == ALL_AGES).select(*cols).dropDuplicates(cols)

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy("jour").agg(*[F.sum(m).alias(m) for m in MEASURES])
        write_part(deltas.coalesce(1), results, batch_id)  # a row for each day at most

    with _settings(spark, _few_stores(spark, state_stores)):
        return _start(rows, checkpoint, handle, "append", available_now)


def read_national_daily(spark: SparkSession, results: str) -> DataFrame:
    parts = _parts_or_empty(spark, results, "jour date, hosp bigint, rea bigint, dc bigint")
    daily = parts.groupBy("jour").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])
    return daily.withColumn("ratio", ratio("hosp", "rea"))


# --------------------------------------------------------------------------------------------
# Per-minute A/B statistics: the state store keeps each minute's readings, touched minutes are revised
# --------------------------------------------------------------------------------------------


def _finite(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _one_version(readings: str, neighbour: int) -> F.Column:
    """One row of each time from a sorted array: the first version (neighbour -1) or the last (neighbour 1)."""
    return F.filter(readings, lambda r, i: ~r["date_ab"].eqNullSafe(F.get(F.col(readings), i + F.lit(neighbour))["date_ab"]))


def start_vibration_minute_stats(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    results: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """The state store holds all versions of a machine's readings by minute. Each batch writes the
    statistics of just the minutes it touched, from the earliest version of every reading (by received_at,
    then smallest value_a, value_b, NULL lowest). Choosing the minimum is order-free, so a late or
    repeated row never changes the outcome wrongly, and a batch costs no more as the history grows."""
    typed = with_time(_stream(spark, source, schema, files_per_batch), "date_ab")
    minutes = typed.groupBy("machine_id", truncate_time("date_ab", "minute").alias("minute")).agg(
        F.sort_array(F.collect_set(F.struct("date_ab", "received_at", "value_a", "value_b"))).alias("versions")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        chosen = batch.select("machine_id", "minute", F.inline(_one_version("versions", -1)))
        stats = chosen.groupBy("machine_id", "minute").agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(_finite("value_a")).alias("mean_a"),
            F.avg(_finite("value_b")).alias("mean_b"),
            F.max(_finite("value_a")).alias("max_a"),
            F.max(_finite("value_b")).alias("max_b"),
        )
        write_part(stats, results, batch_id)

    with _settings(spark, STATE_ON_DISK):
        return _start(minutes, checkpoint, handle, "update", available_now)


def read_vibration_minute_stats(spark: SparkSession, results: str) -> DataFrame:
    schema = "machine_id bigint, minute timestamp_ntz, readings bigint, mean_a double, mean_b double, max_a double, max_b double"
    return latest_per_key(_parts_or_empty(spark, results, schema), ["machine_id", "minute"]).select(
        "machine_id", "minute", "readings", "mean_a", "mean_b", "max_a", "max_b"
    )


# --------------------------------------------------------------------------------------------
# Readings by mode from two streams: minutes are attributed on their own, the mode before them on reading
# --------------------------------------------------------------------------------------------


def start_readings_by_mode(
    spark: SparkSession,
    ab_source: str,
    ab_schema,
    modes_source: str,
    modes_schema,
    checkpoint: str,
    results: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Readings and mode changes arrive on two streams, unioned into one micro-batch flow.

    The state store holds both by machine and minute. Each batch writes partial statistics of just the
    minutes it touched: the latest received version of every reading counts for the latest change at
    or before it within the minute, or for none. Which mode the minute began in is left to
    ``read_readings_by_mode``, so a late change never revises the minutes after it.
    """
    ab = with_time(_stream(spark, ab_source, ab_schema, files_per_batch), "date_ab").select(
        "machine_id",
        truncate_time("date_ab", "minute").alias("minute"),
        F.struct("date_ab", "received_at", "value_a", "value_b").alias("reading"),
    )
    modes = with_time(_stream(spark, modes_source, modes_schema, files_per_batch), "debut_prog_mode").select(
        "machine_id",
        truncate_time("debut_prog_mode", "minute").alias("minute"),
        F.struct("debut_prog_mode", "programme", "mode").alias("change"),
    )
    minutes = ab.unionByName(modes, allowMissingColumns=True).groupBy("machine_id", "minute").agg(
        F.sort_array(F.collect_set("reading")).alias("versions"), F.collect_set("change").alias("changes")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = batch.select("machine_id", "minute", "changes", F.inline_outer(_one_version("versions", 1)))
        # The greatest change is the latest; of changes at one time, that of the greatest programme, then mode.
        current = F.array_max(F.filter("changes", lambda c: c["debut_prog_mode"] <= F.col("date_ab")))
        attributed = readings.select("*", current.alias("change"), F.array_max("changes").alias("last_change"))
        partial = attributed.groupBy("machine_id", "minute", "change", "last_change").agg(
            F.count("date_ab").alias("readings"),
            F.sum(_finite("value_a")).alias("sum_a"),
            F.count(_finite("value_a")).alias("n_a"),
            F.sum(_finite("value_b")).alias("sum_b"),
            F.count(_finite("value_b")).alias("n_b"),
        )
        write_part(partial, results, batch_id)

    with _settings(spark, STATE_ON_DISK):
        return _start(minutes, checkpoint, handle, "update", available_now)


def read_readings_by_mode(spark: SparkSession, results: str) -> DataFrame:
    """Fold the minutes. Readings before the first change of their minute take the last one of an earlier minute."""
    change = "struct<debut_prog_mode: timestamp_ntz, programme: string, mode: string>"
    schema = f"machine_id bigint, minute timestamp_ntz, change {change}, last_change {change}, readings bigint, sum_a double, n_a bigint, sum_b double, n_b bigint"
    latest = latest_per_key(_parts_or_empty(spark, results, schema), ["machine_id", "minute"])
    sums = ["readings", "sum_a", "n_a", "sum_b", "n_b"]
    counted = latest.filter("readings > 0")
    within = counted.filter("change IS NOT NULL").select("machine_id", "change.programme", "change.mode", *sums)
    changes = AsOfSource(latest.select("machine_id", "last_change.*").filter("debut_prog_mode IS NOT NULL"), "debut_prog_mode", ["programme", "mode"], prefer=["programme", "mode"])
    before = asof_join(counted.filter("change IS NULL").select("machine_id", "minute", *sums), [changes], by=["machine_id"], left_time="minute", bucket_hours=24)
    return within.unionByName(before.select(*within.columns)).groupBy("machine_id", "programme", "mode").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        (F.sum("sum_a") / F.sum("n_a")).alias("mean_a"),
        (F.sum("sum_b") / F.sum("n_b")).alias("mean_b"),
    )
