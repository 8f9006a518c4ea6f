"""Machine vibration sensors: typed ingest, reading versions, consolidation of the four sources,
cleaning, model features, mode attribution and durations.

Sources, all keyed by ``machine_id`` with time texts as exported:

- ``vibration_ab``: channels A and B, about five readings a second, re-sent and corrected
  (later ``received_at``); the latest received version of a (machine, time) reading wins.
- ``vibration_c`` (one per minute), ``vibration_d`` (one per second): single channels.
- ``programme_modes``: change log; a change holds from its time until the next one.

Consolidation attaches to every A/B reading the latest C, D and mode rows at or before it with
the bucketed as-of join, so one busy machine is processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, QuantileDiscretizer, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import TIME_TEXT_PATTERN, category_key, micros_between, parse_time_text, truncate_time
from quarry.operators.asof import AsOfSource, asof_join, forward_fill, next_time, previous_time, running_sum
from quarry.operators.relational import drop_incomplete
from quarry.session import work_path
from quarry.sources import read_table, require_paths

SENSOR_TABLES = {
    "vibration_ab": "date_ab",
    "vibration_c": "date_c",
    "vibration_d": "date_d",
    "programme_modes": "debut_prog_mode",
}
CONSOLIDATED_COLUMNS = (
    "machine_id",
    "date_ab",
    "value_a",
    "value_b",
    "date_d",
    "value_d",
    "date_c",
    "value_c",
    "debut_prog_mode",
    "programme",
    "mode",
)
FEATURE_COLUMNS = ("machine_id", "date_ab", "scaled_a", "scaled_b", "scaled_c", "scaled_d", "prog_mode_vec", "prog_mode")


# --------------------------------------------------------------------------------------------
# Readings and typed sources
# --------------------------------------------------------------------------------------------


def with_time(df: DataFrame, text_col: str) -> DataFrame:
    """Replace a time text column by its timestamp, dropping rows whose text is not a good time."""
    t = parse_time_text(text_col)
    return df.withColumn(text_col, t).filter(F.col(text_col).isNotNull())


def latest_readings(ab: DataFrame) -> DataFrame:
    """One A/B reading per (machine_id, time): the latest received version.

    Ties on ``received_at`` go to the greatest value_a, then value_b (NULL lowest, NaN highest),
    which is the ordering of ``max`` over a struct. The reduction is associative, commutative and
    idempotent, so it is partial-aggregated map-side and independent of arrival order and batches.
    """
    typed = with_time(ab, "date_ab")
    best = typed.groupBy("machine_id", "date_ab").agg(F.max(F.struct("received_at", "value_a", "value_b")).alias("_v"))
    return best.select("machine_id", "date_ab", "_v.value_a", "_v.value_b", "_v.received_at")


def _reduce_readings(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("machine_id", "date_ab").agg(F.max(F.struct("received_at", "value_a", "value_b")).alias("_v"))
    return best.select("machine_id", "date_ab", "_v.value_a", "_v.value_b", "_v.received_at")


def merge_batch(table: str, batch: DataFrame, batch_id: int | str) -> None:
    """Upsert one batch of raw A/B rows into the reading table at ``table``.

    The batch is reduced to its latest versions and written as the part ``batch=<id>``
    (overwriting that part only), so a merge costs the size of its batch and a repeated batch
    changes nothing. ``read_reading_table`` folds all parts with the same latest-version rule,
    which is associative, commutative and idempotent: the order of merges never matters.
    """
    latest_readings(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/parts/batch={batch_id}")


def read_reading_table(spark: SparkSession, table: str) -> DataFrame:
    """The reading table: one row per (machine_id, date_ab), latest received version."""
    parts = spark.read.parquet(f"{table.rstrip('/')}/parts")
    return _reduce_readings(parts.select("machine_id", "date_ab", "value_a", "value_b", "received_at"))


def compact_reading_table(spark: SparkSession, table: str, dest: str) -> DataFrame:
    """Write the folded reading table to ``dest`` (one row per key) and return it."""
    read_reading_table(spark, table).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def consolidate(ab: DataFrame, c: DataFrame, d: DataFrame, modes: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Each A/B reading with the latest D, C and programme-mode rows of its machine at or before it."""
    readings = latest_readings(ab).drop("received_at")
    sources = [
        AsOfSource(with_time(d, "date_d"), "date_d", ["value_d"], prefer=["value_d"]),
        AsOfSource(with_time(c, "date_c"), "date_c", ["value_c"], prefer=["value_c"]),
        AsOfSource(with_time(modes, "debut_prog_mode"), "debut_prog_mode", ["programme", "mode"], prefer=["programme", "mode"]),
    ]
    times = with_time(ab.select("machine_id", "date_ab"), "date_ab")
    joined = asof_join(readings, sources, by=["machine_id"], left_time="date_ab", bucket_hours=bucket_hours, left_times=times)
    return joined.select(*CONSOLIDATED_COLUMNS)


def by_second(df: DataFrame, time_col: str, *values: F.Column) -> DataFrame:
    """machine_id, the whole second of each row with a good time, and ``values``."""
    return with_time(df, time_col).select("machine_id", truncate_time(time_col, "second").alias("second"), *values)


def align_by_second(ab: DataFrame, c: DataFrame, d: DataFrame, modes: DataFrame, work: str, bucket_hours: int = 1) -> DataFrame:
    """One timeline of all four sources per machine, gaps filled with the last known values.

    Every A/B reading is a row, and so is every second in which a machine has another row but no
    reading. ``value_d``, ``value_c``, ``programme`` and ``mode`` are each filled on their own. All rows of
    a second are first reduced to one that holds its readings, stored below ``work``, so that every source
    is read once and the filling window orders seconds instead of readings.
    """
    reading = F.struct("date_ab", "value_a", "value_b")
    readings = latest_readings(ab).select("machine_id", truncate_time("date_ab", "second").alias("second"), reading.alias("reading"))
    rows = readings
    for other in (
        by_second(d, "date_d", F.col("value_d")),
        by_second(c, "date_c", F.col("value_c")),
        by_second(modes, "debut_prog_mode", F.struct("programme", "mode").alias("change")),
    ):
        rows = rows.unionByName(other, allowMissingColumns=True)
    seconds = rows.groupBy("machine_id", "second").agg(
        F.collect_list("reading").alias("readings"),
        *[F.max(v).alias(v) for v in ("value_d", "value_c", "change")],
    )
    filled = ["value_d", "value_c", "programme", "mode"]
    seconds.select("machine_id", "second", "readings", "value_d", "value_c", "change.*").write.mode("overwrite").parquet(work)
    timeline = forward_fill(ab.sparkSession.read.parquet(work), filled, "second", by=["machine_id"], bucket_hours=bucket_hours)
    return timeline.select("*", F.explode_outer("readings").alias("reading")).select("machine_id", "second", "reading.*", *filled)


def clean(consolidated: DataFrame) -> DataFrame:
    """Rows with no NULL or NaN in any consolidated column, unchanged."""
    return drop_incomplete(consolidated.select(*CONSOLIDATED_COLUMNS))


def feature_pipeline() -> Pipeline:
    """Category index (most frequent first, ties alphabetical) and (x - mean) / sample standard deviation of the four channels (0 for a constant channel)."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="prog_mode", outputCol="prog_mode_idx", stringOrderType="frequencyDesc"),
            VectorAssembler(inputCols=["value_a", "value_b", "value_c", "value_d"], outputCol="channels"),
            StandardScaler(inputCol="channels", outputCol="scaled", withMean=True, withStd=True),
        ]
    )


def with_prog_mode(clean_rows: DataFrame) -> DataFrame:
    return clean_rows.withColumn("prog_mode", category_key("programme", "mode", sep="_"))


def features(clean_rows: DataFrame, model: PipelineModel | None = None) -> tuple[DataFrame, PipelineModel]:
    """Feature rows and the fitted pipeline (fit on ``clean_rows`` unless a model is given).

    ``prog_mode_vec`` has an indicator for each category but the last, so none for a single one.
    """
    base = with_prog_mode(clean_rows)
    if model is None:
        # Without rows there is nothing to fit; any one row then gives a model of the right shape.
        one = "0D AS value_a, 0D AS value_b, 0D AS value_c, 0D AS value_d, '' AS prog_mode"
        model = feature_pipeline().fit(clean_rows.sparkSession.range(1).selectExpr(one.split(", ")) if base.isEmpty() else base)
    others = [F.lit(float(i)) for i in range(len(model.stages[0].labels) - 1)]
    indicators = F.transform(F.array(*others).cast("array<double>"), lambda i: (i == F.col("prog_mode_idx")).cast("double"))
    scaled = vector_to_array(F.col("scaled"))
    out = model.transform(base).select(
        "machine_id",
        "date_ab",
        *[scaled[i].alias(f"scaled_{ch}") for i, ch in enumerate("abcd")],
        indicators.alias("prog_mode_vec"),
        "prog_mode",
    )
    return out, model


SCALED_CHANNELS = [f"scaled_{ch}" for ch in "abcd"]


def alike_rows(train: DataFrame, ranges: int = 32) -> DataFrame:
    """One row for all rows of a target whose channels lie in the same ranges, with their means and number (``weight``).

    Each channel is cut into ``ranges`` quantile ranges, as many as a forest tells apart. Every row counts,
    but the result stops growing once all combinations have been seen.
    """
    cells = [f"range_{c}" for c in SCALED_CHANNELS]
    cut = QuantileDiscretizer(inputCols=SCALED_CHANNELS, outputCols=cells, numBuckets=ranges).fit(train)
    alike = cut.transform(train).groupBy("target", *cells)
    return alike.agg(*[F.avg(c).alias(c) for c in SCALED_CHANNELS], F.count("*").cast("double").alias("weight"))


def mode_recogniser(trees: int = 20, depth: int = 8, seed: int = 2020) -> Pipeline:
    """A random forest from the four scaled channels to the programme-mode, its number under ``prediction``."""
    forest = RandomForestClassifier(featuresCol="scaled", labelCol="target", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=SCALED_CHANNELS, outputCol="scaled"), forest])


def with_split(rows: DataFrame, seed: int = 2020, share: int = 5) -> DataFrame:
    """Add ``split``: one row in ``share`` is 'valid', by a hash of the seed, machine and time only."""
    held_out = F.pmod(F.xxhash64(F.lit(seed), "machine_id", "date_ab"), F.lit(share)) == 0
    return rows.withColumn("split", F.when(held_out, "valid").otherwise("train"))


def recognise_modes(feature_rows: DataFrame, seed: int = 2020) -> tuple[DataFrame, PipelineModel | None]:
    """Label every feature row with the programme-mode that its channels look like, and return the model.

    The forest learns from the 'train' rows only, alike ones together; if there are none, from all. It knows at most the
    categories of these rows. With a single one nothing is fitted: every row gets it, and the model is a
    pipeline that names it. No rows give no rows and no model.
    """
    rows = with_split(feature_rows, seed)
    train = rows.where("split = 'train'")
    train = rows if train.isEmpty() else train
    names = [r.prog_mode for r in train.groupBy("prog_mode").count().orderBy(F.desc("count"), "prog_mode").collect()]  # some dozens
    columns = ["machine_id", "date_ab", "prog_mode", "split", "predicted"]
    if not names:
        return rows.withColumn("predicted", F.col("prog_mode")).select(columns), None
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=names)
    if len(names) == 1:
        model = PipelineModel([SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__"), to_name])
    else:
        index = F.array_position(F.array(*map(F.lit, names)), F.col("prog_mode")) - 1
        fitted = mode_recogniser(seed=seed).fit(alike_rows(train.withColumn("target", index.cast("double"))))
        model = PipelineModel([*fitted.stages, to_name])
    return model.transform(rows).select(columns), model


def write_recognised_modes(feature_rows: DataFrame, dest: str) -> DataFrame:
    """Save the fitted model to ``dest/model`` and the labelled rows to ``dest/rows``, overwriting."""
    labelled, model = recognise_modes(feature_rows)
    if model is not None:
        model.write().overwrite().save(f"{dest}/model")
    labelled.write.mode("overwrite").parquet(f"{dest}/rows")
    return feature_rows.sparkSession.read.parquet(f"{dest}/rows")


def readings_by_mode(ab: DataFrame, modes: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Readings count and mean A, B per (machine, programme, mode) active at each reading."""
    readings = latest_readings(ab).drop("received_at")
    src = AsOfSource(with_time(modes, "debut_prog_mode"), "debut_prog_mode", ["programme", "mode"], prefer=["programme", "mode"])
    times = with_time(ab.select("machine_id", "date_ab"), "date_ab")
    attributed = asof_join(readings, [src], by=["machine_id"], left_time="date_ab", bucket_hours=bucket_hours, left_times=times)
    return mode_stats(attributed)


def _finite(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def mode_stats(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("machine_id", "programme", "mode").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_finite("value_a")).alias("mean_a"),
        F.avg(_finite("value_b")).alias("mean_b"),
    )


def mode_durations(modes: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Spells and total seconds per (machine, programme, mode); the open last spell is left out."""
    typed = with_time(modes, "debut_prog_mode")
    changes = typed.groupBy("machine_id", "debut_prog_mode").agg(F.max(F.struct("programme", "mode")).alias("_v")).select(
        "machine_id", "debut_prog_mode", "_v.programme", "_v.mode"
    )
    spells = next_time(changes, ["machine_id"], "debut_prog_mode", name="until", bucket_hours=bucket_hours).filter(
        F.col("until").isNotNull()
    )
    length = micros_between("debut_prog_mode", "until")
    return spells.groupBy("machine_id", "programme", "mode").agg(
        F.count(F.lit(1)).alias("spells"), F.floor(F.sum(length) / 1_000_000).cast("bigint").alias("seconds")
    )


def sensor_sessions(ab: DataFrame, gap_seconds: int = 60, bucket_hours: int = 24) -> DataFrame:
    """Acquisition sessions per machine: a reading more than ``gap_seconds`` after the machine's
    previous reading (or its first reading) starts a new session, numbered from 1 in time order.

    Previous times and session numbers are bucketed window computations with small per-bucket
    carry tables, so a machine with a large share of the readings is spread over many tasks.
    """
    readings = latest_readings(ab).drop("received_at")
    with_prev = previous_time(readings, ["machine_id"], "date_ab", "_prev", bucket_hours)
    gap = micros_between("_prev", "date_ab")
    flagged = with_prev.withColumn("_start", F.when(F.col("_prev").isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = running_sum(flagged, ["machine_id"], "date_ab", "_start", "session", bucket_hours)
    return numbered.groupBy("machine_id", F.col("session").cast("int").alias("session")).agg(
        F.min("date_ab").alias("start_ts"),
        F.max("date_ab").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.avg(_finite("value_a")).alias("mean_a"),
        F.avg(_finite("value_b")).alias("mean_b"),
    )


def mode_transitions(modes: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Per machine, how often each programme-mode is followed by each other one in the change log
    (changes at one time collapse as in ``mode_durations``; NULLs form their own values).

    The next change of each change comes from the bucketed ``next_time``, and its values from a
    join on (machine, time), which is unique after the collapse.
    """
    typed = with_time(modes, "debut_prog_mode")
    changes = typed.groupBy("machine_id", "debut_prog_mode").agg(F.max(F.struct("programme", "mode")).alias("_v")).select(
        "machine_id", "debut_prog_mode", "_v.programme", "_v.mode"
    )
    linked = next_time(changes, ["machine_id"], "debut_prog_mode", name="_next", bucket_hours=bucket_hours).filter(
        F.col("_next").isNotNull()
    )
    following = changes.select(
        F.col("machine_id").alias("_m"), F.col("debut_prog_mode").alias("_t"), F.col("programme").alias("to_programme"), F.col("mode").alias("to_mode")
    )
    pairs = linked.join(following, (F.col("machine_id") == F.col("_m")) & (F.col("_next") == F.col("_t")), "inner")
    return pairs.groupBy(
        "machine_id", F.col("programme").alias("from_programme"), F.col("mode").alias("from_mode"), "to_programme", "to_mode"
    ).agg(F.count(F.lit(1)).alias("transitions"))


def join_readings_by_second(ab: DataFrame, d: DataFrame) -> DataFrame:
    """Full outer join of readings and distinct D rows on machine and whole second."""
    readings = latest_readings(ab).select(
        F.col("machine_id").alias("_m_ab"), truncate_time("date_ab", "second").alias("_s_ab"), "date_ab", "value_a", "value_b"
    )
    drows = with_time(d, "date_d").select("machine_id", "date_d", "value_d").distinct()
    drows = drows.select(F.col("machine_id").alias("_m_d"), truncate_time("date_d", "second").alias("_s_d"), "date_d", "value_d")
    joined = readings.join(drows, (F.col("_m_ab") == F.col("_m_d")) & (F.col("_s_ab") == F.col("_s_d")), "full")
    return joined.select(
        F.coalesce("_m_ab", "_m_d").alias("machine_id"),
        F.coalesce("_s_ab", "_s_d").alias("second"),
        "date_ab",
        "value_a",
        "value_b",
        "date_d",
        "value_d",
    )


# --------------------------------------------------------------------------------------------
# Typed ingest with quarantine
# --------------------------------------------------------------------------------------------


def time_text_problem(c: str) -> F.Column:
    """Why a time text is bad (NULL when good)."""
    col = F.col(c)
    return (
        F.when(col.isNull(), F.lit("null_time"))
        .when(F.trim(col) == "", F.lit("empty_time"))
        .when(~col.rlike(TIME_TEXT_PATTERN), F.lit("bad_format"))
        .when(parse_time_text(c).isNull(), F.lit("impossible_time"))
    )


def ingest_table(df: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows with the time as timestamp, bad rows with raw values and a reason)."""
    checked = df.withColumn("_problem", time_text_problem(time_col))
    typed = checked.filter(F.col("_problem").isNull()).drop("_problem").withColumn(time_col, parse_time_text(time_col))
    bad = checked.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    return typed, bad


def ingest_sensor_tables(spark: SparkSession, sources: Mapping[str, str], out: str) -> DataFrame:
    """Type each source table, writing ``<out>/<table>`` and ``<out>/quarantine/<table>``; return counts.

    Fails before writing anything if a source is missing. A rerun overwrites with the same tables.
    """
    require_paths(spark, sources.values())
    counts = []
    for name, path in sources.items():
        typed, bad = ingest_table(spark.read.parquet(path), SENSOR_TABLES[name])
        typed.write.mode("overwrite").parquet(f"{out}/{name}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        marks = (
            spark.read.parquet(f"{out}/{name}").select(F.lit(1).alias("l"), F.lit(0).alias("q"))
            .unionByName(spark.read.parquet(f"{out}/quarantine/{name}").select(F.lit(0).alias("l"), F.lit(1).alias("q")))
        )
        counts.append(
            marks.agg(F.lit(name).alias("table"), F.sum("l").cast("bigint").alias("rows_loaded"), F.sum("q").cast("bigint").alias("rows_quarantined"))
        )
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df.fillna(0, ["rows_loaded", "rows_quarantined"]).select(
        "table",
        (F.col("rows_loaded") + F.col("rows_quarantined")).alias("rows_read"),
        "rows_loaded",
        "rows_quarantined",
    )


# --------------------------------------------------------------------------------------------
# Stage jobs and the restartable three-stage job
# --------------------------------------------------------------------------------------------


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_consolidated(spark: SparkSession, sources: Mapping[str, str], dest: str) -> DataFrame:
    """Consolidate the four source tables (paths by table name) and write ``dest``, overwriting."""
    require_paths(spark, [sources[n] for n in SENSOR_TABLES])
    read = {n: spark.read.parquet(sources[n]) for n in SENSOR_TABLES}
    consolidate(read["vibration_ab"], read["vibration_c"], read["vibration_d"], read["programme_modes"]).write.mode(
        "overwrite"
    ).parquet(dest)
    return spark.read.parquet(dest)


def write_aligned(spark: SparkSession, sources: Mapping[str, str], dest: str) -> DataFrame:
    """Align the four source tables by second and write ``dest``, overwriting; fails if a source is missing."""
    require_paths(spark, [sources[n] for n in SENSOR_TABLES])
    read = {n: spark.read.parquet(sources[n]) for n in SENSOR_TABLES}
    aligned = align_by_second(
        read["vibration_ab"], read["vibration_c"], read["vibration_d"], read["programme_modes"], work_path(spark, "seconds")
    )
    aligned.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def write_clean(spark: SparkSession, consolidated_path: str, dest: str) -> DataFrame:
    clean(spark.read.parquet(consolidated_path)).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def write_features(spark: SparkSession, clean_path: str, dest: str) -> DataFrame:
    """Fit on the whole clean table, save the model to ``dest/model``, write rows to ``dest/rows``."""
    rows, model = features(spark.read.parquet(clean_path))
    model.write().overwrite().save(f"{dest}/model")
    rows.write.mode("overwrite").parquet(f"{dest}/rows")
    return spark.read.parquet(f"{dest}/rows")


def sensor_job(spark: SparkSession, sources: Mapping[str, str], out_root: str) -> DataFrame:
    """Consolidate, clean and build features from raw tables into ``out_root``.

    Each stage writes its table under ``out_root`` and commits with ``_SUCCESS``; a restarted job
    skips stages already committed and resumes from the last complete table, so a stop after any
    stage gives the same final rows. Fails with ``MissingSourceError`` if a source is missing.
    """
    require_paths(spark, [sources[n] for n in SENSOR_TABLES])
    root = out_root.rstrip("/")
    stage_consolidated, stage_clean, stage_features = f"{root}/consolidated", f"{root}/clean", f"{root}/features"
    if not _done(spark, stage_consolidated):
        write_consolidated(spark, sources, stage_consolidated)
    if not _done(spark, stage_clean):
        write_clean(spark, stage_consolidated, stage_clean)
    if not _done(spark, f"{stage_features}/rows"):
        write_features(spark, stage_clean, stage_features)
    return spark.read.parquet(f"{stage_features}/rows")


def _sources(root: str) -> dict[str, str]:
    return {n: f"{root.rstrip('/')}/{n}.parquet" for n in SENSOR_TABLES}


def run_consolidate_sensors(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return write_consolidated(spark, _sources(root), dest or work_path(spark, "consolidated"))


def run_align_sensors(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return write_aligned(spark, _sources(root), dest or work_path(spark, "aligned"))


def run_recognise_mode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features of the sensor tables below ``root``, and the mode that a forest recognises in each row."""
    out = out or work_path(spark, "recognise_mode")
    return write_recognised_modes(run_sensor_features(spark, root, f"{out}/features"), f"{out}/recognised")


def run_clean_sensors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "clean_sensors")
    write_consolidated(spark, _sources(root), f"{out}/consolidated")
    return write_clean(spark, f"{out}/consolidated", f"{out}/clean")


def run_sensor_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "sensor_features")
    write_consolidated(spark, _sources(root), f"{out}/consolidated")
    write_clean(spark, f"{out}/consolidated", f"{out}/clean")
    return write_features(spark, f"{out}/clean", f"{out}/features")


def run_sensor_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return sensor_job(spark, _sources(root), out_root or work_path(spark, "sensor_job"))


def run_readings_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return readings_by_mode(
        read_table(spark, root, "vibration_ab", ["machine_id", "date_ab", "value_a", "value_b", "received_at"]),
        read_table(spark, root, "programme_modes", ["machine_id", "debut_prog_mode", "programme", "mode"]),
    )


def run_mode_durations(spark: SparkSession, root: str) -> DataFrame:
    return mode_durations(read_table(spark, root, "programme_modes"))


def run_sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sensor_sessions(read_table(spark, root, "vibration_ab", ["machine_id", "date_ab", "value_a", "value_b", "received_at"]))


def run_mode_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return mode_transitions(read_table(spark, root, "programme_modes", ["machine_id", "debut_prog_mode", "programme", "mode"]))


def run_join_readings_by_second(spark: SparkSession, root: str) -> DataFrame:
    return join_readings_by_second(read_table(spark, root, "vibration_ab"), read_table(spark, root, "vibration_d"))


def run_ingest_sensor_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest_sensor_tables(spark, _sources(root), out or work_path(spark, "sensor_ingest"))


def run_merge_sensor_readings(spark: SparkSession, root: str, table: str | None = None, batch_hours: int = 24) -> DataFrame:
    """Merge all A/B rows into a reading table in arrival-time batches of ``batch_hours``.

    New parts are added to those of earlier deliveries, and readers fold all parts to the latest version
    of each reading. Deliveries can therefore share a day, come in any order or come again. At the end
    the table is compacted to one row per reading.
    """
    table = (table or work_path(spark, "readings")).rstrip("/")
    raw = read_table(spark, root, "vibration_ab")
    batch_no = F.floor(F.unix_micros(F.col("received_at").cast("timestamp")) / F.lit(batch_hours * 3_600_000_000)).cast("long")
    parts = with_time(raw, "date_ab").withColumn("batch", batch_no)
    per_batch = parts.groupBy("batch", "machine_id", "date_ab").agg(
        F.max(F.struct("received_at", "value_a", "value_b")).alias("_v")
    ).select("batch", "machine_id", "date_ab", "_v.value_a", "_v.value_b", "_v.received_at")
    per_batch.write.mode("append").partitionBy("batch").parquet(f"{table}/parts")
    return compact_reading_table(spark, table, f"{table}/compacted")


# --------------------------------------------------------------------------------------------
# SQL statements of the same results
# --------------------------------------------------------------------------------------------

_GOOD = r"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,3}})?')"


def _ts(c: str) -> str:
    return f"CASE WHEN {_GOOD.format(c=c)} THEN try_cast({c} AS TIMESTAMP) END"


READINGS_SQL = f"""
SELECT machine_id, date_ab, value_a, value_b, received_at FROM (
  SELECT machine_id, {_ts('date_ab')} AS date_ab, value_a, value_b, received_at,
         row_number() OVER (PARTITION BY machine_id, {_ts('date_ab')}
                            ORDER BY received_at DESC, value_a DESC NULLS LAST, value_b DESC NULLS LAST) AS rn
  FROM vibration_ab WHERE {_ts('date_ab')} IS NOT NULL) WHERE rn = 1
"""


def _best_sql(table: str, time_col: str, cols: str, order: str) -> str:
    return f"""SELECT machine_id, {time_col}, {cols} FROM (
  SELECT machine_id, {_ts(time_col)} AS {time_col}, {cols},
         row_number() OVER (PARTITION BY machine_id, {_ts(time_col)} ORDER BY {order}) AS rn
  FROM {table} WHERE {_ts(time_col)} IS NOT NULL) WHERE rn = 1"""


_D_SQL = _best_sql("vibration_d", "date_d", "value_d", "value_d DESC NULLS LAST")
_C_SQL = _best_sql("vibration_c", "date_c", "value_c", "value_c DESC NULLS LAST")
_M_SQL = _best_sql("programme_modes", "debut_prog_mode", "programme, mode", "programme DESC NULLS LAST, mode DESC NULLS LAST")

CONSOLIDATE_SENSORS_SQL = f"""
WITH r AS ({READINGS_SQL}), d AS ({_D_SQL}), c AS ({_C_SQL}), m AS ({_M_SQL}),
rd AS (SELECT r.machine_id, r.date_ab, r.value_a, r.value_b, d.date_d, d.value_d
       FROM r ASOF LEFT JOIN d ON r.machine_id = d.machine_id AND r.date_ab >= d.date_d),
rdc AS (SELECT rd.*, c.date_c, c.value_c FROM rd ASOF LEFT JOIN c ON rd.machine_id = c.machine_id AND rd.date_ab >= c.date_c)
SELECT rdc.*, m.debut_prog_mode, m.programme, m.mode
FROM rdc ASOF LEFT JOIN m ON rdc.machine_id = m.machine_id AND rdc.date_ab >= m.debut_prog_mode
"""

ALIGN_SENSORS_SQL = f"""
WITH r AS (SELECT machine_id, date_trunc('second', date_ab) AS second, date_ab, value_a, value_b FROM ({READINGS_SQL})),
d AS (SELECT machine_id, date_trunc('second', {_ts('date_d')}) AS second, max(value_d) AS value_d
      FROM vibration_d WHERE {_ts('date_d')} IS NOT NULL GROUP BY ALL),
c AS (SELECT machine_id, date_trunc('second', {_ts('date_c')}) AS second, max(value_c) AS value_c
      FROM vibration_c WHERE {_ts('date_c')} IS NOT NULL GROUP BY ALL),
typed AS (SELECT machine_id, date_trunc('second', {_ts('debut_prog_mode')}) AS second, programme, mode
          FROM programme_modes WHERE {_ts('debut_prog_mode')} IS NOT NULL),
m AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY machine_id, second
                                                     ORDER BY programme DESC NULLS LAST, mode DESC NULLS LAST) = 1),
seconds AS (SELECT machine_id, second FROM r UNION SELECT machine_id, second FROM d
            UNION SELECT machine_id, second FROM c UNION SELECT machine_id, second FROM m),
filled AS (
  SELECT machine_id, second, last_value(value_d IGNORE NULLS) OVER w AS value_d, last_value(value_c IGNORE NULLS) OVER w AS value_c,
         last_value(programme IGNORE NULLS) OVER w AS programme, last_value(mode IGNORE NULLS) OVER w AS mode
  FROM seconds LEFT JOIN d USING (machine_id, second) LEFT JOIN c USING (machine_id, second) LEFT JOIN m USING (machine_id, second)
  WINDOW w AS (PARTITION BY machine_id ORDER BY second ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT machine_id, second, date_ab, value_a, value_b, value_d, value_c, programme, mode
FROM filled LEFT JOIN r USING (machine_id, second)
"""

CLEAN_SENSORS_SQL = f"""
SELECT * FROM ({CONSOLIDATE_SENSORS_SQL})
WHERE machine_id IS NOT NULL AND date_ab IS NOT NULL AND value_a IS NOT NULL AND NOT isnan(value_a)
  AND value_b IS NOT NULL AND NOT isnan(value_b) AND date_d IS NOT NULL AND value_d IS NOT NULL AND NOT isnan(value_d)
  AND date_c IS NOT NULL AND value_c IS NOT NULL AND NOT isnan(value_c) AND debut_prog_mode IS NOT NULL
  AND programme IS NOT NULL AND mode IS NOT NULL
"""

SENSOR_FEATURES_SQL = f"""
WITH cl AS (SELECT *, programme || '_' || mode AS prog_mode FROM ({CLEAN_SENSORS_SQL})),
st AS (SELECT avg(value_a) ma, stddev_samp(value_a) sa, avg(value_b) mb, stddev_samp(value_b) sb,
              avg(value_c) mc, stddev_samp(value_c) sc, avg(value_d) md, stddev_samp(value_d) sd FROM cl),
cats AS (SELECT prog_mode, row_number() OVER (ORDER BY count(*) DESC, prog_mode) - 1 AS idx FROM cl GROUP BY prog_mode),
k AS (SELECT count(*) AS k FROM cats)
SELECT cl.machine_id, cl.date_ab,
  CASE WHEN coalesce(sa, 0) = 0 THEN 0.0 ELSE (value_a - ma) / sa END AS scaled_a,
  CASE WHEN coalesce(sb, 0) = 0 THEN 0.0 ELSE (value_b - mb) / sb END AS scaled_b,
  CASE WHEN coalesce(sc, 0) = 0 THEN 0.0 ELSE (value_c - mc) / sc END AS scaled_c,
  CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (value_d - md) / sd END AS scaled_d,
  CAST(list_transform(range(k.k - 1), lambda i: CASE WHEN i = cats.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS prog_mode_vec,
  cl.prog_mode
FROM cl JOIN cats USING (prog_mode) CROSS JOIN st CROSS JOIN k
"""

READINGS_BY_MODE_SQL = f"""
WITH r AS ({READINGS_SQL}), m AS ({_M_SQL}),
a AS (SELECT r.*, m.programme, m.mode FROM r ASOF LEFT JOIN m ON r.machine_id = m.machine_id AND r.date_ab >= m.debut_prog_mode)
SELECT machine_id, programme, mode, count(*) AS readings,
       avg(CASE WHEN NOT isnan(value_a) THEN value_a END) AS mean_a,
       avg(CASE WHEN NOT isnan(value_b) THEN value_b END) AS mean_b
FROM a GROUP BY machine_id, programme, mode
"""

MODE_DURATIONS_SQL = f"""
WITH m AS ({_M_SQL}),
s AS (SELECT machine_id, programme, mode, debut_prog_mode,
             lead(debut_prog_mode) OVER (PARTITION BY machine_id ORDER BY debut_prog_mode) AS until FROM m)
SELECT machine_id, programme, mode, count(*) AS spells,
       CAST(sum(floor(epoch_us(until - debut_prog_mode) / 1000000)) AS BIGINT) AS seconds
FROM s WHERE until IS NOT NULL GROUP BY machine_id, programme, mode
"""

JOIN_READINGS_BY_SECOND_SQL = f"""
WITH r AS ({READINGS_SQL}),
d AS (SELECT DISTINCT machine_id, {_ts('date_d')} AS date_d, value_d FROM vibration_d WHERE {_ts('date_d')} IS NOT NULL)
SELECT coalesce(r.machine_id, d.machine_id) AS machine_id,
       coalesce(date_trunc('second', r.date_ab), d.date_d) AS second,
       r.date_ab, r.value_a, r.value_b, d.date_d, d.value_d
FROM r FULL OUTER JOIN d ON r.machine_id = d.machine_id AND date_trunc('second', r.date_ab) = date_trunc('second', d.date_d)
"""

INGEST_SENSOR_FILES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", count(*) AS rows_read, count({_ts(c)}) AS rows_loaded,
        count(*) - count({_ts(c)}) AS rows_quarantined FROM {t}"""
    for t, c in SENSOR_TABLES.items()
)

MERGE_SENSOR_READINGS_SQL = READINGS_SQL

SENSOR_SESSIONS_SQL = f"""
WITH r AS ({READINGS_SQL}),
g AS (SELECT *, lag(date_ab) OVER (PARTITION BY machine_id ORDER BY date_ab) AS prev FROM r),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(date_ab - prev) > 60000000 THEN 1 ELSE 0 END AS st FROM g),
s AS (SELECT *, sum(st) OVER (PARTITION BY machine_id ORDER BY date_ab ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT machine_id, CAST(session AS INTEGER) AS session, min(date_ab) AS start_ts, max(date_ab) AS end_ts, count(*) AS readings,
       avg(CASE WHEN NOT isnan(value_a) THEN value_a END) AS mean_a, avg(CASE WHEN NOT isnan(value_b) THEN value_b END) AS mean_b
FROM s GROUP BY machine_id, session
"""

MODE_TRANSITION_COUNTS_SQL = f"""
WITH m AS ({_M_SQL}),
s AS (SELECT machine_id, programme, mode,
             lead(programme) OVER w AS to_programme, lead(mode) OVER w AS to_mode,
             lead(debut_prog_mode) OVER w AS nxt
      FROM m WINDOW w AS (PARTITION BY machine_id ORDER BY debut_prog_mode))
SELECT machine_id, programme AS from_programme, mode AS from_mode, to_programme, to_mode, count(*) AS transitions
FROM s WHERE nxt IS NOT NULL GROUP BY ALL
"""
