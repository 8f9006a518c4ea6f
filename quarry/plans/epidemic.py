"""Epidemic hospital panels: national daily totals, regional daily series, stacked bands,
panel consistency and a validated load of the occupancy panel.

The panel is small per day (regions x age classes), so windows partition by day; nothing is
ordered globally. Repeated deliveries of a row count once (``distinct`` on whole rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import ratio
from quarry.operators.relational import sum_or_zero, wide_series
from quarry.operators.windows import stack_bands
from quarry.session import work_path
from quarry.sources import read_table

ALL_AGES = 0
# Age classes of the occupancy panel: 0 is all ages, the others are upper bounds of ten-year bands.
AGE_CLASSES = (0, 9, 19, 29, 39, 49, 59, 69, 79, 89, 90)
MEASURES = ("hosp", "rea", "dc")


def national_daily(panel: DataFrame) -> DataFrame:
    """Per day: sums over regions of the all-ages rows, and hosp / rea (NULL when rea is 0)."""
    daily = (
        panel.filter(F.col("cl_age90") == ALL_AGES)
        .select("reg", "cl_age90", "jour", *MEASURES)
        .distinct()
        .groupBy("jour")
        .agg(*[sum_or_zero(m).alias(m) for m in MEASURES])
    )
    return daily.withColumn("ratio", ratio("hosp", "rea"))


def regional_daily(incidence: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Daily intensive-care admissions per kept region, on every day of the table's date range.

    ``regions`` lists names to keep (None keeps all, an empty list none). Missing days give NULL.
    One aggregate row carries the first and last day and the set of kept regions (a dimension of
    a few dozen pairs); exploding it gives the region-day grid, which the rows are joined onto.
    """
    rows = incidence.select("jour", "num_reg", "nom_reg", "incid_rea").distinct()
    keep = F.lit(True) if regions is None else (F.col("nom_reg").isin(list(regions)) if regions else F.lit(False))
    kept = rows.filter(keep)
    bounds = rows.agg(
        F.min("jour").alias("first_day"),
        F.max("jour").alias("last_day"),
        F.collect_set(F.when(keep, F.struct("num_reg", "nom_reg"))).alias("regions"),
    )
    grid = (
        bounds.select(F.explode("regions").alias("r"), "first_day", "last_day")
        .select("r.num_reg", "r.nom_reg", F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("jour"))
    )
    return grid.join(kept, ["num_reg", "nom_reg", "jour"], "left").select("num_reg", "nom_reg", "jour", "incid_rea")


def regional_stack_bands(incidence: DataFrame) -> DataFrame:
    rows = incidence.select("jour", "num_reg", "nom_reg", "incid_rea").distinct()
    return stack_bands(rows, "jour", "num_reg", "incid_rea").select("jour", "num_reg", "nom_reg", "value", "lower", "upper")


def regional_rea_wide(panel: DataFrame, incidence: DataFrame) -> DataFrame:
    """Intensive-care patients of all ages, a row per day and a column per region that ``incidence`` names.

    Columns are in name order. A region without a value on a day has NULL there; days that only unnamed
    regions report are kept. The names read here are the columns of the result, a few dozen at most.
    """
    regions = incidence.select(F.col("num_reg").alias("reg"), "nom_reg").distinct()
    names = sorted(row["nom_reg"] for row in regions.select("nom_reg").distinct().collect())
    rows = panel.where(F.col("cl_age90") == ALL_AGES).select("reg", "jour", "rea")
    return wide_series(rows.join(regions, "reg", "left"), "nom_reg", "jour", "rea", names)


def panel_consistency(panel: DataFrame) -> DataFrame:
    """(reg, jour, measure) where the all-ages value differs from the sum of the age-class values.

    One aggregation per region-day gathers the all-ages value, the sum of the other classes and
    their NULL count for each measure; measures are then unpivoted.
    """
    rows = panel.select("reg", "cl_age90", "jour", *MEASURES).distinct()
    is_all = F.col("cl_age90") == ALL_AGES
    aggs = [F.count(F.when(is_all, 1)).alias("n_all"), F.count(F.when(~is_all, 1)).alias("n_parts")]
    for m in MEASURES:
        aggs += [
            F.max(F.when(is_all, F.col(m))).alias(f"total_{m}"),
            F.count(F.when(is_all & F.col(m).isNull(), 1)).alias(f"total_nulls_{m}"),
            F.sum(F.when(~is_all, F.col(m))).alias(f"parts_{m}"),
            F.count(F.when(~is_all & F.col(m).isNull(), 1)).alias(f"part_nulls_{m}"),
        ]
    per_day = rows.groupBy("reg", "jour").agg(*aggs).filter((F.col("n_all") > 0) & (F.col("n_parts") > 0))
    measures = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"total_{m}").cast("bigint").alias("total"),
                    F.col(f"parts_{m}").cast("bigint").alias("parts"),
                    ((F.col(f"total_nulls_{m}") == 0) & (F.col(f"part_nulls_{m}") == 0)).alias("complete"),
                )
                for m in MEASURES
            ]
        )
    )
    return (
        per_day.select("reg", "jour", measures.alias("m"))
        .filter(F.col("m.complete") & F.col("m.total").isNotNull() & (F.col("m.total") != F.col("m.parts")))
        .select("reg", "jour", "m.measure", "m.total", "m.parts", (F.col("m.total") - F.col("m.parts")).alias("diff"))
    )


def panel_row_problems(panel: DataFrame) -> F.Column:
    """Array of reasons a panel row is invalid (empty when valid)."""
    reasons = [F.when(~F.coalesce(F.col("cl_age90").isin(list(AGE_CLASSES)), F.lit(False)), F.lit("age_class"))]
    reasons += [F.when(F.coalesce(F.col(m) < 0, F.lit(False)), F.lit(f"negative_{m}")) for m in MEASURES]
    return F.filter(F.array(*reasons), lambda x: x.isNotNull())


def split_panel(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean distinct valid rows, invalid rows with their reasons)."""
    cols = ["reg", "cl_age90", "jour", *MEASURES]
    checked = panel.select(*cols, panel_row_problems(panel).alias("problems"))
    clean = checked.filter(F.size("problems") == 0).select(*cols).distinct()
    invalid = checked.filter(F.size("problems") > 0).withColumn("reason", F.array_join("problems", ","))
    return clean, invalid.drop("problems")


# --------------------------------------------------------------------------------------------
# Jobs on table folders
# --------------------------------------------------------------------------------------------


def _panel(spark, root):
    return read_table(spark, root, "hospital_by_age", ["reg", "cl_age90", "jour", *MEASURES])


def _incidence(spark, root):
    return read_table(spark, root, "regional_incidence", ["jour", "nom_reg", "num_reg", "incid_rea"])


def run_national_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily table (overwriting) and return it."""
    out = out or work_path(spark, "national_daily")
    national_daily(_panel(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_regional_daily(spark: SparkSession, root: str, regions: Sequence[str] | None = None) -> DataFrame:
    return regional_daily(_incidence(spark, root), regions)


def run_regional_stack_bands(spark: SparkSession, root: str) -> DataFrame:
    return regional_stack_bands(_incidence(spark, root))


def run_panel_consistency(spark: SparkSession, root: str) -> DataFrame:
    return panel_consistency(_panel(spark, root))


def run_load_epidemic_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write invalid rows to ``<out>/quarantine`` and the clean panel to ``<out>/panel``; return the panel."""
    out = out or work_path(spark, "epidemic_panel")
    clean, invalid = split_panel(_panel(spark, root))
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/panel")
    return spark.read.parquet(f"{out}/panel")


# --------------------------------------------------------------------------------------------
# SQL statements of the same results
# --------------------------------------------------------------------------------------------

def run_regional_rea_wide(spark: SparkSession, root: str) -> DataFrame:
    """Intensive-care patients by day, with a column for each named region."""
    panel = read_table(spark, root, "hospital_by_age", ["reg", "cl_age90", "jour", "rea"])
    return regional_rea_wide(panel, read_table(spark, root, "regional_incidence", ["num_reg", "nom_reg"]))


NATIONAL_DAILY_SQL = """
WITH d AS (SELECT DISTINCT reg, cl_age90, jour, hosp, rea, dc FROM hospital_by_age WHERE cl_age90 = 0),
s AS (SELECT jour, CAST(coalesce(sum(hosp), 0) AS BIGINT) AS hosp, CAST(coalesce(sum(rea), 0) AS BIGINT) AS rea,
             CAST(coalesce(sum(dc), 0) AS BIGINT) AS dc FROM d GROUP BY jour)
SELECT jour, hosp, rea, dc, CASE WHEN rea = 0 THEN NULL ELSE CAST(hosp AS DOUBLE) / rea END AS ratio FROM s
"""

REGIONAL_DAILY_SQL = """
WITH d AS (SELECT DISTINCT jour, num_reg, nom_reg, incid_rea FROM regional_incidence),
r AS (SELECT DISTINCT num_reg, nom_reg FROM d),
days AS (SELECT CAST(unnest(generate_series(min(jour), max(jour), INTERVAL 1 DAY)) AS DATE) AS jour FROM d)
SELECT r.num_reg, r.nom_reg, days.jour, d.incid_rea
FROM r CROSS JOIN days LEFT JOIN d ON d.num_reg = r.num_reg AND d.nom_reg = r.nom_reg AND d.jour = days.jour
"""

REGIONAL_STACK_BANDS_SQL = """
WITH d AS (SELECT DISTINCT jour, num_reg, nom_reg, incid_rea FROM regional_incidence),
v AS (SELECT jour, num_reg, nom_reg, CAST(coalesce(incid_rea, 0) AS BIGINT) AS value FROM d)
SELECT jour, num_reg, nom_reg, value,
       CAST(coalesce(sum(value) OVER (PARTITION BY jour ORDER BY num_reg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lower,
       CAST(coalesce(sum(value) OVER (PARTITION BY jour ORDER BY num_reg ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS upper
FROM v
"""

REGIONAL_REA_WIDE_SQL = """
WITH regions AS (SELECT DISTINCT num_reg, nom_reg FROM regional_incidence)
PIVOT (SELECT jour, nom_reg, rea FROM hospital_by_age LEFT JOIN regions ON num_reg = reg WHERE cl_age90 = 0)
ON nom_reg USING max(rea) GROUP BY jour
"""

PANEL_CONSISTENCY_SQL = """
WITH d AS (SELECT DISTINCT reg, cl_age90, jour, hosp, rea, dc FROM hospital_by_age),
long AS (
  SELECT reg, jour, cl_age90, 'hosp' AS measure, hosp AS v FROM d
  UNION ALL SELECT reg, jour, cl_age90, 'rea', rea FROM d
  UNION ALL SELECT reg, jour, cl_age90, 'dc', dc FROM d),
g AS (
  SELECT reg, jour, measure,
         count(*) FILTER (WHERE cl_age90 = 0) AS n_all, count(*) FILTER (WHERE cl_age90 <> 0) AS n_parts,
         count(*) FILTER (WHERE v IS NULL) AS n_null,
         max(v) FILTER (WHERE cl_age90 = 0) AS total, sum(v) FILTER (WHERE cl_age90 <> 0) AS parts
  FROM long GROUP BY reg, jour, measure)
SELECT reg, jour, measure, CAST(total AS BIGINT) AS total, CAST(parts AS BIGINT) AS parts, CAST(total - parts AS BIGINT) AS diff
FROM g WHERE n_all > 0 AND n_parts > 0 AND n_null = 0 AND total <> parts
"""

LOAD_EPIDEMIC_PANEL_SQL = """
SELECT DISTINCT reg, cl_age90, jour, hosp, rea, dc FROM hospital_by_age
WHERE cl_age90 IN (0, 9, 19, 29, 39, 49, 59, 69, 79, 89, 90)
  AND coalesce(hosp >= 0, true) AND coalesce(rea >= 0, true) AND coalesce(dc >= 0, true)
"""
