"""Table profiles: row count, and per column its type and number of non-missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quarry.sources import read_table

PROFILED_TABLES = (
    "vibration_ab",
    "vibration_c",
    "vibration_d",
    "programme_modes",
    "facilities",
    "hospital_stays",
    "stay_procedures",
    "stay_admissions",
    "outpatient_acts",
    "hospital_by_age",
    "regional_incidence",
    "article_pages",
)


def profile(name: str, df: DataFrame) -> DataFrame:
    """One aggregation pass: (table, column, type, rows, non_missing); NaN counts as missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        present = F.col(f.name).isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            present = present & ~F.isnan(f.name)
        aggs.append(F.count(F.when(present, 1)).alias(f"_n{len(aggs)}"))
    row = df.agg(*aggs)
    cols = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_n{i + 1}").alias("non_missing"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    return row.select(F.lit(name).alias("table"), "_rows", cols.alias("c")).select(
        "table", "c.column", "c.type", F.col("_rows").alias("rows"), "c.non_missing"
    )


def profile_tables(spark: SparkSession, root: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    out = None
    for t in tables:
        p = profile(t, read_table(spark, root, t))
        out = p if out is None else out.unionByName(p)
    return out


def run_profile_tables(spark: SparkSession, root: str) -> DataFrame:
    return profile_tables(spark, root)
