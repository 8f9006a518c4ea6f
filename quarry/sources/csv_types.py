"""Column types found from the values of CSV files without a declared schema, and what a type would change.

Spark's own inference turns a code like 010000005 into a number without a word. Here every column gets a
summary of counts in one pass. Summaries of parts add up, so tasks work alone, and the type follows
from the sums. The report then says how many values would lose their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.csv_io import read_csv, write_csv
from quarry.sources.tables import read_table

CLAIMS_TABLES = ("hospital_stays", "stay_procedures", "stay_admissions", "outpatient_acts", "facilities")


def column_types(texts: DataFrame) -> DataFrame:
    """column, type, rows, filled and changed of every column of ``texts``, all of whose columns are text.

    NULL and empty texts are missing. The type is 'bigint' if all values are whole numbers of 64 bits,
    'double' if all are decimal numbers, else 'string', as for a column without values. ``changed`` counts
    values of a 'bigint' column that are not written as their number is.
    """
    summaries = []
    for name in texts.columns:
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        number = F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))
        decimal = F.when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), value)
        changed = F.count(F.when(number.cast("string") != value, 1))
        counts = {"filled": F.count(value), "whole": F.count(number), "decimal": F.count(decimal), "altered": changed}
        summaries.append(F.struct(F.lit(name).alias("column"), *[count.alias(k) for k, count in counts.items()]))
    found = texts.agg(F.count(F.lit(1)).alias("rows"), F.array(*summaries).alias("columns")).select("rows", F.inline("columns"))
    kind = F.when(F.col("filled") == 0, "string").when(F.col("whole") == F.col("filled"), "bigint")
    kind = kind.when(F.col("decimal") == F.col("filled"), "double").otherwise("string")
    changed = F.when(kind == "bigint", F.col("altered")).otherwise(0)
    return found.select("column", kind.alias("type"), "rows", "filled", changed.alias("changed"))


def read_csv_inferred(spark: SparkSession, path: str, keep: Sequence[str] = (), **options) -> tuple[DataFrame, DataFrame]:
    """The CSV table with inferred column types, and its report by ``column_types``.

    Columns named in ``keep`` stay text, for codes that the report shows as changed.
    """
    texts = read_csv(spark, path, **options)
    report = column_types(texts)
    types = {row["column"]: row["type"] for row in report.collect()}  # a row for each column
    typed = [F.nullif(F.col(f"`{c}`"), F.lit("")).cast("string" if c in keep else types[c]).alias(c) for c in texts.columns]
    return texts.select(typed), report


def run_load_claims_inferred(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the claims tables below ``root`` as CSV files to ``out`` and report the types found in them."""
    out = out or work_path(spark, "claims_csv")
    report = None
    for name in CLAIMS_TABLES:
        write_csv(read_table(spark, root, name), f"{out}/{name}")
        found = column_types(read_csv(spark, f"{out}/{name}")).select(F.lit(name).alias("table"), "*")
        report = found if report is None else report.union(found)
    return report


_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", name AS \"column\", value FROM (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM {name}) "
    "ON COLUMNS(*) INTO NAME name VALUE value)"
    for name in CLAIMS_TABLES
)

LOAD_CLAIMS_INFERRED_SQL = f"""
WITH v AS (SELECT "table", "column", nullif(value, '') AS value FROM ({_VALUES})),
t AS (SELECT "table", "column", count(*) AS rows, count(value) AS filled,
             bool_and(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL) FILTER (WHERE value IS NOT NULL) AS whole,
             bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) AS decimal,
             count(*) FILTER (WHERE CAST(try_cast(value AS BIGINT) AS VARCHAR) <> value) AS altered
      FROM v GROUP BY ALL)
SELECT "table", "column", CASE WHEN whole THEN 'bigint' WHEN decimal THEN 'double' ELSE 'string' END AS type,
       rows, filled, CASE WHEN whole THEN altered ELSE 0 END AS changed
FROM t
"""
