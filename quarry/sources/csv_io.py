"""CSV readers and writers with declared schemas, as used to hand tables between stages.

Writing uses a header, no index column, RFC 4180 quote doubling and full-precision timestamps;
reading binds the declared schema and allows quoted multi-line fields. NULL is written as the
marker \\N (as PostgreSQL COPY and Hive do) and empty text as a quoted empty field (""), so the
two stay distinct through a round trip. A text of backslashes and an N gets one more backslash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV files."""
    df = df.select([F.regexp_replace(f"`{c}`", r"^(\\+N)\z", r"\\$1").alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Read header CSV with a declared schema (every column text when no schema is given).

    Extra ``options`` cover other dialects, e.g. ``sep=';'`` and ``encoding='ISO-8859-1'``.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    return df.select([F.regexp_replace(f"`{c}`", r"^\\(\\+N)\z", "$1").alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])


def run_export_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write article_pages as CSV and read it back with the table's own schema."""
    from quarry.session import work_path
    from quarry.sources.tables import read_table

    out = out or work_path(spark, "csv_export")
    table = read_table(spark, root, "article_pages")
    write_csv(table, out)
    return read_csv(spark, out, table.schema)


# The round trip returns exactly the source table.
EXPORT_CSV_ROUNDTRIP_SQL = "SELECT page_id, url, fetched_at, status, html FROM article_pages"
