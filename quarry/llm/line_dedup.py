"""Drop lines that repeat across documents, by levelled sorted runs of line hashes.

Every batch of documents adds one sorted run of line hashes with, for each hash, the number of
documents that hold the line and the largest id among them. When a level has ``fanout`` runs, they
are merged into one run of the next level, so a store that took n batches has about
``fanout * log(n)`` runs. All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
NO_ID = -(2**63)  # rows without an id count as one document, the smallest
HASH = ["hash_1", "hash_2"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def key_hash(key: Column) -> Column:
    """128 bits of hash, so that no two keys of a corpus are likely to share them."""
    return F.struct(F.xxhash64(key).alias(HASH[0]), F.xxhash64(F.lit(1), key).alias(HASH[1]))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row (id, hash) for each document and line key of at least ``min_chars`` code points."""
    keys = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.explode(lines_of(F.col(text_col))).alias("line"),
    ).where(F.length("line") >= min_chars).select("id", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_chars).select("id", key_hash(F.col("key")).alias("h")).select("id", "h.*").distinct()


class LineRuns:
    """Store of line hashes in sorted runs below ``path``, a folder that the cluster shares."""

    def __init__(self, spark: SparkSession, path: str, fanout: int = 4):
        self.spark, self.path, self.fanout = spark, path, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def add(self, hashes: DataFrame) -> None:
        """Add the run of one batch, given as (id, hash) rows; no document may span two batches."""
        self._put(0, hashes.groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("id").alias("last_id")))

    def _put(self, level: int, run: DataFrame) -> None:
        path = f"{self.path}/level-{level}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions(*HASH).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._merge(self.levels[level]), []
            self._put(level + 1, merged)

    def _merge(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*runs).groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))

    def frequent(self, min_docs: int) -> DataFrame:
        """Hashes held by at least ``min_docs`` documents, with the largest id that holds them."""
        return self._merge([run for level in self.levels for run in level]).where(F.col("docs") >= min_docs).select(*HASH, "last_id")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = 4,
    fanout: int = 4,
) -> DataFrame:
    """Keep a line that many documents share only in the document with the largest id.

    A line counts if its key has at least ``min_chars`` code points, and repeats if at least
    ``min_docs`` documents hold it. Returns the input's rows and columns with the new text, and
    ``n_lines`` and ``n_dropped``. A null text is one empty line; a text that loses all its lines
    becomes empty. Rows that share an id count as one document, and so do rows without an id.
    The lookup of a line among its document's dropped lines is linear in their number.
    """
    spark = docs.sparkSession
    path = work_path(spark, "line-dedup")
    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch")
    line_hashes(docs, id_col, text_col, min_chars).select("*", batch).write.partitionBy("batch").parquet(f"{path}/lines", mode="overwrite")
    lines = spark.read.schema(f"id long, {HASH[0]} long, {HASH[1]} long, batch int").parquet(f"{path}/lines")
    runs = LineRuns(spark, f"{path}/runs", fanout)
    for n in range(batches):
        runs.add(lines.where(F.col("batch") == n))

    # Of the lines in frequent runs, all go but those of the last holder. An inner join can be split for a hot line.
    frequent = runs.frequent(min_docs)
    same = [F.col(f"l.{h}") == F.col(f"r.{h}") for h in HASH]
    gone = lines.alias("l").join(frequent.alias("r").hint("merge"), [*same, F.col("l.id") < F.col("r.last_id")]).select("l.*")
    gone = gone.groupBy("id").agg(F.collect_list(F.struct(*HASH)).alias("gone"))

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"))
    found = rows.join(gone, "id", "left").withColumn("lines", lines_of(F.col(f"row.{text_col}")))
    left = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("gone", key_hash(line_key(line))))
    )
    found = found.withColumn("left", left)
    passed = [F.array_join("left", "\n").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    n_lines = F.size("lines").cast("long")
    return found.select(*passed, n_lines.alias("n_lines"), (n_lines - F.size("left")).alias("n_dropped"))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept and dropped per document, with a digest of the remaining text."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
repeated AS (
  SELECT key, max(doc_id) AS last_id FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
  SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.last_id AS gone FROM keyed k LEFT JOIN repeated r ON k.key = r.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
