"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Every stage takes (spark, docs, folder of tables) and works on all that the one before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import add_decoded, add_token_ids, multilingual_ranks
from quarry.llm.contamination import drop_contaminated
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.toxicity import add_toxicity, train_toxicity
from quarry.session import work_path
from quarry.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones among them, finds clean.

    Null and empty texts are clean.
    """
    model = train_toxicity(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))
    return add_toxicity(docs.select(F.struct("*").alias("row")), model, "row.text").where("score < 0.5").select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the long lines that many of them share; ``n_chars`` follows if there is one.

    A null text becomes empty.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    left = drop_repeated_lines(docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *others).alias("others")))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[own.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    ranks = multilingual_ranks()
    coded = add_decoded(add_token_ids(docs.select("doc_id", "text"), ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("encoding", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is a table in the work folder."""
    docs = read_table(spark, root, "documents")
    path = work_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
