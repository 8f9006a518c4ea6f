"""Every operator on nulls, empty and very long texts, repeated rows, clashing column names and no rows."""

import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    byte_pairs, contamination, language, line_dedup, main_text, near_duplicates, quality, shards, token_counts, toxicity,
)

LONG = "word after word of one long line, " * 6000 + "x" * 60000
ROWS = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, LONG), (None, "no id here"), (None, None), (5, "\n \n"), (6, "é ß \x0b z")]
CLASHES = ["value", "record", "added", "id", "key_1", "bucket", "seed", "words", "root", "row", "lines", "gone", "tie", "position", "h", "n"]


def sharded(docs, path):
    return shards.assign_shards(docs, path).select("record.*", "shard", "slot")


OPERATORS = {
    "quality": lambda d, _: quality.add_quality(d, quality.language_profiles(d)),
    "main_text": lambda d, _: main_text.add_main_text(d, main_text.learn_scores(main_text.labelled_pages(d, "text")), "text", "main"),
    "toxicity": lambda d, _: toxicity.add_toxicity(d, toxicity.train_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")))),
    "near_duplicates": lambda d, _: near_duplicates.near_duplicates(d),
    "token_counts": lambda d, _: token_counts.add_token_counts(d, byte_pairs.multilingual_ranks()),
    "line_dedup": lambda d, _: line_dedup.drop_repeated_lines(d, batches=2),
    "language": lambda d, _: language.add_language(d, language.fit_language_filters(d)),
    "byte_pairs": lambda d, _: byte_pairs.add_decoded(byte_pairs.add_token_ids(d, byte_pairs.multilingual_ranks()), byte_pairs.multilingual_ranks()),
    "shards": sharded,
    "contamination": lambda d, _: contamination.drop_contaminated(d, d.select(F.col("doc_id").alias("item_id"), F.lit("too short").alias("text"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_pass_through(spark, scratch_dir, name):
    docs = spark.createDataFrame([(*row, "en") for row in ROWS], "doc_id long, text string, lang string")
    docs = docs.select("*", *[F.lit("own").alias(c) for c in CLASHES])
    found = OPERATORS[name](docs, f"{scratch_dir}/full")
    rows = found.collect()
    assert len(rows) == len(ROWS)
    if name != "near_duplicates":
        assert set(docs.columns) <= set(found.columns)
        kept = [c for c in CLASHES if name != "byte_pairs" or c != "decoded"]
        assert all(row[c] == "own" for row in rows for c in kept)
    assert OPERATORS[name](docs.limit(0), f"{scratch_dir}/none").collect() == []
