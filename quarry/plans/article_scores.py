"""Sentiment of article abstracts, of their sentences with a search word and of their summaries.

Models are the costly step, and articles share texts: an abstract found by two searches, a summary that is
the abstract itself. Each model therefore runs over a table of distinct texts, which is stored, and its
results are joined back by text. Equal texts so get equal scores, too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.articles import keyword_sentences
from quarry.plans.text_models import TextModel, generate_text, score_text


def distinct_texts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """text: every different text of the columns but NULL."""
    texts = rows.select(F.explode(F.array(*columns)).alias("text"))
    return texts.where("text IS NOT NULL").distinct()


def once(results: DataFrame, path: str) -> DataFrame:
    """Compute the results of a model now and keep them at ``path``, so that no later step runs it again."""
    results.write.mode("overwrite").parquet(path)
    return results.sparkSession.read.parquet(path)


def score_articles(
    articles: DataFrame, sentiment: TextModel, summarise: Callable[[], Callable[[np.ndarray], np.ndarray]], out: str, term: str = "kalo"
) -> DataFrame:
    """Write the score table of ``articles`` (link, title, type, journal, abstracts) to ``out/scores`` and return it.

    A score is the model's probability of its first label, and NULL where the text is NULL or only white
    space. ``group_sentences`` are the abstract's sentences that contain ``term`` in any case, NULL if there are
    none. Both models see every different text once; their results stay in ``out``.
    """
    found = keyword_sentences(articles, term, key="link", text="abstracts").select("link", F.col("sentences").alias("group_sentences"))
    summaries = once(generate_text(distinct_texts(articles, ["abstracts"]), "text", summarise, output="summary"), f"{out}/summaries")
    rows = articles.select("link", "title", "type", "journal", "abstracts").join(found, "link", "left")
    rows = rows.join(summaries.withColumnRenamed("text", "abstracts"), "abstracts", "left")

    texts = {"abstracts": "abstract_score", "group_sentences": "group_score", "summary": "summary_score"}
    scored = score_text(distinct_texts(rows, list(texts)).where(r"text RLIKE '(?U)\\S'"), "text", [sentiment])
    score = F.col(f"{sentiment.name}_prob_{sentiment.labels[0]}").cast("double").alias("score")
    scored = once(scored.select("text", score), f"{out}/text_scores")
    for text, name in texts.items():
        rows = rows.join(scored.select(F.col("text").alias(text), F.col("score").alias(name)), text, "left")
    columns = ["link", "title", "type", "journal", "abstracts", "group_sentences", "summary", *texts.values()]
    return once(rows.select(columns), f"{out}/scores")
