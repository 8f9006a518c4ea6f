"""Text models on Spark ML: a binary text-quality classifier trained on labelled documents.

Features come from the text only: Unicode word tokens, hashed term frequencies and IDF weights,
into a logistic regression. Training uses the 'train' side of a seeded hash split of the labelled
documents; every document, labelled or not, is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sampling import split_train_valid
from quarry.session import work_path
from quarry.sources import read_table


def text_classifier(text: str = "text", label: str = "label", features: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=r"(?U)\W+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features),
            IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
            LogisticRegression(featuresCol="_features", labelCol=label, maxIter=50, regParam=0.01),
        ]
    )


def labelled_split(docs: DataFrame, labels: DataFrame, target: str, seed: int = 2020) -> DataFrame:
    """Labelled documents (doc_id, text, label, split) with an 80/20 seeded split."""
    labelled = docs.join(labels.select("doc_id", F.col(target).cast("double").alias("label")), "doc_id").filter(
        F.col("label").isNotNull()
    )
    splits = split_train_valid(labelled.select("doc_id"), "doc_id", 0.2, seed)
    return labelled.join(splits, "doc_id").withColumn("text", F.coalesce("text", F.lit("")))


def fit_text_quality(docs: DataFrame, labels: DataFrame, seed: int = 2020) -> PipelineModel:
    train = labelled_split(docs, labels, "quality", seed).filter(F.col("split") == "train")
    return text_classifier().fit(train)


def score_quality(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """doc_id, quality_prob (probability of class 1), quality_pred (prob >= 0.5); NULL text scores as ''."""
    scored = model.transform(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    prob = F.get(vector_to_array("probability"), 1)
    return scored.select("doc_id", prob.alias("quality_prob"), (prob >= 0.5).cast("int").alias("quality_pred"))


def run_text_quality_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit, save the model to ``out/model``, write predictions to ``out/predictions`` and return them."""
    out = out or work_path(spark, "text_quality")
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "quality"])
    model = fit_text_quality(docs, labels)
    model.write().overwrite().save(f"{out}/model")
    score_quality(model, docs).write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def run_split_train_valid(spark: SparkSession, root: str) -> DataFrame:
    return split_train_valid(read_table(spark, root, "documents", ["doc_id"]), "doc_id", 0.2, 2020)


def run_assign_batches(spark: SparkSession, root: str) -> DataFrame:
    from quarry.operators.sampling import assign_batches

    splits = split_train_valid(read_table(spark, root, "documents", ["doc_id"]), "doc_id", 0.2, 2020)
    return assign_batches(splits, "doc_id", size=32, seed=2020, epoch=0)
