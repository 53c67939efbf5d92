"""Predict hazard classes from observer notes."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from musterbook.functions.clock import instant
from musterbook.functions.text import has_text
from musterbook.plans.observations.responses import get_latest_versions
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize

# Words are hashed into this many features, so the model's size does not grow with the vocabulary.
WORD_BUCKETS = 1 << 15


def train_hazard_model(train_df: DataFrame) -> PipelineModel:
    """Train a naive Bayes pipeline that adds ``predicted_hazard`` to rows with ``notes``.

    Term frequencies are binary, so repeated words in a pasted paragraph cannot dominate a note.
    """
    label_indexer = StringIndexer(inputCol="hazard", outputCol="label").fit(train_df)
    stages = [
        RegexTokenizer(
            inputCol="notes", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_hazard",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def hazard_note_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 26)
) -> DataFrame:
    """Train on labelled notes that landed before ``cutoff`` and predict a hazard class for every later note."""
    responses = get_latest_versions(read_table(spark, data_dir, "observations"))
    notes_df = materialize(
        responses.filter(has_text("notes")).select(
            "response_id", "hazard", "notes", "landed_at"
        )
    )
    is_before_cutoff = col("landed_at") < instant(cutoff)
    train_df = notes_df.filter(is_before_cutoff & isnotnull("hazard"))
    test_df = notes_df.filter(~is_before_cutoff)
    if train_df.isEmpty():
        predictions = test_df.withColumn("predicted_hazard", lit(None).cast("string"))
    else:
        predictions = train_hazard_model(train_df).transform(test_df)
    return predictions.select("response_id", "hazard", "predicted_hazard")
