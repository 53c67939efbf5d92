"""Segmentation of observers by behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from musterbook.functions.text import has_text
from musterbook.plans.observations.responses import get_latest_versions
from musterbook.session import run_concurrently
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize

OBSERVER_FEATURES = ["log_duration", "finding_share", "note_share"]
MIN_RESPONSES = 5
# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITS = 4


def build_observer_features(observations: DataFrame) -> DataFrame:
    """Compute mean log duration, finding rate and note rate for each observer with enough timed responses."""
    duration = col("duration_min")
    return (
        get_latest_versions(observations.withColumn("has_notes", has_text("notes")))
        .filter(isnotnull("observer_id") & (duration > 0) & (duration < float("inf")))
        .groupBy("observer_id")
        .agg(
            F.count("*").alias("responses"),
            avg(log(duration)).alias("log_duration"),
            (count_if(col("at_risk_count") > 0) / F.count("*")).alias("finding_share"),
            (count_if("has_notes") / F.count("*")).alias("note_share"),
        )
        .filter(col("responses") >= MIN_RESPONSES)
    )


def observer_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster observers by behaviour to distinguish thorough visits from quick form-filling.

    Runs k-means on the standardised features and numbers the segments by ascending visit duration.
    """
    observers = materialize(
        build_observer_features(read_table(spark, data_dir, "observations"))
    )
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in OBSERVER_FEATURES]
    count, *stats = observers.agg(F.count("*"), *stat_exprs).first()
    if count == 0:
        return observers.withColumn("segment_no", lit(0))
    z_scores = [
        (col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(OBSERVER_FEATURES, stats)
    ]
    features_df = observers.withColumn("features", array_to_vector(array(*z_scores)))
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=50, tol=0.01) for seed in range(NUM_INITS)
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_numbers = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *observers.columns, get(segment_numbers, "prediction").alias("segment_no")
    )
