"""Predict the probability that a leader misses a weekly quota, using data available at the start of the week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    unix_date,
    zeroifnull,
)

from musterbook.functions.weeks import week_of
from musterbook.plans.observations.responses import (
    LEADER_WEEK_KEY,
    filter_attributed_rows,
)
from musterbook.plans.roster.listings import aggregate_leader_weeks
from musterbook.sources.tables import read_tables
from musterbook.workspace import materialize

RECENT_WEEKS = 4


def build_risk_features(roster: DataFrame, observations: DataFrame) -> DataFrame:
    """Build ``features`` for each leader-week with a known ``missed`` label, using only its quota and prior weeks."""
    # Count responses in the week they landed, so late-arriving data cannot leak into the features.
    landed_counts = (
        filter_attributed_rows(observations)
        .groupBy("employee_id", "response_id")
        .agg(week_of(F.min("landed_at")).alias("week_start"))
        .groupBy(*LEADER_WEEK_KEY)
        .agg(count("*").alias("landed"))
    )
    leader_weeks = (
        aggregate_leader_weeks(roster)
        .withColumn("missed", (~col("met")).cast("int"))
        .join(landed_counts, LEADER_WEEK_KEY, "full")
    )
    leader_window = Window.partitionBy("employee_id").orderBy(unix_date("week_start"))
    quota = greatest(zeroifnull("quota"), lit(0))

    def window_sum(value: Column, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(value).over(window))

    features = [log1p(quota)]
    for start_offset in (Window.unboundedPreceding, -7 * RECENT_WEEKS, -7):
        lookback = leader_window.rangeBetween(start_offset, -7)
        miss_odds = (window_sum(col("missed"), lookback) + 1) / (
            window_sum(1 - col("missed"), lookback) + 1
        )
        quota_attainment = (window_sum(col("landed"), lookback) + 1) / (
            window_sum(quota, lookback) + 1
        )
        features += [log(miss_odds), log(quota_attainment)]
    return leader_weeks.select(
        *LEADER_WEEK_KEY, "missed", array(*features).alias("features")
    ).filter(isnotnull("missed"))


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``train_df`` and return the miss probability as an expression over ``features``.

    Unlike ``model.transform``, the expression stays in whole-stage codegen and does not serialize the model to tasks.
    """
    row_count, miss_count = train_df.agg(
        count("*"), count_if(col("missed") == 1)
    ).first()
    if miss_count in (0, row_count):
        return lit((miss_count + 1) / (row_count + 2))
    estimator = LogisticRegression(
        labelCol="missed", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def noncompliance_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 26)
) -> DataFrame:
    """Predict which leaders will miss their weekly quota, so that they can be reminded in time.

    Uses logistic regression on each leader's miss history and quota attainment: all-time, recent and last week.
    """
    features_df = materialize(
        build_risk_features(
            *read_tables(spark, data_dir, "leader_roster", "observations")
        )
    )
    train_df = features_df.filter(col("week_start") < cutoff)
    scoring_df = features_df.filter(col("week_start") >= cutoff)
    return scoring_df.select(
        *LEADER_WEEK_KEY, "missed", fit_risk_model(train_df).alias("risk")
    )
