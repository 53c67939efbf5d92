"""Feed filters and version selection for responses. An edited response lands again under the same id."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when

from musterbook.functions.clock import instant
from musterbook.functions.weeks import week_of
from musterbook.layouts import OBSERVATION_FEEDS
from musterbook.operators.joins import first_per_key, last_per_key

FEEDS = list(OBSERVATION_FEEDS.values())
LEADER_WEEK_KEY = ["week_start", "employee_id"]


def get_latest_versions(observations: DataFrame) -> DataFrame:
    """Return the latest version of each response by landing time."""
    return last_per_key(observations, ["response_id"], "landed_at")


def get_first_versions(observations: DataFrame) -> DataFrame:
    """Return the first version of each response by landing time."""
    return first_per_key(observations, ["response_id"], "landed_at")


def filter_feed_rows(observations: DataFrame) -> DataFrame:
    """Filter to the two reported questionnaires and add ``feed`` and ``week_start`` columns."""
    questionnaire = col("questionnaire_id")
    feed = coalesce(
        *[
            when(questionnaire == feed_id, name)
            for feed_id, name in OBSERVATION_FEEDS.items()
        ]
    )
    feed_rows = observations.filter(questionnaire.isin(*OBSERVATION_FEEDS))
    return feed_rows.withColumns({"feed": feed, "week_start": week_of("observed_at")})


def filter_dated_feed_rows(observations: DataFrame) -> DataFrame:
    """Return the rows from :func:`filter_feed_rows` with a non-null ``observed_at``."""
    return filter_feed_rows(observations.filter(isnotnull("observed_at")))


def filter_attributed_rows(observations: DataFrame) -> DataFrame:
    """Return the rows from :func:`filter_dated_feed_rows` with an ``observer_id``, renamed to ``employee_id``."""
    with_observer = observations.filter(isnotnull("observer_id"))
    return filter_dated_feed_rows(with_observer).withColumnRenamed(
        "observer_id", "employee_id"
    )


def observed_between(first_week: date, last_week: date) -> Column:
    """Return an ``observed_at`` filter for an inclusive week range. Unlike a filter on the week, it can be pushed down."""
    observed_at = col("observed_at")
    return (observed_at >= instant(first_week)) & (
        observed_at < instant(last_week + timedelta(weeks=1))
    )


def feed_count_exprs() -> list[Column]:
    """Return one row count aggregate per feed, named ``paired`` and ``pandemic``."""
    return [count_if(col("feed") == feed).alias(feed) for feed in FEEDS]


def count_weekly_responses(observations: DataFrame) -> DataFrame:
    """Count rows per week, observer and feed. Pre-aggregating keeps high-volume observer ids from skewing joins."""
    return (
        filter_attributed_rows(observations)
        .groupBy(*LEADER_WEEK_KEY)
        .agg(*feed_count_exprs())
    )
