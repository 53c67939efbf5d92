"""Approximate aggregates from sketches that are built per task and merged. Their size is fixed at any weekly volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
)

from musterbook.functions.clock import seconds_between
from musterbook.functions.weeks import week_of
from musterbook.plans.observations.responses import (
    filter_dated_feed_rows,
    get_first_versions,
)
from musterbook.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the frequency error is under 0.2% of all rows.
MAX_TRACKED_OBSERVERS = 2000
# Halfway between the share that must be reported, 2%, and the share that must not, 1%.
HEAVY_HITTER_THRESHOLD = 0.015


def approx_active_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct observers and workers per feed and week, plus rolling four-week and cumulative workers.

    The rolling and cumulative estimates merge the weekly sketches instead of rescanning the rows.
    """
    weekly_sketches = (
        filter_dated_feed_rows(read_table(spark, data_dir, "observations"))
        .groupBy("feed", "week_start")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(
                hll_sketch_agg("observer_id", DISTINCT_PRECISION)
            ).alias("observers"),
            hll_sketch_agg("worker_id", DISTINCT_PRECISION).alias("sketch"),
        )
    )
    feed_window = Window.partitionBy("feed").orderBy(unix_date("week_start"))
    return weekly_sketches.withColumns(
        {
            "workers": hll_sketch_estimate("sketch"),
            "workers_4w": hll_sketch_estimate(
                hll_union_agg("sketch").over(feed_window.rangeBetween(-21, 0))
            ),
            "workers_to_date": hll_sketch_estimate(
                hll_union_agg("sketch").over(feed_window)
            ),
        }
    ).drop("sketch")


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 latency in hours from observation to first landing, by feed and week."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    delay_hours = seconds_between("observed_at", "landed_at").cast("double") / 3600
    estimates = percentile_approx(
        delay_hours, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        filter_dated_feed_rows(
            get_first_versions(read_table(spark, data_dir, "observations"))
        )
        .groupBy("feed", "week_start")
        .agg(
            count("*").alias("responses"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)]
        )
    )


def approx_heavy_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's heavy-hitter observer ids, such as an account left signed in on a kiosk.

    Every id with at least 2% of a week's rows is included, and none with under 1%.
    """
    top_observers = call_function(
        "approx_top_k", col("observer_id"), lit(100), lit(MAX_TRACKED_OBSERVERS)
    )
    return (
        read_table(spark, data_dir, "observations")
        .filter(isnotnull("observer_id") & isnotnull("observed_at"))
        .groupBy(week_of("observed_at").alias("week_start"))
        .agg(count("*").alias("week_rows"), top_observers.alias("busiest"))
        .select(
            "week_start",
            "week_rows",
            inline("busiest").alias("observer_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= HEAVY_HITTER_THRESHOLD * col("week_rows"))
        .select("week_start", "observer_id", "week_rows", "estimated_rows")
    )
