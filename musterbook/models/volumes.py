"""Response volume models per site: a nowcast of final weekly counts and a daily forecast.

Both models pool shared parameters across sites and keep only a few statistics per site, so
training is one aggregation regardless of the number of sites.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    median,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from musterbook.functions.weeks import OPEN_WEEKS, is_closed, week_of, weeks_after
from musterbook.plans.observations.responses import (
    filter_dated_feed_rows,
    get_first_versions,
    get_latest_versions,
)
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize

# Prior strength: at this many responses, the site and company weekday distributions have equal weight.
WEEKDAY_PRIOR = 300


def open_week_nowcast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 26)
) -> DataFrame:
    """Predict each site's final weekly count, including late-arriving responses, as of the end of the week.

    Late arrivals are estimated as the company-wide late ratio times the site's average volume. This is
    more stable than scaling up the week's own count, which is low precisely when many responses are late.
    """
    weekly_counts = materialize(
        filter_dated_feed_rows(
            get_first_versions(read_table(spark, data_dir, "observations"))
        )
        .filter(isnotnull("site"))
        .groupBy("site", "week_start")
        .agg(
            count_if(weeks_after("week_start", "landed_at") < 1).alias("landed_count"),
            count_if(~is_closed("week_start", "landed_at")).alias("closed_count"),
        )
    )
    landed = col("landed_count")
    # Train only on weeks that had closed by the end of the first predicted week.
    closed_weeks = weekly_counts.filter(
        col("week_start") <= cutoff - timedelta(weeks=OPEN_WEEKS - 1)
    )
    late_ratio = closed_weeks.agg(
        try_divide(F.sum(col("closed_count") - landed), F.sum(landed))
    ).scalar()
    site_history = closed_weeks.groupBy("site").agg(
        F.sum(landed).alias("landed_before"), F.count("*").alias("weeks_before")
    )
    avg_volume = (zeroifnull("landed_before") + landed) / (
        zeroifnull("weeks_before") + 1
    )
    return (
        weekly_counts.filter((col("week_start") >= cutoff) & (landed > 0))
        .join(site_history, "site", "left")
        .select(
            *weekly_counts.columns,
            (landed + zeroifnull(late_ratio) * avg_volume).alias("predicted_count")
        )
    )


def site_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 9, 25),
    cutoff: date = date(2024, 3, 11),
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast each site's daily response count starting at ``cutoff``.

    Each site gets its share of the company's median weekly volume, which is robust to holidays. That is
    split by the site's weekday distribution, shrunk toward the company's when the site has little history.
    """
    daily_counts = materialize(
        filter_dated_feed_rows(
            get_latest_versions(read_table(spark, data_dir, "observations"))
        )
        .filter(isnotnull("site"))
        .groupBy("site", col("observed_at").cast("date").alias("forecast_date"))
        .agg(F.count("*").alias("actual_count"))
    )
    day = col("forecast_date")
    count = col("actual_count")
    history = daily_counts.filter((day >= first_day) & (day < cutoff))
    weekday_totals = array(
        *[
            F.sum(when(F.weekday(day) == weekday, count).otherwise(0))
            for weekday in range(7)
        ]
    )
    company_totals = history.agg(
        struct(F.sum(count).alias("total"), weekday_totals.alias("by_weekday"))
    ).scalar()
    weekly_median = (
        history.groupBy(week_of(day))
        .agg(F.sum(count).alias("total"))
        .agg(median("total"))
        .scalar()
    )

    company_share = get("company.by_weekday", F.weekday(day)) / col("company.total")
    day_share = (get("by_weekday", F.weekday(day)) + WEEKDAY_PRIOR * company_share) / (
        col("total") + WEEKDAY_PRIOR
    )
    predicted = weekly_median * col("total") / col("company.total") * day_share
    return (
        history.groupBy("site")
        .agg(F.sum(count).alias("total"), weekday_totals.alias("by_weekday"))
        .withColumn(
            "forecast_date",
            explode(
                lit([cutoff + timedelta(days=offset) for offset in range(days_ahead)])
            ),
        )
        .join(daily_counts.filter(day >= cutoff), ["site", "forecast_date"], "left")
        .withColumn("company", company_totals)
        .select(
            "site",
            day,
            zeroifnull(count).alias("actual_count"),
            predicted.alias("predicted_count"),
        )
    )
