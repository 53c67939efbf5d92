"""Observation coverage, follow-ups, hazard rankings and audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lag,
    least,
    lit,
    struct,
    upper,
    when,
    xxhash64,
)

from musterbook.functions.weeks import month_of
from musterbook.operators.joins import skew_join
from musterbook.operators.ordering import top_n_per_group, with_lag
from musterbook.plans.observations.responses import (
    filter_dated_feed_rows,
    filter_feed_rows,
    get_latest_versions,
)
from musterbook.sources.tables import read_table, read_tables
from musterbook.workspace import materialize


def worker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how recently each employee was observed, including employees never observed."""
    links, observations = read_tables(spark, data_dir, "org_link", "observations")
    visits = filter_dated_feed_rows(get_latest_versions(observations)).filter(
        isnotnull("worker_id")
    )
    # Each worker's observers are aggregated into one row with a null day, so the window sorts only one row per day.
    daily_stats = (
        visits.withColumn("day", col("observed_at").cast("date"))
        .groupingSets(
            [["worker_id", "day"], ["worker_id", "observer_id"]],
            "worker_id",
            "day",
            "observer_id",
        )
        .agg(count("*").alias("visits"), F.max("observed_at").alias("last"))
        .groupBy("worker_id", "day")
        .agg(
            F.sum("visits").alias("visits"),
            count("observer_id").alias("observers"),
            F.max("last").alias("last"),
        )
    )
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("worker_id").orderBy("day"))
    )
    coverage = (
        daily_stats.withColumn("gap", coalesce(gap_days, when(col("visits") > 1, 0)))
        .groupBy(col("worker_id").alias("employee_id"))
        .agg(
            F.max("visits").alias("times_observed"),
            F.max("observers").alias("observers"),
            F.max("last").alias("last_observed_at"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    employees = links.filter(isnotnull("employee_id")).select("employee_id").distinct()
    return employees.join(coverage, "employee_id", "left").fillna(
        0, ["times_observed", "observers"]
    )


def follow_up_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each response that requests a follow-up with the time and result of the worker's next observation.

    If there is no later response, the ``next_`` columns are null and the follow-up is still outstanding.
    """
    visit_cols = ["response_id", "observed_at", "at_risk_count"]
    responses = get_latest_versions(
        read_table(spark, data_dir, "observations").withColumn(
            "asks", upper("follow_up") == "Y"
        )
    )
    visits = responses.dropna(subset=["worker_id", "observed_at"]).select(
        "worker_id", "asks", *visit_cols
    )
    visits = materialize(visits).withColumn("visit", struct(*visit_cols))
    latest_first = [desc("observed_at"), desc("response_id")]
    return (
        with_lag(visits, ["worker_id"], latest_first, "visit", "next")
        .filter("asks")
        .select(
            "worker_id",
            *visit_cols,
            *[col("next")[name].alias(f"next_{name}") for name in visit_cols],
        )
        .withColumn(
            "days_until",
            datediff(
                col("next_observed_at").cast("date"), col("observed_at").cast("date")
            ),
        )
    )


def site_top_hazards(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Rank the hazard classes with the most at-risk findings for each site and month."""
    responses = get_latest_versions(read_table(spark, data_dir, "observations")).dropna(
        subset=["site", "observed_at"]
    )
    group_cols = ["site", "month_start"]
    hazards = (
        responses.filter((col("hazard") != "none") & (col("at_risk_count") > 0))
        .groupBy("site", month_of("observed_at").alias("month_start"), "hazard")
        .agg(count("*").alias("responses"), F.sum("at_risk_count").alias("findings"))
    )
    totals = hazards.groupBy(*group_cols).agg(F.sum("findings").alias("all_findings"))
    return (
        top_n_per_group(
            hazards, group_cols, [desc("findings"), "hazard"], top, "hazard_rank"
        )
        .join(totals, group_cols)
        .withColumn("finding_share", col("findings") / col("all_findings"))
        .select(
            *group_cols,
            "hazard_rank",
            "hazard",
            "responses",
            "findings",
            "finding_share",
        )
    )


def observation_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 10, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of responses, stratified by feed and site, with sample weights.

    Sampling uses a hash of the response id, so it is unaffected by row order, duplicates and task retries.
    """
    stratum_cols = ["feed", "site"]
    responses = filter_feed_rows(
        get_latest_versions(read_table(spark, data_dir, "observations"))
    ).select("response_id", *stratum_cols)
    stratum_sizes = responses.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    hash_order = [xxhash64(lit(seed), "response_id"), "response_id"]
    sample = top_n_per_group(
        responses, stratum_cols, hash_order, per_stratum, "draw"
    ).drop("draw")
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return skew_join(sample, stratum_sizes, stratum_cols, nulls_match=True).withColumn(
        "sample_weight", weight
    )
