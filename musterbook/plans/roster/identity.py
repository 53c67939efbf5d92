"""Roster identity checks: recover missing employee ids and audit supervisors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    trim,
    when,
)

from musterbook.functions.text import normalize_name, user_key
from musterbook.operators.edit_distance import pairs_within_two_edits
from musterbook.operators.joins import first_per_key, skew_join
from musterbook.plans.org.people import extract_people
from musterbook.plans.roster.listings import filter_employee_rows
from musterbook.sources.tables import read_table, read_tables
from musterbook.workspace import materialize


def roster_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ids for roster rows that lack one by fuzzy matching names within the same unit.

    The maximum edit distance is two. An id is suggested only if it is the unique closest match.
    """
    join_keys = ["unit_id", "name_key"]
    names_df = materialize(
        read_table(spark, data_dir, "leader_roster")
        .withColumn("name_key", trim(normalize_name()))
        .filter(col("name_key") != "")
        .groupBy(*join_keys, "employee_id")
        .agg(count("*").alias("row_count"))
    )
    missing_id_df = names_df.filter(isnull("employee_id")).drop("employee_id")
    known_id_df = names_df.filter(isnotnull("employee_id")).drop("row_count")
    matches_df = pairs_within_two_edits(
        missing_id_df.select(*join_keys),
        known_id_df.select(*join_keys).distinct(),
        ["unit_id"],
        "name_key",
    )
    candidates_df = (
        skew_join(
            matches_df.select("b.*", col("a.name_key").alias("orphan"), "edits"),
            known_id_df,
            join_keys,
            "inner",
        )
        .groupBy("unit_id", col("orphan").alias("name_key"), "edits")
        .agg(
            count_distinct("employee_id").alias("candidates"),
            F.min("employee_id").alias("employee_id"),
        )
    )
    return (
        missing_id_df.join(
            first_per_key(candidates_df, join_keys, "edits"), join_keys, "left"
        )
        .fillna(0, ["candidates"])
        .withColumn("employee_id", when(col("candidates") == 1, col("employee_id")))
    )


def roster_supervisor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the supervisor named on each leader's latest roster against the org sheet."""
    roster, links, org_df = read_tables(
        spark, data_dir, "leader_roster", "org_link", "org_flat"
    )
    latest_week = F.max("week_start").alias("week_start")
    reported_df = (
        filter_employee_rows(roster)
        .groupBy("employee_id", "direct_supervisor")
        .agg(latest_week)
    )
    current_df = skew_join(
        reported_df,
        reported_df.groupBy("employee_id").agg(latest_week),
        ["employee_id", "week_start"],
        "semi",
    )

    people_df = extract_people(org_df)
    accounts_df = links.select("employee_id", user_key().alias("user_key"))
    linked_df = skew_join(
        accounts_df,
        people_df.select("user_key", "row_ord", "supervisor_key"),
        ["user_key"],
        "inner",
    )
    supervisors_df = people_df.select(
        col("user_key").alias("supervisor_key"),
        col("full_name").alias("org_supervisor"),
    )
    expected_df = skew_join(
        first_per_key(linked_df, ["employee_id"], "row_ord"),
        supervisors_df,
        ["supervisor_key"],
    )

    names_match = normalize_name("org_supervisor") == normalize_name(
        "direct_supervisor"
    )
    status = (
        when(isnull("row_ord"), "not_in_org")
        .when(names_match.isNull(), "no_supervisor")
        .when(names_match, "agree")
        .otherwise("differ")
    )
    return skew_join(current_df, expected_df, ["employee_id"]).select(
        *current_df.columns, "org_supervisor", status.alias("status")
    )
