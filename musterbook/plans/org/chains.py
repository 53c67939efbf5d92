"""Reporting chain analysis at any depth, tolerant of cycles and unknown supervisors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
    zip_with,
)

from musterbook.operators import forest
from musterbook.operators.ancestors import find_lowest_common_ancestors
from musterbook.operators.joins import skew_join
from musterbook.plans.observations.responses import (
    FEEDS,
    feed_count_exprs,
    filter_feed_rows,
    get_latest_versions,
)
from musterbook.plans.org.people import (
    map_employees_to_accounts,
    extract_people,
    build_reporting_edges,
)
from musterbook.session import run_concurrently
from musterbook.sources.tables import read_table, read_tables


def org_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table of each person and all their managers, for roll-ups and access rules."""
    people = extract_people(read_table(spark, data_dir, "org_flat"))
    closure = forest.build_ancestor_paths(build_reporting_edges(people)).select(
        col("node").alias("user_key"), posexplode("path").alias("steps", "ancestor_key")
    )
    ancestor_names = people.select(
        col("user_key").alias("ancestor_key"), col("full_name").alias("ancestor_name")
    )
    enriched = skew_join(
        closure.filter(col("steps") > 0), ancestor_names, ["ancestor_key"]
    )
    return enriched.select("user_key", "ancestor_key", "steps", "ancestor_name")


def org_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every reporting chain for cycles, broken links and incorrect ``org_level`` values."""
    people = extract_people(read_table(spark, data_dir, "org_flat"))
    chains = forest.find_roots(build_reporting_edges(people)).toDF(
        "user_key", "top_key", "chain_depth", "loop"
    )
    roots = (
        people.filter(isnull("supervisor_key"))
        .select("user_key", lit(True))
        .toDF("top_key", "rooted")
    )
    status = (
        when(isnotnull("loop"), "in_loop")
        .when(isnull("top_key"), "under_loop")
        .when(col("rooted"), "rooted")
        .otherwise("broken")
    )
    level_ok = coalesce(
        col("rooted") & (col("org_level") == col("chain_depth")), lit(False)
    )
    return skew_join(
        chains.join(people.select("user_key", "org_level"), "user_key"),
        roots,
        ["top_key"],
    ).select(
        "user_key",
        status.alias("status"),
        "top_key",
        "chain_depth",
        "org_level",
        level_ok.alias("level_ok"),
    )


def org_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and response counts over each person's subtree, including that person."""
    sheet, links, observations = read_tables(
        spark, data_dir, "org_flat", "org_link", "observations"
    )
    people = extract_people(sheet)
    counts = (
        filter_feed_rows(get_latest_versions(observations))
        .groupBy(col("observer_id").alias("employee_id"))
        .agg(*feed_count_exprs())
        .join(map_employees_to_accounts(links, people), "employee_id")
        .groupBy("user_key")
        .agg(*[F.sum(feed).alias(feed) for feed in FEEDS])
    )
    nodes = (
        people.join(counts, "user_key", "left")
        .fillna(0, FEEDS)
        .withColumn("team_size", lit(1).cast("bigint"))
    )
    measures = ["team_size", *FEEDS]
    subtree_totals = forest.aggregate_subtrees(
        build_reporting_edges(nodes, *measures), measures
    )
    supervised = people.filter(col("supervisor_key") != col("user_key"))
    direct_report_counts = supervised.groupBy(
        col("supervisor_key").alias("node")
    ).count()
    return subtree_totals.join(direct_report_counts, "node", "left").select(
        col("node").alias("user_key"),
        zeroifnull("count").alias("direct_reports"),
        *measures
    )


def org_reporting_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose reporting chain changed at any level between two snapshots."""

    def load_chains(table: str) -> DataFrame:
        paths = forest.build_ancestor_paths(
            build_reporting_edges(extract_people(read_table(spark, data_dir, table)))
        )
        return paths.select("node", F.slice("path", 2, size("path")))

    old, new = run_concurrently(spark, load_chains, ["org_previous", "org_flat"])
    joined = old.toDF("user_key", "old_chain").join(
        new.toDF("user_key", "new_chain"), "user_key"
    )
    position_matches = zip_with(
        "old_chain", "new_chain", lambda old_key, new_key: old_key.eqNullSafe(new_key)
    )
    changed = joined.filter(col("old_chain") != col("new_chain"))
    return changed.withColumn(
        "first_change", array_position(position_matches, False).cast("int")
    )


def observation_common_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest common manager of each observer and the worker they observed.

    Low step counts indicate an observation within a team; high counts indicate a cross-team one.
    """
    observations, links, sheet = read_tables(
        spark, data_dir, "observations", "org_link", "org_flat"
    )
    people = extract_people(sheet)
    accounts = map_employees_to_accounts(links, people)
    keys = ["observer_id", "worker_id"]
    pairs = (
        get_latest_versions(observations)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(count("*").alias("responses"))
    )
    pairs = skew_join(pairs, accounts.toDF("observer_id", "one"), ["observer_id"])
    pairs = skew_join(pairs, accounts.toDF("worker_id", "other"), ["worker_id"])
    common_managers = find_lowest_common_ancestors(
        build_reporting_edges(people), pairs
    ).drop("one", "other")
    return common_managers.toDF(
        *keys, "responses", "manager_key", "observer_steps", "worker_steps"
    )
