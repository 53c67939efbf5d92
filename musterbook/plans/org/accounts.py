"""Profiling of the account ids used as join keys across sheets, and identity resolution by shared account."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from musterbook.functions.text import user_key
from musterbook.operators.components import connected_components
from musterbook.operators.joins import skew_join
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize

SHEETS = ["org_link", "leader_targets", "org_flat", "org_names"]


def user_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the account ids in all four sheets: nulls, duplicates, padding and ids missing from the org sheet."""
    keys_by_sheet = {
        name: read_table(spark, data_dir, name).select(
            lit(name).alias("sheet"), user_key().alias("key")
        )
        for name in SHEETS
    }
    key_counts = (
        reduce(DataFrame.unionByName, keys_by_sheet.values())
        .groupBy("key")
        .agg(*[count_if(col("sheet") == name).alias(name) for name in SHEETS])
    )
    org_keys = (
        keys_by_sheet["org_flat"]
        .select(col("key").alias("trimmed"), lit(True).alias("known_if_trimmed"))
        .distinct()
    )

    def profile_sheet(name: str) -> Column:
        row_count = col(name)
        is_present = isnotnull("key") & (row_count > 0)
        is_unknown = is_present & (col("org_flat") == 0)
        return struct(
            lit(name).alias("table_name"),
            zeroifnull(F.sum(row_count)).alias("row_count"),
            zeroifnull(F.sum(when(isnull("key"), row_count))).alias("null_keys"),
            count_if(is_present).alias("distinct_keys"),
            count_if(is_present & (row_count > 1)).alias("repeated_keys"),
            zeroifnull(F.max(when(is_present, row_count))).alias("max_rows"),
            count_if(is_unknown).alias("unknown_keys"),
            count_if(is_unknown & col("known_if_trimmed")).alias("fixed_by_trim"),
        )

    key_stats = skew_join(
        key_counts.withColumn("trimmed", trim("key")), org_keys, ["trimmed"]
    )
    return key_stats.agg(array(*map(profile_sheet, SHEETS)).alias("profiles")).select(
        inline("profiles")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee ids that share accounts, directly or transitively, as happens with rehires."""
    links = read_table(spark, data_dir, "org_link").filter(isnotnull("employee_id"))
    edges = links.select("employee_id", user_key().alias("account"))
    # Represent each account by its minimum employee id, so a shared account adds a star of edges, not a clique.
    account_holders = edges.groupBy("account").agg(F.min("employee_id").alias("holder"))
    edges = materialize(skew_join(edges.distinct(), account_holders, ["account"]))
    components = connected_components(edges, "employee_id", "holder").toDF(
        "employee_id", "cluster_id"
    )
    members = (
        edges.groupBy("employee_id")
        .agg(count_if(col("holder") == col("employee_id")).alias("held"))
        .join(components, "employee_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "employee_id"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("employees"), F.sum("held").alias("accounts")
    )
    return skew_join(members.drop("held"), cluster_sizes, ["cluster_id"])
