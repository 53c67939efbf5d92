"""The way from an employee through their accounts to their targets.

Neither sheet has a unique key. Repeats are counted before the join and multiplied after it, so a
placeholder account on many rows of both sheets does not produce a row for every pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from musterbook.functions.text import user_key
from musterbook.layouts import TARGET_SCHEMA
from musterbook.operators.columns import nans_as_nulls
from musterbook.operators.joins import skew_join


def get_account_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Each employee's ``user_key`` and distinct targets, with the number of ``paths`` that lead there.

    An account without targets keeps its row; ``has_target`` is false.
    """
    account = user_key().alias("user_key")
    linked = links.filter(isnotnull("employee_id"))
    accounts = linked.groupBy("employee_id", account).agg(count("*").alias("link_rows"))
    values = (
        nans_as_nulls(targets)
        .groupBy(account, *TARGET_SCHEMA)
        .agg(count("*").alias("target_rows"))
    )
    return skew_join(accounts, values, ["user_key"]).select(
        "employee_id",
        "user_key",
        isnotnull("target_rows").alias("has_target"),
        *TARGET_SCHEMA,
        (col("link_rows") * coalesce("target_rows", lit(1))).alias("paths"),
    )


def get_employee_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Each linked employee's distinct targets over all their accounts, with the number of ``paths``."""
    return (
        get_account_targets(links, targets)
        .groupBy("employee_id", *TARGET_SCHEMA)
        .agg(F.sum("paths").alias("paths"))
    )
