"""The weekly compliance report: each leader's compliance status, observation counts and targets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from musterbook import layouts
from musterbook.functions.clock import instant
from musterbook.functions.weeks import period_label
from musterbook.operators.joins import skew_join
from musterbook.plans.observations.responses import (
    FEEDS,
    observed_between,
    count_weekly_responses,
)
from musterbook.plans.report.targets import get_employee_targets
from musterbook.plans.roster.cleaning import (
    NUMBER_COLUMNS,
    clean_roster,
    quarantine_rejected_rows,
)
from musterbook.sinks.tables import replace_table
from musterbook.sources.tables import read_tables
from musterbook.workspace import new_scratch_path, stage


def build_report(
    roster: DataFrame,
    counts_df: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str] = ("week_start",),
    fan_out: bool = True,
) -> DataFrame:
    """Build one report row per distinct cleaned roster row and set of targets, grouped by ``group_cols``.

    ``counts_df`` holds ``paired`` and ``pandemic`` by group and employee, and ``targets`` comes from
    :func:`get_employee_targets`. Paired observations are counted once for every duplicate roster,
    link and target row, and pandemic observations only once. This fan-out is computed by multiplying
    counts rather than by joining rows; ``fan_out=False`` counts both feeds once.
    """
    leaders_df = (
        clean_roster(roster)
        .groupBy(*group_cols, *layouts.LEADER_SCHEMA, *NUMBER_COLUMNS.values())
        .agg(count("*").alias("copies"))
    )
    leader_counts_df = skew_join(
        leaders_df, counts_df, [*group_cols, "employee_id"]
    ).fillna(0, FEEDS)
    report_df = skew_join(leader_counts_df, targets, ["employee_id"])
    if fan_out:
        report_df = report_df.withColumn(
            "paired", col("paired") * col("copies") * coalesce("paths", lit(1))
        )
    return report_df.withColumn("period_label", period_label("week_start")).select(
        *group_cols, *layouts.REPORT_SCHEMA
    )


@dataclass(frozen=True)
class ReportInputs:
    """The report's four source tables, with filters by week and arrival time."""

    roster: DataFrame
    observations: DataFrame
    links: DataFrame
    targets: DataFrame
    traced_targets: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the source tables from ``data_dir``."""
        return cls(
            *read_tables(
                spark,
                data_dir,
                "leader_roster",
                "observations",
                "org_link",
                "leader_targets",
            )
        )

    def in_weeks(self, weeks: Sequence[date]) -> Self:
        """Filter the roster and observations to the given weeks. Both filters are pushed down to the scans."""
        return replace(
            self,
            roster=self.roster.filter(col("week_start").isin(*weeks)),
            observations=self.observations.filter(
                observed_between(min(weeks), max(weeks))
            ),
        )

    def landed_before(self, cutoff: date) -> Self:
        """Keep only the observations that landed before ``cutoff``."""
        return replace(
            self,
            observations=self.observations.filter(col("landed_at") < instant(cutoff)),
        )

    def for_several_runs(self) -> Self:
        """Return these inputs with the employee targets materialized once for reuse across reports."""
        return replace(
            self, traced_targets=stage(get_employee_targets(self.links, self.targets))
        )

    def report(self, fan_out: bool = True) -> DataFrame:
        """Build the report for all weeks in these inputs as a single lazy plan."""
        targets = self.traced_targets or get_employee_targets(self.links, self.targets)
        return build_report(
            self.roster,
            count_weekly_responses(self.observations),
            targets,
            fan_out=fan_out,
        )


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    fan_out: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the compliance report for all weeks, write it partitioned by week and verify the row counts.

    Roster rows with a missing id or an invalid number go to a quarantine table instead.
    """
    output_dir = output_dir or new_scratch_path(spark, "weekly_report")
    inputs = ReportInputs.read(spark, data_dir)
    quarantine_rejected_rows(inputs.roster, output_dir)
    return replace_table(inputs.report(fan_out), f"{output_dir}/report", ["week_start"])
