"""Run validation, which determines whether each run can be published before anything is written.

A run is one unit's download, at one time, of three feeds for three open weeks. Units are validated
independently and in parallel; only runs of the same unit depend on each other, through the baseline.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    format_string,
    inline,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from musterbook.functions.numbers import DRIFT_TOLERANCE, has_drifted
from musterbook.functions.weeks import OPEN_WEEKS, open_weeks_of
from musterbook.layouts import ROSTER_FEED
from musterbook.operators.joins import last_per_key
from musterbook.operators.ordering import POSITION, add_row_numbers
from musterbook.plans.loads.guard import format_breach_message
from musterbook.plans.loads.history import get_latest_baselines
from musterbook.plans.observations.responses import FEEDS
from musterbook.plans.roster.cleaning import NUMBER_COLUMNS, is_valid_number
from musterbook.sinks.tables import replace_table
from musterbook.sources import exports
from musterbook.sources.landing import LandingZone, open_landing_zone
from musterbook.sources.tables import read_tables
from musterbook.workspace import materialize, new_scratch_path, stage

RUN_KEY = ["unit_id", "run_at"]
RUN_LOG_SCHEMA = {
    "unit_id": "bigint",
    "run_at": "timestamp_ntz",
    "baseline": "bigint",
    "outcome": "string",
    "cause": "string",
}
RUN_FEEDS = [ROSTER_FEED, *FEEDS]
EXPORTS_PER_RUN = len(RUN_FEEDS) * OPEN_WEEKS

# Maximum number of runs validated per unit in one pass, which bounds the group size.
RUNS_PER_PASS = 1000


def read_run_exports(
    requests: DataFrame, landing: LandingZone, responses: Iterable[str] = ()
) -> exports.Downloads:
    """Read the exports required by the runs in ``requests``: full rosters and the feeds' ``responses`` columns.

    Duplicate requests within a run resolve to the latest. Each roster request also gets a
    ``records_with_id`` count and a ``complaint`` describing one invalid numeric value, if any.
    """
    is_needed = col("feed").isin(RUN_FEEDS) & array_contains(
        open_weeks_of("run_at"), col("week_start")
    )
    latest_requests = last_per_key(
        requests, [*RUN_KEY, "week_start", "feed"], "request_id"
    )
    resolved = exports.resolve_envelopes(
        latest_requests.withColumn("envelope", when(is_needed, col("envelope")))
    )
    downloads = exports.read_downloads(
        stage(resolved.withColumn("needed", is_needed)), landing, True, responses
    )
    value_errors = [
        when(
            ~is_valid_number(name),
            format_string(f"record %d has {name} %s", "record_no", name),
        )
        for name in ("sap_id", *NUMBER_COLUMNS)
    ]
    records_with_id = downloads.records.filter(
        (col("feed") == ROSTER_FEED) & isnotnull("sap_id")
    )
    roster_stats = records_with_id.groupBy("request_id").agg(
        F.count("*").alias("records_with_id"),
        F.min(coalesce(*value_errors)).alias("complaint"),
    )
    enriched = downloads.requests.join(roster_stats, "request_id", "left").fillna(
        0, ["record_count", "records_with_id"]
    )
    return replace(downloads, requests=stage(enriched))


def validate_runs(
    downloads: exports.Downloads, history: DataFrame, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Return each run with the ``baseline`` it was checked against, its ``outcome`` and any failure ``cause``.

    A published run sets the baseline for the unit's next run; a failed run leaves it unchanged.
    """

    def append_next_baseline(baselines: Column, run: Column) -> Column:
        baseline = element_at(baselines, -1)
        is_valid = _first_failed_check(run, baseline, tolerance).isNull()
        return array_append(
            baselines, when(is_valid, run["next_baseline"]).otherwise(baseline)
        )

    current_baselines = get_latest_baselines(history)
    pass_results = []
    for runs in _split_into_passes(_aggregate_run_metrics(downloads.requests)):
        runs_by_unit = materialize(
            runs.groupBy("unit_id")
            .agg(sort_array(collect_list(struct("run_at", "facts.*"))).alias("runs"))
            .join(current_baselines, "unit_id", "left")
            .withColumn(
                "faced", aggregate("runs", array("baseline"), append_next_baseline)
            )
        )
        current_baselines = runs_by_unit.select(
            "unit_id", element_at("faced", -1).alias("baseline")
        )
        pass_results.append(
            runs_by_unit.select(
                "unit_id", inline(arrays_zip("runs", "faced")).alias("run", "baseline")
            )
        )
    return (
        reduce(DataFrame.unionByName, pass_results)
        .filter(isnotnull("run"))
        .withColumn(
            "failure", _first_failed_check(col("run"), col("baseline"), tolerance)
        )
        .select("unit_id", "run.run_at", "baseline", "failure.*")
        .fillna("published", ["outcome"])
    )


def weekly_load_outcomes(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = DRIFT_TOLERANCE,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate every requested run without publishing it, and write a run log with each failure's cause."""
    output_dir = output_dir or new_scratch_path(spark, "weekly_load_outcomes")
    requests, history = read_tables(spark, data_dir, "export_requests", "load_history")
    downloads = read_run_exports(
        requests, open_landing_zone(spark, data_dir, landing_dir)
    )
    return replace_table(
        validate_runs(downloads, history, tolerance), f"{output_dir}/dry_run_log"
    ).drop("cause")


def _aggregate_run_metrics(requests: DataFrame) -> DataFrame:
    """Aggregate each run's validation inputs, except the baseline, into a ``facts`` struct."""
    is_needed = col("needed")
    status = col("status")
    is_roster = is_needed & (col("feed") == ROSTER_FEED)

    def first_error(condition: Column, detail: Column) -> Column:
        return F.min(
            when(
                condition, concat("feed", lit(" for "), "week_start", lit(": "), detail)
            )
        )

    missing_exports_error = when(
        count_if(is_needed) < EXPORTS_PER_RUN,
        format_string(
            f"only %d of {EXPORTS_PER_RUN} exports were requested", count_if(is_needed)
        ),
    )
    metrics = struct(
        coalesce(
            first_error(is_needed & (status != "readable"), status),
            missing_exports_error,
        ).alias("bad_export"),
        first_error(is_roster, col("complaint")).alias("bad_value"),
        first_error(
            is_roster & (col("records_with_id") == 0), lit("no record has an id")
        ).alias("empty_week"),
        F.min(when(is_roster, col("record_count"))).alias("fewest_records"),
        F.max(when(is_roster, col("record_count"))).alias("most_records"),
        min_by("records_with_id", when(is_roster, col("week_start"))).alias(
            "next_baseline"
        ),
    )
    return requests.groupBy(*RUN_KEY).agg(metrics.alias("facts"))


def _split_into_passes(runs: DataFrame) -> list[DataFrame]:
    """Split runs into batches, oldest first, with at most ``RUNS_PER_PASS`` runs per unit in each."""
    max_runs_per_unit = (
        runs.groupBy("unit_id").count().agg(F.max("count")).first()[0] or 0
    )
    if max_runs_per_unit <= RUNS_PER_PASS:
        return [runs]
    numbered = stage(add_row_numbers(runs, ["unit_id"], ["run_at"]))
    starts = range(1, max_runs_per_unit + 1, RUNS_PER_PASS)
    return [
        numbered.filter(col(POSITION).between(start, start + RUNS_PER_PASS - 1))
        for start in starts
    ]


def _first_failed_check(run: Column, baseline: Column, tolerance: float) -> Column:
    """Return the ``outcome`` and ``cause`` of a run's first failed check, or null if all checks pass."""
    drift_errors = [
        when(
            has_drifted(baseline, count, tolerance),
            format_breach_message(baseline, count),
        )
        for count in (run["fewest_records"], run["most_records"])
    ]
    causes = {
        "bad_export": run["bad_export"],
        "drift": coalesce(*drift_errors),
        "bad_value": run["bad_value"],
        "empty_week": run["empty_week"],
    }
    failures = [
        when(
            cause.isNotNull(),
            struct(lit(outcome).alias("outcome"), cause.alias("cause")),
        )
        for outcome, cause in causes.items()
    ]
    return coalesce(*failures)
