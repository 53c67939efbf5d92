"""The catalogue of jobs, by subject, and the plain SQL that states their results."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from musterbook.models import bands, hazards, linkage, risk, segments, volumes
from musterbook.plans.compliance import leaders, rates
from musterbook.plans.exports import checklists, downloads, revisions
from musterbook.plans.loads import execution, guard, history, outcomes, scheduled
from musterbook.plans.observations import coverage, sketches, store, timeliness
from musterbook.plans.org import accounts, chains, hierarchy, names, snapshots
from musterbook.plans.publishing import files, warehouse
from musterbook.plans.reconciliation import details, reports
from musterbook.plans.report import commits, controls, drilldown, restatement, weekly
from musterbook.plans.roster import changes, cleaning, identity
from musterbook.streaming import (
    counts,
    dedup,
    drift,
    ingest,
    live_report,
    quota,
    sittings,
)

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "The scheduled load": [
        scheduled.weekly_compliance_load,
        execution.load_execution_log,
        outcomes.weekly_load_outcomes,
        guard.volume_drift_guard,
        history.load_history_append,
        history.period_row_counts,
        history.reporting_calendar,
        history.load_schedule_gaps,
    ],
    "Exports and workbooks": [
        downloads.export_manifest_resolve,
        downloads.roster_export_scan,
        downloads.observation_export_scan,
        downloads.export_restatement_delta,
        downloads.export_layout_changes,
        checklists.checklist_answer_rates,
        revisions.workbook_table_load,
        revisions.target_master_upsert,
    ],
    "The roster": [
        cleaning.roster_clean,
        cleaning.roster_rejects,
        changes.roster_turnover,
        changes.roster_change_history,
        identity.roster_id_recovery,
        identity.roster_supervisor_audit,
    ],
    "The weekly report": [
        weekly.weekly_report,
        restatement.trailing_restatement,
        restatement.workbook_report_refresh,
        commits.publish_run,
        commits.concurrent_run_publish,
        controls.report_control_totals,
        controls.restatement_impact,
        drilldown.leader_target_lookup,
        drilldown.leader_observation_detail,
        drilldown.weekly_report_deduplicated,
        drilldown.open_weeks_by_leader,
    ],
    "Compliance": [
        rates.compliance_scorecard,
        rates.compliance_trend,
        leaders.noncompliance_streaks,
        leaders.compliance_flag_audit,
        leaders.target_attainment,
        leaders.co_observer_credit,
    ],
    "Observations": [
        store.feed_week_extract,
        store.observation_upsert,
        timeliness.local_timestamps,
        timeliness.late_arrival_profile,
        timeliness.unreported_observations,
        coverage.worker_coverage,
        coverage.follow_up_visits,
        coverage.site_top_hazards,
        coverage.observation_audit_sample,
        sketches.approx_active_observers,
        sketches.approx_landing_delay,
        sketches.approx_heavy_observers,
    ],
    "The org sheet": [
        hierarchy.org_hierarchy_build,
        hierarchy.org_workbook_build,
        hierarchy.org_level_headcount,
        hierarchy.inherited_org_names,
        names.unique_names,
        names.adjacent_unique_names,
        names.unique_name_conflicts,
        names.similar_name_pairs,
        snapshots.org_sheet_check,
        snapshots.org_snapshot_merge,
        chains.org_ancestor_closure,
        chains.org_chain_audit,
        chains.org_subtree_rollup,
        chains.org_reporting_line_changes,
        chains.observation_common_manager,
        accounts.user_key_audit,
        accounts.identity_clusters,
    ],
    "Reconciliation": [
        reports.reconciliation_report,
        details.outer_diff,
        details.singleton_rows,
        details.column_diff,
        details.cell_diff,
        details.period_equality,
        details.column_match_rates,
        details.approx_report_overlap,
    ],
    "Publishing": [
        files.period_overwrite,
        files.sorted_report_export,
        warehouse.publish_to_warehouse,
        warehouse.warehouse_table_scan,
    ],
    "Streams": [
        ingest.stream_export_ingest,
        dedup.stream_landing_dedup,
        counts.stream_weekly_counts,
        live_report.stream_incremental_restatement,
        quota.stream_quota_reached,
        sittings.stream_observation_bursts,
        drift.stream_drift_alerts,
    ],
    "Models": [
        risk.noncompliance_risk,
        volumes.open_week_nowcast,
        volumes.site_volume_forecast,
        hazards.hazard_note_classifier,
        segments.observer_segments,
        bands.load_count_bands,
        linkage.person_record_linkage,
    ],
}

JOBS = {job.__name__: job for subject in JOBS_BY_CATEGORY.values() for job in subject}


def summary(job: Job) -> str:
    """What a job does, in one line."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")


def options(job: Job) -> list[inspect.Parameter]:
    """A job's parameters after the session and the data folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def needs_arguments(job: Job) -> bool:
    """Whether a job has options without a default."""
    return any(option.default is option.empty for option in options(job))


def get_reference_sql(job: Job) -> str | None:
    """DuckDB SQL for the result of a job, under its default arguments or those of its example, if there is any."""
    path = Path(inspect.getfile(JOBS.get(job.__name__, job))).with_name(
        f"{job.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
