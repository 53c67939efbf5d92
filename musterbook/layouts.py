"""Schemas and value codes for the source tables and the report."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

PAIRED_QUESTIONNAIRE = 5
PANDEMIC_QUESTIONNAIRE = 11
ROSTER_FEED = "compliance"
OBSERVATION_FEEDS = {PAIRED_QUESTIONNAIRE: "paired", PANDEMIC_QUESTIONNAIRE: "pandemic"}

# Weekly leader compliance statuses from the roster, and their numeric codes in the report.
MET = "100%"
MISSED = "0%"
VERDICT_CODES = {"Indeterminate": "0", MISSED: "0", MET: "1"}

RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "questionnaire_id": "int",
    "observer_id": "bigint",
    "observer_name": "string",
    "observed_at": "timestamp_ntz",
    "worker_id": "bigint",
    "co_observer_id": "bigint",
    "site": "string",
    "work_type": "string",
    "work_shift": "string",
    "weather": "string",
    "crew_size": "int",
    "duration_min": "double",
    "safe_count": "int",
    "at_risk_count": "int",
    "hazard": "string",
    "follow_up": "string",
    "device": "string",
    "notes": "string",
}

LEADER_SCHEMA = {
    "full_name": "string",
    "employee_id": "bigint",
    "email": "string",
    "job_title": "string",
    "direct_supervisor": "string",
    "director": "string",
    "seventh": "string",
}

TARGET_SCHEMA = {
    "req_covid": "double",
    "elevated": "string",
    "req_jul": "double",
    "req_dec": "double",
}

REPORT_SCHEMA = {
    **LEADER_SCHEMA,
    "period_label": "string",
    "completed": "bigint",
    "expected": "bigint",
    "leader_compliance": "bigint",
    "paired": "bigint",
    "pandemic": "bigint",
    **TARGET_SCHEMA,
}

ORG_SHEET_SCHEMA = {
    "row_ord": "bigint",
    "org_level": "int",
    "cost_center": "string",
    "user_id": "string",
    "full_name": "string",
    "job_title": "string",
    "supervisor_id": "string",
}

TABLE_SCHEMAS = {
    "observations": {**RESPONSE_SCHEMA, "landed_at": "timestamp_ntz"},
    "leader_roster": {
        "unit_id": "bigint",
        "week_start": "date",
        **LEADER_SCHEMA,
        "expected_observations_per_week": "int",
        "actual_weeks_compliant": "string",
        "expected_weeks_compliant": "string",
        "leader_compliance": "string",
    },
    "org_link": {"employee_id": "bigint", "user_id": "string"},
    "leader_targets": {"user_id": "string", **TARGET_SCHEMA},
    "org_flat": ORG_SHEET_SCHEMA,
    "org_previous": ORG_SHEET_SCHEMA,
    "org_names": {"row_ord": "bigint", "user_id": "string", "org_name": "string"},
    "load_history": {
        "unit_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "week_start": "date",
        "period_label": "string",
        "record_count": "bigint",
    },
    "export_requests": {
        "request_id": "bigint",
        "unit_id": "bigint",
        "run_at": "timestamp_ntz",
        "week_start": "date",
        "feed": "string",
        "envelope": "string",
    },
    "landed_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "csv_text": "string",
        "workbook": "binary",
    },
    "org_workbooks": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "workbook": "binary",
    },
    "report_script": {"row_ord": "bigint", **REPORT_SCHEMA},
    "report_legacy": {
        "row_ord": "bigint",
        **REPORT_SCHEMA,
        "pandemic": "int",
        "remark": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def schema(column_types: Mapping[str, str]) -> StructType:
    """Convert a column-to-type mapping to a ``StructType``."""
    return StructType.fromDDL(to_ddl(column_types))
