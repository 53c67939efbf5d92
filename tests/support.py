"""Helpers for building small test inputs and comparing results as multisets of rows."""

import csv
import io
import math
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from pathlib import Path
from threading import Lock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from musterbook import examples, layouts
from musterbook.jobs import JOBS, needs_arguments

# Jobs that need only a data directory. A job's example is used in its place when one exists.
RUNNABLE_JOBS = {
    name: run
    for name, job in JOBS.items()
    if not needs_arguments(run := getattr(examples, name, job))
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LATEST_VERSIONS_SQL = """
    SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1"""


def create_arrow_table(columns: dict[str, str], rows) -> pa.Table:
    """Build an Arrow table with the given column types from tuples or dicts. Missing dict keys become nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def create_df(spark, rows, **columns: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(columns, rows), layouts.to_ddl(columns)
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    for name, schema in layouts.TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the source tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in layouts.TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        cursor = conn.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def bag(rows) -> Counter:
    """Convert rows to a multiset of tuples, treating NaNs as equal and rounding doubles to nine decimal places."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = bag(actual), bag(expected)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing, as {missing[:3]}; {len(extra)} extra, as {extra[:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_jobs(request, spark, data_dir: str):
    """Run the jobs for a module's selected tests concurrently, since small jobs leave most cores idle.

    Each test's ``name`` parameter identifies its job. Yields a dict of job name to a future of (DataFrame, rows).
    """
    # PySpark's first-time ``foreachBatch`` setup is not thread-safe.
    streaming_lock = Lock()

    def run_job(name: str) -> tuple[DataFrame, list[dict]]:
        with streaming_lock if name.startswith("stream_") else nullcontext():
            result_df = RUNNABLE_JOBS[name](spark, data_dir)
        return result_df, collect_dicts(result_df)

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}
        pool.shutdown(cancel_futures=True)


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def unpack_files(files: list[dict], folder: Path) -> str:
    """Write each row of a packed file table to its own file under ``folder``, skipping rows with null content."""
    for file in files:
        content = (
            file.get("workbook")
            if file.get("csv_text") is None
            else file["csv_text"].encode()
        )
        if content is not None:
            (folder / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
            (folder / file["file_path"]).write_bytes(content)
    return str(folder)


def build_csv(
    records, line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue()


def build_workbook(
    sheets: dict[str, list[list] | str], shared_strings: str = ""
) -> bytes:
    """Build an .xlsx file in memory. Each sheet is given as a list of rows or as raw row XML."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    entries = ""
    rels_xml = f'<Relationship Id="s" Type="{rel_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            entries += f'<sheet name="{name}" r:id="r{index}"/>'
            rels_xml += f'<Relationship Id="r{index}" Type="{rel_ns}/worksheet" Target="worksheets/{index}.xml"/>'
            rows_xml = rows if isinstance(rows, str) else _build_sheet_xml(rows)
            sheet_xml = f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/{index}.xml", sheet_xml)
        workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}"><sheets>{entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{main_ns}">{shared_strings}</sst>'
        )
    return buffer.getvalue()


def _build_sheet_xml(rows: list[list]) -> str:
    xml = ""
    for row_number, row in enumerate(rows, start=1):
        xml += f'<row r="{row_number}">'
        for column_letter, value in zip("ABCDEFGHIJK", row):
            if isinstance(value, str):
                xml += f'<c r="{column_letter}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            elif value is not None:
                xml += f'<c r="{column_letter}{row_number}"><v>{value}</v></c>'
        xml += "</row>"
    return xml


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return tuple(value) if isinstance(value, list) else value
