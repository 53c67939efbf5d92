"""Streaming alerts for record count drift in the load history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from musterbook import layouts
from musterbook.functions.numbers import DRIFT_TOLERANCE, has_drifted, relative_change
from musterbook.operators.joins import last_per_key, skew_join
from musterbook.operators.ordering import with_lag
from musterbook.plans.loads.history import HISTORY_KEY, history_sort_key
from musterbook.sinks.tables import append_new
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources.tables import read_parquet_or_empty
from musterbook.streaming import running
from musterbook.workspace import materialize, new_scratch_path

COUNT_SCHEMA = {
    "unit_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "week_start": "date",
    "record_count": "bigint",
}
ALERT_SCHEMA = {**COUNT_SCHEMA, "previous_count": "bigint", "change_ratio": "double"}


def pending_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the state table: each unit's counts at its latest load time, plus the preceding count."""
    return VersionedTable(
        spark, f"{output_dir}/last_counts", layouts.schema(COUNT_SCHEMA)
    )


def raise_drift_alerts(
    history: DataFrame, output_dir: str, tolerance: float = DRIFT_TOLERANCE
) -> DataStreamWriter:
    """Compare each count with the unit's previous count. Batches must arrive in ``loaded_at`` order.

    Counts with the same load time may span batches in any order, so those at a unit's latest load
    time stay pending. Their alerts are appended once a later load time confirms they are complete.
    """
    state_table = pending_table(history.sparkSession, output_dir)

    def process_batch(batch: DataFrame, version: str) -> None:
        if state_table.has(version):
            return
        counts = state_table.read().unionByName(batch)
        latest_loads = counts.groupBy("unit_id").agg(F.max("loaded_at").alias("newest"))
        joined = materialize(skew_join(counts, latest_loads, ["unit_id"]))
        is_finalized = col("loaded_at") < col("newest")
        finalized = joined.filter(is_finalized).drop("newest")
        load_time_filter = (
            col("loaded_at") >= finalized.agg(F.min("loaded_at")).scalar()
        )
        append_new(
            _build_drift_alerts(finalized, tolerance),
            f"{output_dir}/alerts",
            HISTORY_KEY,
            among=load_time_filter,
        )
        last_finalized = last_per_key(finalized, ["unit_id"], history_sort_key())
        state_table.commit(
            version,
            joined.filter(~is_finalized).drop("newest").unionByName(last_finalized),
        )

    return running.for_each_batch(
        history.select(*COUNT_SCHEMA), output_dir, process_batch
    )


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = DRIFT_TOLERANCE,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise an alert whenever a unit's newly recorded roster count has drifted from its previous one.

    The result includes both the persisted alerts and alerts for counts that are still pending.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_drift_alerts")
    job = partial(raise_drift_alerts, output_dir=output_dir, tolerance=tolerance)
    running.LOAD_HISTORY.feed(spark, data_dir, job, landing_dir, output_dir)
    persisted_alerts = read_parquet_or_empty(
        spark, f"{output_dir}/alerts", layouts.schema(ALERT_SCHEMA)
    )
    return persisted_alerts.unionByName(
        _build_drift_alerts(pending_table(spark, output_dir).read(), tolerance)
    )


def _build_drift_alerts(counts: DataFrame, tolerance: float) -> DataFrame:
    return (
        with_lag(
            counts, ["unit_id"], [history_sort_key()], "record_count", "previous_count"
        )
        .filter(has_drifted("previous_count", "record_count", tolerance))
        .withColumn("change_ratio", relative_change("previous_count", "record_count"))
    )
