"""Run a streaming job over the files available so far, or backfill it from a stored table."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from musterbook import filesystem, layouts
from musterbook.functions.clock import instant
from musterbook.sinks.versioned import format_version
from musterbook.sources.tables import read_table

StreamingJob = Callable[[DataFrame], DataStreamWriter]

REPLAY_BATCHES = 3


def for_each_batch(
    stream: DataFrame, output_dir: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its id as a table version, checkpointing under ``output_dir``."""
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    return writer.foreachBatch(
        lambda batch, batch_id: handler(batch, format_version(batch_id))
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class StreamSource:
    """A table streamed from Parquet files, with its ``arrival`` timestamp column and other ``columns`` to read."""

    table: str
    arrival: str
    columns: Sequence[str]

    def watch(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Read the files under ``landing_dir`` as a stream with an explicit schema."""
        schema = {
            name: layouts.TABLE_SCHEMAS[self.table][name]
            for name in (*self.columns, self.arrival)
        }
        return (
            spark.readStream.schema(layouts.to_ddl(schema))
            .option("recursiveFileLookup", True)
            .parquet(landing_dir)
        )

    def replay(
        self, spark: SparkSession, data_dir: str, job: StreamingJob, output_dir: str
    ) -> None:
        """Backfill from the stored table: write its rows as batches in arrival order and run the job after each.

        An interrupted backfill is resumable: batch boundaries are persisted, and each batch is
        published atomically by a rename. Rows added after the last batch is written are not processed.
        """
        df = read_table(spark, data_dir, self.table).select(*self.columns, self.arrival)
        arrival_time = col(self.arrival)
        replay_dir = f"{output_dir}/replayed"
        if not filesystem.exists(spark, f"{output_dir}/replay_cuts.txt"):
            percentiles = [index / REPLAY_BATCHES for index in range(1, REPLAY_BATCHES)]
            timestamps = (
                df.agg(percentile_approx(arrival_time, percentiles, 100)).first()[0]
                or []
            )
            filesystem.publish_text(
                spark,
                output_dir,
                "replay_cuts.txt",
                "\n".join(map(str, sorted(set(timestamps)))),
            )
        boundaries = map(
            datetime.fromisoformat,
            filesystem.read_text(spark, f"{output_dir}/replay_cuts.txt").splitlines(),
        )
        for index, (lower_bound, upper_bound) in enumerate(
            pairwise([None, *boundaries, None])
        ):
            if not filesystem.exists(spark, f"{replay_dir}/{index}"):
                batch = (
                    df.filter(arrival_time > instant(lower_bound))
                    if lower_bound
                    else df
                )
                temp_path = f"{output_dir}/replay_drafts/{uuid.uuid4().hex}"
                (
                    batch.filter(arrival_time <= instant(upper_bound))
                    if upper_bound
                    else batch
                ).write.parquet(temp_path)
                filesystem.rename(spark, temp_path, f"{replay_dir}/{index}")
            catch_up(job(self.watch(spark, replay_dir)))

    def feed(
        self,
        spark: SparkSession,
        data_dir: str,
        job: StreamingJob,
        landing_dir: str | None,
        output_dir: str,
    ) -> None:
        """Run ``job`` on the new files in ``landing_dir`` if given, otherwise :meth:`replay` the stored table."""
        if landing_dir:
            catch_up(job(self.watch(spark, landing_dir)))
        else:
            self.replay(spark, data_dir, job, output_dir)


OBSERVATIONS = StreamSource(
    "observations",
    "landed_at",
    ["response_id", "questionnaire_id", "observer_id", "observed_at"],
)
LOAD_HISTORY = StreamSource(
    "load_history", "loaded_at", ["unit_id", "week_start", "record_count"]
)
LANDED_FILES = StreamSource("landed_files", "modified_at", ["file_path", "csv_text"])
