"""Outlier detection for roster counts, using per-unit tolerance bands instead of a global threshold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile,
    percentile_approx,
)

from musterbook.functions.clock import instant
from musterbook.functions.weeks import week_of
from musterbook.operators.joins import skew_join
from musterbook.plans.loads.history import HISTORY_KEY
from musterbook.sources.tables import read_table

MIN_TRAINING_ROWS = 30
# Band half-width, as a multiple of the 90th percentile of the unit's historical absolute deviations.
BAND_WIDTH = 2.5
# Relative and absolute minimum half-widths, since even a stable unit may gain or lose a few leaders.
MIN_SHARE, MIN_ROWS = 0.05, 2


def load_count_bands(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 26)
) -> DataFrame:
    """Fit a tolerance band to each unit's record counts before ``cutoff`` and flag later counts outside it.

    The band is centred on a rolling median of the unit's three previous load weeks, so it tracks
    gradual growth. Medians and quantiles prevent earlier bad loads from shifting or widening it.
    """
    history = read_table(spark, data_dir, "load_history").withColumn(
        "load_week", week_of("loaded_at")
    )
    record_count = col("record_count")
    is_before_cutoff = col("loaded_at") < instant(cutoff)
    unit_week_key = ["unit_id", "load_week"]
    trailing_window = (
        Window.partitionBy("unit_id").orderBy("load_week").rowsBetween(-3, -1)
    )
    baselines = (
        history.groupBy(*unit_week_key)
        .agg(percentile_approx(record_count, 0.5).cast("double").alias("typical"))
        .select(
            *unit_week_key,
            percentile("typical", 0.5).over(trailing_window).alias("level")
        )
    )
    unit_stats = (
        skew_join(history.filter(is_before_cutoff), baselines, unit_week_key)
        .groupBy("unit_id")
        .agg(
            count("*").alias("training_rows"),
            percentile_approx(record_count, 0.5).cast("double").alias("median"),
            percentile_approx(F.abs(record_count - col("level")), 0.9).alias("stray"),
        )
        .filter(col("training_rows") >= MIN_TRAINING_ROWS)
    )
    centre = coalesce("level", "median")
    half_width = greatest(
        BAND_WIDTH * col("stray"), MIN_SHARE * F.abs(centre), lit(MIN_ROWS)
    )
    bands = baselines.join(unit_stats, "unit_id").withColumns(
        {"band_low": centre - half_width, "band_high": centre + half_width}
    )
    return (
        skew_join(history.filter(~is_before_cutoff), bands, unit_week_key, "inner")
        .select(*HISTORY_KEY, record_count, "band_low", "band_high")
        .withColumn(
            "is_outlier", ~record_count.between(col("band_low"), col("band_high"))
        )
    )
