"""Row-, cell- and schema-level comparison of two tables.

Strings are compared exactly, numbers by value, and null equals NaN. Duplicate rows are counted
before the shuffle and are never joined with each other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from musterbook.functions import ColumnOrName
from musterbook.operators.columns import named, nans_as_nulls
from musterbook.operators.joins import skew_join
from musterbook.operators.ordering import POSITION, add_row_numbers

# The column identifying each row's source table in the union, and its values.
SIDE = "_side"
SIDES = ("left", "right")


class TableComparison:
    """Compare a ``left`` and a ``right`` table by column name, excluding the columns in ``ignore``."""

    def __init__(self, left: DataFrame, right: DataFrame, ignore: Sequence[str] = ()):
        self.left_types, self.right_types = (
            {name: data_type for name, data_type in df.dtypes if name not in ignore}
            for df in (left, right)
        )
        self.columns = list(self.left_types | self.right_types)
        self.shared = [name for name in self.left_types if name in self.right_types]
        self.one_sided = sorted(self.left_types.keys() ^ self.right_types.keys())
        string_casts = {
            name: named(name).cast("string")
            for name in self.shared
            if _has_incompatible_types(left, right, name)
        }
        left, right = (
            nans_as_nulls(df)
            .withColumns(string_casts)
            .select(lit(side).alias(SIDE), "*")
            for side, df in zip(SIDES, (left, right))
        )
        self.stacked = left.unionByName(right, allowMissingColumns=True)

    def unmatched_rows(self, label_cols: Sequence[str] = ()) -> DataFrame:
        """Return rows with no match in the other table on the shared columns, ignoring ``label_cols``."""
        left, right = _split_by_side(
            self.stacked.withColumn(
                "_row", struct(*_columns_except(self.shared, label_cols))
            )
        )
        left_only = skew_join(left, right.select("_row").distinct(), ["_row"], "anti")
        right_only = skew_join(right, left.select("_row").distinct(), ["_row"], "anti")
        return left_only.unionByName(right_only).drop("_row", *self.one_sided)

    def singleton_rows(self, label_cols: Sequence[str] = ()) -> DataFrame:
        """Return rows that occur exactly once in the union of both tables, ignoring ``label_cols``."""
        passthrough_cols = [
            name
            for name in self.stacked.columns
            if name in label_cols or name not in self.columns
        ]
        return (
            self.stacked.groupBy(*_columns_except(self.columns, label_cols))
            .agg(
                count("*").alias("_copies"),
                *[any_value(named(name)).alias(name) for name in passthrough_cols],
            )
            .filter(col("_copies") == 1)
            .select(*map(named, self.stacked.columns))
        )

    def surplus(self, by: Sequence[str] = ()) -> DataFrame:
        """Count each side's rows and surplus rows (the multiset difference), grouped by ``by``."""
        count_diff = col("left_rows") - col("right_rows")
        row_counts = self._copies(self.shared).withColumns(
            {
                "left_surplus": greatest(count_diff, lit(0)),
                "right_surplus": greatest(-count_diff, lit(0)),
            }
        )
        totals = _sum_counts(
            row_counts,
            list(map(named, by)),
            ["left_rows", "right_rows", "left_surplus", "right_surplus"],
        )
        return totals.withColumn(
            "is_equal", col("left_surplus") + col("right_surplus") == 0
        )

    def row_totals(self, label_cols: Sequence[str] = ()) -> DataFrame:
        """Return a one-row summary: total and unmatched counts per side, the singleton count and ``is_equal``.

        The three equality checks use progressively fewer columns, so each re-aggregates the
        previous counts and the tables are scanned only once.
        """
        left_count = col("left_rows")
        right_count = col("right_rows")
        count_cols = ["left_rows", "right_rows", "surplus"]
        exact = self._copies(self.columns).withColumn(
            "surplus", F.abs(left_count - right_count)
        )
        unlabelled = _sum_counts(
            exact, _columns_except(self.columns, label_cols), count_cols
        )
        unlabelled = unlabelled.withColumn(
            "singleton_rows", (left_count + right_count == 1).cast("bigint")
        )
        shared = _sum_counts(
            unlabelled,
            _columns_except(self.shared, label_cols),
            [*count_cols, "singleton_rows"],
        )
        unmatched = {
            "left_only": when(right_count == 0, left_count),
            "right_only": when(left_count == 0, right_count),
        }
        totals = _sum_counts(
            shared.withColumns(unmatched),
            [],
            [*count_cols, "singleton_rows", *unmatched],
        )
        same_schema = lit(self.left_types == self.right_types)
        return totals.withColumn("is_equal", same_schema & (col("surplus") == 0)).drop(
            "surplus"
        )

    def pairs(
        self, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Pair rows on ``key_cols`` and their row number by ``order_by``, as structs ``left`` and ``right``."""
        keyed = self.stacked.withColumn(
            "_key", struct(*map(named, key_cols))
        ).withColumn("_row", self._whole_row())
        left, right = (
            df.select("_key", POSITION, col("_row").alias(side))
            for side, df in zip(
                SIDES, _split_by_side(add_row_numbers(keyed, [SIDE, "_key"], order_by))
            )
        )
        return left.join(right, ["_key", POSITION]).select(*SIDES)

    def unique_pairs(self, key_cols: Sequence[str]) -> DataFrame:
        """Pair rows whose non-null key occurs exactly once on each side, as structs ``left`` and ``right``."""
        left, right = (
            df.groupBy(*key_cols)
            .agg(count("*").alias("_copies"), any_value(self._whole_row()).alias(side))
            .filter(col("_copies") == 1)
            for side, df in zip(SIDES, _split_by_side(self.stacked))
        )
        return left.join(right, list(key_cols)).select(*SIDES)

    def unpaired_total(self, key_cols: Sequence[str]) -> DataFrame:
        """Return one row with ``unpaired_rows``, the number of rows on either side that :meth:`pairs` omits."""
        count_diff = F.abs(col("left_rows") - col("right_rows"))
        return _sum_counts(
            self._copies(key_cols).withColumn("unpaired_rows", count_diff),
            [],
            ["unpaired_rows"],
        )

    def differing_cells(self, pairs: DataFrame) -> DataFrame:
        """Explode ``pairs`` into one row per shared ``column_name`` that differs, with both values as strings."""
        left, right = (
            struct(*[col(side)[name] for name in self.shared]) for side in SIDES
        )
        left_strings, right_strings = (
            self._texts(self.shared, col(side).getField) for side in SIDES
        )
        cells = inline(arrays_zip(lit(self.shared), left_strings, right_strings))
        return (
            pairs.filter(left != right)
            .select("*", cells.alias("column_name", "left_value", "right_value"))
            .filter(~equal_null("left_value", "right_value"))
        )

    def column_profile(self) -> DataFrame:
        """Profile every column in either table: its ``status``, data types, and null and distinct counts."""
        entries = [
            struct(
                lit(name).alias("column_name"),
                lit(self._status(name)).alias("status"),
                lit(self.left_types.get(name)).cast("string").alias("left_type"),
                lit(self.right_types.get(name)).cast("string").alias("right_type"),
            )
            for name in self.columns
        ]
        schema_df = self.stacked.sparkSession.range(1).select(
            posexplode(array(*entries)).alias("place", "entry")
        )
        cells = self.stacked.select(
            SIDE, posexplode(self._texts(self.columns, named)).alias("place", "value")
        )
        metrics = {}
        for side in SIDES:
            row_count = col(f"{side}_rows")
            metrics[side, "missing"] = F.sum(when(isnull("value"), row_count))
            metrics[side, "distinct"] = count_if(isnotnull("value") & (row_count > 0))
        profile = (
            cells.groupBy("place", "value")
            .agg(*_side_counts())
            .groupBy("place")
            .agg(
                *[
                    expr.alias(f"{side}_{metric}")
                    for (side, metric), expr in metrics.items()
                ]
            )
        )
        metric_cols = [
            when(isnotnull(f"{side}_type"), coalesce(f"{side}_{metric}", lit(0))).alias(
                f"{side}_{metric}"
            )
            for metric in ("missing", "distinct")
            for side in SIDES
        ]
        return schema_df.join(profile, "place", "left").select("entry.*", *metric_cols)

    def _status(self, name: str) -> str:
        if name in self.one_sided:
            return "left_only" if name in self.left_types else "right_only"
        return (
            "same"
            if self.left_types[name] == self.right_types[name]
            else "type_differs"
        )

    def _texts(
        self, columns: Sequence[str], get_column: Callable[[str], Column]
    ) -> Column:
        types = dict(self.stacked.dtypes)
        return array(
            *[_format_value(get_column(name), types[name]) for name in columns]
        )

    def _whole_row(self) -> Column:
        return struct(*_columns_except(self.stacked.columns, [SIDE, *self.one_sided]))

    def _copies(self, columns: Sequence[str]) -> DataFrame:
        return self.stacked.groupBy(*map(named, columns)).agg(*_side_counts())


def _has_incompatible_types(left: DataFrame, right: DataFrame, name: str) -> bool:
    types = {left.schema[name].dataType, right.schema[name].dataType}
    return len(types) > 1 and not all(
        isinstance(data_type, NumericType) for data_type in types
    )


def _split_by_side(df: DataFrame) -> list[DataFrame]:
    return [df.filter(col(SIDE) == side) for side in SIDES]


def _side_counts() -> list[Column]:
    return [count_if(col(SIDE) == side).alias(f"{side}_rows") for side in SIDES]


def _columns_except(columns: Sequence[str], excluded: Sequence[str]) -> list[Column]:
    return [named(name) for name in columns if name not in excluded]


def _sum_counts(
    df: DataFrame, by: Sequence[Column], count_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*by).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    )


def _format_value(value: Column, data_type: str) -> Column:
    """Format a value as a string, avoiding scientific notation for doubles with magnitude in [1e-4, 1e16)."""
    if data_type != "double":
        return value.cast("string")
    magnitude = F.abs(value)
    needs_fixed_point = ((magnitude >= 1e7) & (magnitude < 1e16)) | (
        (magnitude >= 1e-4) & (magnitude < 1e-3)
    )
    fixed_point = regexp_replace(
        value.cast("decimal(38,21)").cast("string"), r"(?<!\.)0+\z", ""
    )
    return (
        when(needs_fixed_point, fixed_point)
        .when(magnitude == 0, "0.0")
        .otherwise(value.cast("string"))
    )
