"""Column-level transformations. All are projections and require no shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from musterbook.errors import MissingColumnError
from musterbook.functions.numbers import nan_as_null


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted because sheet headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing every missing column."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks the columns {', '.join(missing)}")
    return df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising if any is missing. ``DataFrame.drop`` would hide a schema change."""
    return require_columns(df, names).drop(*names)


def insert_column(df: DataFrame, name: str, value: Column, after: str) -> DataFrame:
    """Insert a column immediately after another, for consumers that read columns by position."""
    columns = [named(existing) for existing in require_columns(df, [after]).columns]
    columns.insert(df.columns.index(after) + 1, value.alias(name))
    return df.select(*columns)


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: nan_as_null(named(name)) for name in float_cols})
