"""Write and read CSV files with a lossless round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, and a fixed line separator preserves line breaks inside values.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one file per partition, named in partition order. Empty strings are quoted; nulls are not."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.mode("overwrite").options(**_CSV_OPTIONS, **whitespace_options).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or a malformed record."""
    # The default nullValue would also match quoted empty strings.
    null_sentinel = uuid.uuid4().hex
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, **strict_options, multiLine=True, nullValue=null_sentinel
        )
        .csv(path)
    )
