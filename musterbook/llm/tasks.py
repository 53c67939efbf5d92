"""Running Python over a DataFrame in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text handled at once. Working arrays are a small multiple of this, or of one longer text.
SLICE_BYTES = 2 << 20

Texts = list[bytes]


def as_bytes(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The values of a text or binary column, with null as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of whole rows with about ``SLICE_BYTES`` in ``column``, each with those values as bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        filled = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        cuts = [
            0,
            *(np.flatnonzero(np.diff(filled // SLICE_BYTES)) + 1).tolist(),
            batch.num_rows,
        ]
        for start, end in zip(cuts, cuts[1:]):
            rows = batch.slice(start, end - start)
            yield rows, as_bytes(rows[column])


def map_columns(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Run ``work`` over each partition's batches; it yields lists of columns in the order of ``ddl``."""
    schema = StructType.fromDDL(ddl)
    layout = to_arrow_schema(schema)

    def run(batches):
        for columns in work(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(columns, layout)
                ],
                layout,
            )

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Run ``work`` over each partition as a stream of tuples; it yields tuples in the order of ``ddl``."""

    def run(batches):
        held, size = [], 0
        for row in work(_iter_tuples(batches)):
            held.append(row)
            size += 100 + sum(
                len(value) for value in row if isinstance(value, (bytes, str, list))
            )
            if size >= SLICE_BYTES:
                yield list(zip(*held))
                held, size = [], 0
        if held:
            yield list(zip(*held))

    run.__name__ = work.__name__
    return map_columns(rows, run, ddl)


def map_texts(
    docs: DataFrame, describe: Callable[[Texts], Sequence], ddl: str
) -> DataFrame:
    """One row per row of ``docs``, without a shuffle: its ``doc_id`` and the columns that ``describe`` gives."""

    def run(batches):
        for rows, texts in iter_slices(batches):
            yield [rows["doc_id"], *describe(texts)]

    run.__name__ = describe.__name__
    return map_columns(select_id_and_text(docs), run, f"doc_id bigint, {ddl}")


def filter_texts(docs: DataFrame, keep: Callable[[Texts], Sequence[bool]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts ``keep`` accepts. Nothing is shuffled."""

    def kept_rows(batches):
        for rows, texts in iter_slices(batches):
            yield rows.filter(pa.array(keep(texts), pa.bool_()))

    # Arrow functions cannot take every column name, such as one with a dot.
    plain = docs.toDF(
        *[
            "text" if name.lower() == "text" else f"_{place}"
            for place, name in enumerate(docs.columns)
        ]
    )
    return plain.mapInArrow(kept_rows, plain.schema).toDF(*docs.columns)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the operators read, so that no other can clash with their own."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, step).columns]
            )
