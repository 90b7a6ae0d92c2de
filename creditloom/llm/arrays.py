"""Helpers for running NumPy code over Arrow batches of text in size-bounded chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target chunk size. Batches are split because intermediate arrays are a few dozen times larger than the input text.
PIECE_BYTES = 1 << 20

# Each task holds several off-heap copies of a batch, so use less than Spark's 64 MB default. Only applied if the
# session does not already set this option.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def text_or_empty(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    func: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to chunks of `input_col`.

    `func` returns one array per output column. Only `input_col`, which must hold non-null strings or lists, is sent
    to the Python worker. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch):
                columns = zip(func(chunk), arrow_fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_cast_to_field_type(*column) for column in columns],
                    fields=arrow_fields,
                )
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df)
    # Mark the UDF nondeterministic, or pushing down a filter on its result would duplicate the call.
    result = F.arrow_udf(process_batches, schema).asNondeterministic()(input_col)
    temp_col = f"computed_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, result)
        .withColumns({n: F.col(temp_col)[n] for n in schema.names})
        .drop(temp_col)
    )


def map_partitions_to_rows(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
) -> DataFrame:
    """Apply `func` to each partition's record batches and return the rows it yields, in batches of up to 256."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), 256):
            columns = zip(zip(*rows, strict=True), arrow_schema, strict=True)
            yield pa.record_batch(
                [_cast_to_field_type(*column) for column in columns],
                schema=arrow_schema,
            )

    limit_arrow_batch_size(df)
    return df.mapInArrow(process_partition, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of `batches` as tuples."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns),
                strict=True,
            )


def pieces(values: pa.Array, chunk_size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Slice a string or list array into chunks of about `chunk_size` bytes or elements, never splitting a row."""
    offsets = _get_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield values.slice(start, stop - start)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their start offsets, ending with the total length."""
    offsets = _get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their start offsets, ending with the total length."""
    offsets = _get_offsets(lists)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, ending with the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size at `BATCH_BYTES` for the session of `df`, unless a limit is already configured."""
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _get_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def _cast_to_field_type(
    values: Sequence | np.ndarray | pa.Array, field: pa.Field
) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )
