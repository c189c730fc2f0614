"""Utilities for applying NumPy kernels to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from evenhand.functions.sql_text import quote_identifier

SLICE_LENGTH = 1 << 20

Kernel = Callable[[pa.Array], Sequence]


def named(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or spaces."""
    return col(quote_identifier(name))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about a million bytes or elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_fn(values).fill_null(0).to_numpy()
        slice_starts = find_run_starts((np.cumsum(lengths) - lengths) // SLICE_LENGTH)
        for start, end in pairwise([*slice_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    kernel: Kernel,
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``kernel`` to ``column`` and append its per-row results as the columns in ``schema``.

    The new columns follow the input columns listed in ``keep`` (all by default) and replace any
    with the same name, ignoring case.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in new_schema]
    replaced_cols = {name.lower() for name in new_schema.names}
    input_cols = df.columns
    keep_indices = (
        range(len(input_cols)) if keep is None else map(input_cols.index, keep)
    )
    passthrough_indices = [
        i for i in keep_indices if input_cols[i].lower() not in replaced_cols
    ]
    # Rename columns by position, since their names may be duplicated or hard to quote.
    positional_df = df.toDF(*[f"_{i}" for i in range(len(input_cols))])
    passthrough_cols = [f"_{i}" for i in passthrough_indices]
    source_col = f"_{input_cols.index(column)}"
    output_cols = [*passthrough_cols, *new_schema.names]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_col):
            results = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(
                    kernel(batch.column(source_col)), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*map(batch.column, passthrough_cols), *results], names=output_cols
            )

    output_schema = StructType(
        [*(positional_df.schema[name] for name in passthrough_cols), *new_schema]
    )
    result_df = positional_df.select(
        *dict.fromkeys([*passthrough_cols, source_col])
    ).mapInArrow(apply_kernel, output_schema)
    return result_df.toDF(
        *[input_cols[i] for i in passthrough_indices], *new_schema.names
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The last offset must equal ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value to avoid per-element serialization in Spark."""
    offset_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into a flat array and segment offsets."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    elements = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return elements, (offsets - offsets[0]) // elements.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
