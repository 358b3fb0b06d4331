"""Helpers for processing text on executors in Arrow batches of a few megabytes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.functions.sql import ident
from wearline.session import apply_default_settings

SLICE_SIZE = 2 << 20
# Stay just below a power of two, where the batch buffers would double in size.
BATCH_BYTES = 7 << 20
ROW_OVERHEAD = 64


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` unless already configured, and return ``df`` unchanged."""
    apply_default_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    return df


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slices(
    batches: Iterable[pa.RecordBatch], column: int | str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``slice_size`` bytes, or list items, of ``column`` each."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
        )
        for start, stop in pairwise(
            [*find_run_starts(cumulative_sizes // slice_size), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)
        # Arrow would otherwise retain its peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
    release_memory()


def annotate(
    df: DataFrame,
    column: str,
    added_ddl: str,
    compute_fn: Callable[..., Sequence],
    keep: Sequence[str] | None = None,
    extra_inputs: Sequence[Column] = (),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``compute_fn`` to slices of ``column``, without a shuffle.

    ``keep`` lists the input columns to pass through (all by default). An added column replaces an input column of the
    same name. The values of the ``extra_inputs`` expressions are passed to ``compute_fn`` as additional arguments.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_columns = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    input_columns = list(dict.fromkeys([*passthrough_columns, column]))
    column_index = input_columns.index(column)
    input_exprs = [*(col(ident(name)) for name in input_columns), *extra_inputs]
    input_df = df.select(
        *(expr.alias(f"_{index}") for index, expr in enumerate(input_exprs))
    )
    schema = StructType(
        [*input_df.schema.fields[: len(passthrough_columns)], *added_schema]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column_index, slice_size):
            results = zip(
                compute_fn(
                    batch.column(column_index), *batch.columns[len(input_columns) :]
                ),
                arrow_types,
                strict=True,
            )
            arrays = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in results
            ]
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_columns)], *arrays],
                names=schema.names,
            )

    return (
        limit_arrow_batch_size(input_df)
        .mapInArrow(process_batches, schema)
        .toDF(*passthrough_columns, *added_schema.names)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of an array of texts, in their original order.

    Attributes:
        distinct: the dictionary of unique words. Per-word computations run on this array.
        codes: for each occurrence, its index in ``distinct``.
        owners: for each occurrence, the index of its source text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            pc.list_parent_indices(word_lists).to_numpy()[is_word],
        )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to ``bytes``, many times faster than ``to_pylist``. Nulls are treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a table or record batch column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_column(
    values: np.ndarray | pa.Array, start_offsets: np.ndarray
) -> pa.Array:
    """Build a list array by splitting ``values`` at ``start_offsets``. The last list extends to the end."""
    return pa.ListArray.from_arrays(
        np.append(start_offsets, len(values)).astype(np.int32), values
    )


def split_list_column(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return a NumPy view of each list. This is the inverse of ``to_list_column``."""
    list_array = to_contiguous_array(column)
    values = list_array.values.to_numpy()
    return [
        values[start:stop] for start, stop in pairwise(list_array.offsets.to_numpy())
    ]
