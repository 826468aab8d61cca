"""Helpers for running Python functions in Spark tasks on size-bounded blocks of text."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jamflow.llm.corpus import unique_column_name
from jamflow.session import SMALL_ARROW_BATCH_CONF

# Small enough for the arrays built from one block to fit in a CPU core's cache.
BLOCK_SIZE = 256 * 1024


def compute_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func`` with one list per input column.

    Only ``input_cols`` are sent to the Python worker. Each call receives about ``block_size`` bytes
    or elements of the first input column. Rows are never split across calls.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _column_block_slices(batch.field(0), block_size):
                columns = func(*(to_list(column[block]) for column in batch.flatten()))
                yield pa.record_batch(
                    list(columns), schema=arrow_schema
                ).to_struct_array()
        _release_memory()

    _limit_arrow_batch_size(df)
    # Mark the UDF as nondeterministic so that a filter on its result doesn't evaluate it twice.
    udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    output_cols = {name: col(result_col)[name] for name in output_schema.names}
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns(output_cols)
        .drop(result_col)
    )


def expand_texts(
    df: DataFrame, func: Callable[[list], Sequence], schema: str
) -> DataFrame:
    """Expand each ``text`` into zero or more rows, preserving the other columns.

    ``func`` takes a block of texts and returns columns. The first holds the index of each output
    row's source text within the block, and the rest match ``schema``.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _column_block_slices(batch["text"], BLOCK_SIZE):
                source_indices, *columns = func(to_list(batch["text"][block]))
                passthrough = (
                    batch[block]
                    .drop_columns("text")
                    .take(pa.array(source_indices, pa.int64()))
                )
                added = pa.record_batch(columns, schema=arrow_schema)
                names = passthrough.schema.names + added.schema.names
                yield pa.record_batch(passthrough.columns + added.columns, names=names)
        _release_memory()

    _limit_arrow_batch_size(df)
    return df.mapInArrow(
        process_batches, StructType(df.drop("text").schema.fields + added_schema.fields)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, preserving their order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 1_000]
            for batch in batches
            for i in range(0, len(batch), 1_000)
        )
        rows = chain.from_iterable(
            zip(*map(to_list, chunk.columns)) for chunk in chunks
        )
        for results in batched(func(rows), 10_000):
            yield pa.record_batch(
                rows_to_columns(results, len(arrow_schema)), schema=arrow_schema
            )
        _release_memory()

    _limit_arrow_batch_size(df)
    return df.mapInArrow(process_batches, schema)


def rows_to_columns(rows: Iterable[Sequence], n_columns: int) -> list[list]:
    """Transpose rows into columns, returning ``n_columns`` empty lists if there are no rows."""
    return [list(column) for column in zip(*rows)] or [[] for _ in range(n_columns)]


def block_slices(sizes: Sequence[int], block_size: int = BLOCK_SIZE) -> list[slice]:
    """Return slices that group consecutive rows into blocks of about ``block_size``.

    A block may exceed ``block_size``, but by less than the size of its last row.
    """
    sizes = np.asarray(sizes, dtype=np.int64) + 1
    block_ids = (np.cumsum(sizes) - sizes) // block_size
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, replacing invalid UTF-8 (allowed by Spark) with U+FFFD."""
    if not (pa.types.is_string(column.type) or pa.types.is_large_string(column.type)):
        return column.to_pylist()
    raw = column.cast(pa.large_binary()).to_pylist()
    return [None if text is None else text.decode(errors="replace") for text in raw]


def _column_block_slices(column: pa.Array, block_size: int) -> list[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return block_slices(length_func(column).fill_null(0).to_numpy(), block_size)


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Set the session's Arrow batch size limits unless they are already configured.

    Spark reads these settings when a plan is executed.
    """
    conf = df.sparkSession.conf
    for name, value in SMALL_ARROW_BATCH_CONF.items():
        if conf.get(name, None) is None:
            conf.set(name, value)


def _release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks, and the Arrow and libc allocators both retain freed
    memory. Over the stages of a job, a worker's usage would otherwise grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
