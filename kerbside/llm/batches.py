"""How tasks meet Python: Arrow data in pieces of bounded size, and models sent once per executor."""

from __future__ import annotations

import ctypes
import pickle
import sys
import typing
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kerbside.llm.arrays import run_offsets, slice_by_weight

# Work arrays are many times the size of their text; at this size they stay in the processor's cache.
CHUNK_BYTES = 256 * 1024
_ROW_BYTES = 32
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * CHUNK_BYTES

Model = TypeVar("Model")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size. Each call of the result, in a task, gives a fresh copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    release_memory()
    return lambda: pickle.loads(broadcast.value)


def release_memory() -> None:
    """Hand freed memory back to the system. Else a long-lived process stays as large as its largest step."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def limit_batch_size(spark: SparkSession) -> None:
    """Have the session send Python about ``BATCH_BYTES`` at a time, unless it names a size itself.

    Spark's own batches of text weigh tens of megabytes, and a task holds several copies of one outside
    the heap. The setting stays, since plans run after they are returned. No result depends on it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` over batches of bounded size."""
    limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def chunked_udf(
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    model: Callable[[], Any] | None = None,
) -> Callable[[Column | str], Column]:
    """A function of one column that returns a struct of ``schema``.

    ``compute`` maps a piece of the column to one sequence per field. If there is a ``model``, it is
    loaded once per task and passed first.
    """
    kind = StructType.fromDDL(schema)
    fields = list(to_arrow_type(kind))

    def apply(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        loaded = [model()] if model else []
        for batch in batches:
            for piece in chunk_slices(batch):
                results = compute(*loaded, batch[piece])
                yield pa.StructArray.from_arrays(
                    [_to_arrow_array(results[f.name], f.type) for f in fields],
                    fields=fields,
                )
        loaded.clear()
        release_memory()

    apply.__name__ = getattr(compute, "func", compute).__name__.strip("_")
    return arrow_udf(apply, kind)


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns. It is evaluated once, however they are filtered later."""
    limit_batch_size(rows.sparkSession)
    names = rows.select(result).schema[0].dataType.names
    return rows.select(*columns_except(rows, names), inline(array(result)))


def columns_except(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in names
    ]


def batch_maker(schema: str) -> Callable[..., pa.RecordBatch]:
    """A function for tasks that makes a record batch of ``schema`` from sequences passed by name."""
    fields = pa.schema(to_arrow_type(StructType.fromDDL(schema)))
    return lambda **columns: pa.record_batch(
        [_to_arrow_array(columns[f.name], f.type) for f in fields], schema=fields
    )


def chunk_slices(values: pa.Array | pa.ChunkedArray) -> list[slice]:
    """Slices of about ``PIECE_BYTES``. A longer value is never cut."""
    return slice_by_weight(_value_sizes(values), CHUNK_BYTES)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], payload: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by ``keys`` into pieces of about ``PIECE_BYTES`` that divide no group.

    For many small groups this is far cheaper than a call per group. The caller bounds their size.
    """
    unfinished = None
    for batch in filter(len, batches):
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        bounds = run_offsets(*(rows[key].to_numpy() for key in keys))
        weights = np.add.reduceat(_value_sizes(rows[payload]), bounds[:-1])
        for groups in slice_by_weight(weights[:-1], CHUNK_BYTES):
            yield rows[bounds[groups.start] : bounds[groups.stop]]
        unfinished = rows[bounds[-2] :]
    if unfinished is not None:
        yield unfinished


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings laid end to end, and the bounds between the strings. Null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _value_sizes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The sizes of strings or lists, or of the first field of structs."""
    if pa.types.is_struct(values.type):
        values = pc.struct_field(values, 0)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
