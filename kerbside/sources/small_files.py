"""Read and write Parquet tables with many small partitions on a mounted file system.

On such file systems, Spark's writer spawns up to three ``chmod`` processes per directory and moves each one
on the driver. Its reader collects every file name on the driver and sets up a Hadoop job per file. Here Spark
only distributes the work, and each task does its file I/O with Arrow. The directory layout matches Spark's.
"""

from __future__ import annotations

import itertools
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.functions.parsing import quote_identifier
from kerbside.sources.folders import (
    MARKER_OPTION,
    REPLACE_OPTIONS,
    SUCCESS_MARKER,
    Folder,
)

_FOLDER_COLUMN = "_folder"
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARACTERS = "%\"#'*/:=?\\{[]^"
_ROWS_PER_BATCH = 50_000
_FILES_PER_BATCH = 500

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_small_files(
    df: DataFrame, table_dir: Folder, partition_by: Sequence[str]
) -> None:
    """Overwrite the table with one file per partition per task. Partition values must not contain control characters.

    Files stay in a hidden staging directory until all are written. A retried task overwrites its own files.
    """
    options = REPLACE_OPTIONS | {MARKER_OPTION: "false"}
    df.limit(0).write.mode("overwrite").options(**options).partitionBy(
        *partition_by
    ).parquet(table_dir.path)
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    data_cols = [
        quote_identifier(name) for name in df.columns if name not in partition_by
    ]
    output_df = df.select(
        *data_cols,
        concat_ws("/", *map(_partition_folder_name, partition_by)).alias(
            _FOLDER_COLUMN
        ),
    )
    write = partial(_write, uri=f"{table_dir.uri()}/{staging_dir}")
    if (
        output_df.sortWithinPartitions(_FOLDER_COLUMN)
        .mapInArrow(write, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
    ):
        for name in table_dir.glob(f"{staging_dir}/*"):
            table_dir.rename(name, name.removeprefix(f"{staging_dir}/"))
        table_dir.remove_empty(staging_dir)
    table_dir.mark(SUCCESS_MARKER)


def read_small_files(
    table_dir: Folder, schema: str, partition_by: Sequence[str]
) -> DataFrame:
    """Read a full table with two or more partition levels, listing leaf directories and files on the executors."""
    spark = table_dir.spark
    fields = StructType.fromDDL(schema)
    parent_dirs = table_dir.glob("/".join(f"{name}=*" for name in partition_by[:-1]))
    data_schema = StructType(
        [field for field in fields if field.name not in partition_by]
    )
    read = partial(
        _read,
        uri=table_dir.uri(),
        stored=to_arrow_schema(data_schema),
        partition_by=partition_by,
    )
    partition_schema = StructType.fromDDL(
        ", ".join(f"{name} string" for name in partition_by)
    )
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return (
        spark.createDataFrame(pa.table({"path": pa.array(parent_dirs, pa.string())}))
        .repartition(num_tasks)
        .mapInArrow(partial(_list_files, uri=table_dir.uri()), "path string")
        .repartition(num_tasks)
        .mapInArrow(read, StructType([*data_schema, *partition_schema]))
        .select(
            *(
                col(quote_identifier(field.name)).cast(field.dataType)
                for field in fields
            )
        )
    )


def _partition_folder_name(name: str) -> Column:
    text = col(name).cast("string")
    escaped = reduce(
        lambda acc, char: replace(acc, lit(char), lit(f"%{ord(char):02X}")),
        _ESCAPED_CHARACTERS,
        text,
    )
    return concat(lit(f"{name}="), coalesce(escaped, lit(_NULL_PARTITION_NAME)))


def _write(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    task_context, num_files = TaskContext.get(), 0
    name = f"part-{task_context.partitionId():05d}.snappy.parquet"
    for partition_dir, group in itertools.groupby(
        _split_batches_by_folder(batches), itemgetter(0)
    ):
        partition_batches = map(itemgetter(1), group)
        first_batch = next(partition_batches)
        tmp_path = f"{root}/{partition_dir}/.{name}.{task_context.taskAttemptId()}"
        filesystem.create_dir(f"{root}/{partition_dir}")
        with (
            filesystem.open_output_stream(
                tmp_path, compression=None, buffer_size=2**16
            ) as file,
            pq.ParquetWriter(
                file, first_batch.schema, store_schema=False, write_page_checksum=True
            ) as writer,
        ):
            for batch in itertools.chain([first_batch], partition_batches):
                writer.write_batch(batch)
        filesystem.move(tmp_path, f"{root}/{partition_dir}/{name}")
        num_files += 1
    yield pa.record_batch({"files": [num_files]})


def _split_batches_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield each run of consecutive rows with the same partition directory, which must be the last column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[_FOLDER_COLUMN])
        data_batch = batch.select(range(batch.num_columns - 1))
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for partition_dir, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield partition_dir, data_batch.slice(start, end - start)


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for parent_dir in _iter_paths(batches):
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{root}/{parent_dir}", recursive=True)
        )
        paths = (
            entry.path.removeprefix(f"{root}/") for entry in entries if entry.is_file
        )
        visible_paths = [
            path for path in paths if "/." not in path and "/_" not in path
        ]
        yield pa.record_batch({"path": pa.array(visible_paths, pa.string())})


def _read(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    stored: pa.Schema,
    partition_by: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    buffer, num_rows = [], 0
    for path in _iter_paths(batches):
        with filesystem.open_input_file(f"{root}/{path}") as file:
            parquet_file = pq.ParquetFile(file, page_checksum_verification=True)
            # Cap the batch size, since Arrow allocates memory for a full batch even if the file has fewer rows.
            batch_size = min(max(parquet_file.metadata.num_rows, 1), _ROWS_PER_BATCH)
            for batch in parquet_file.iter_batches(batch_size, use_threads=False):
                buffer.append((path, pa.Table.from_batches([batch])))
                num_rows += batch.num_rows
                if num_rows >= _ROWS_PER_BATCH or len(buffer) >= _FILES_PER_BATCH:
                    yield from _concat_with_partition_values(
                        buffer, stored, partition_by
                    )
                    buffer, num_rows = [], 0
    if buffer:
        yield from _concat_with_partition_values(buffer, stored, partition_by)


def _concat_with_partition_values(
    buffer: list[tuple[str, pa.Table]], stored: pa.Schema, partition_by: Sequence[str]
) -> list[pa.RecordBatch]:
    """Concatenate the buffered tables and append string partition columns parsed from their file paths."""
    paths, tables = zip(*buffer)
    combined = pa.concat_tables(
        [*tables, stored.empty_table()], promote_options="default"
    )
    combined = combined.select(stored.names).cast(stored)
    table_indices = np.repeat(
        np.arange(len(tables)), [table.num_rows for table in tables]
    )
    for name, dir_names in zip(partition_by, zip(*(path.split("/") for path in paths))):
        raw_values = (dir_name.removeprefix(f"{name}=") for dir_name in dir_names)
        values = pa.array(
            [
                None if raw == _NULL_PARTITION_NAME else unquote(raw)
                for raw in raw_values
            ],
            pa.string(),
        )
        combined = combined.append_column(name, values.take(table_indices))
    return combined.combine_chunks().to_batches()
