"""Read and write large numbers of small Parquet files.

Spark's built-in readers and writers add many milliseconds of overhead per file and keep every file
name in driver memory. Here Spark only groups and sorts the rows, tasks do the file I/O with Arrow,
and file names are passed around as DataFrame rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from posixpath import dirname
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, rtrim
from pyspark.sql.types import StructType

from haulhouse.shipping import ship_package
from haulhouse.storage.files import Folder, OwnedFolder

MAX_RECORDS = 10_000

_NAMES_PER_LIST = 100
_LINE_BYTES = 256
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class FileManifest:
    """Manifest of committed file names, stored as one folder of small text files per batch.

    Lines are padded to a fixed width so that `maxBytesPerTrigger` limits the number of file names.
    """

    spark: SparkSession
    location: str
    names_per_load: int

    def add(self, batch_id: int, files_df: DataFrame) -> None:
        """Atomically commit a batch's file names. `files_df` is not evaluated if the batch exists."""
        batch_dir = f"{batch_id:010d}"
        if Folder(self.spark, self.location).holds(batch_dir):
            return
        lines_df = files_df.select(format_string(f"%-{_LINE_BYTES - 1}s", "file_name"))
        writer = lines_df.write.option(
            "maxRecordsPerFile", min(self.names_per_load, _NAMES_PER_LIST)
        )
        staging = OwnedFolder(self.spark, dirname(self.location), "staging")
        try:
            writer.text(f"{staging.location}/{batch_dir}", compression="none")
            staging.hand_over(batch_dir, Folder(self.spark, self.location))
        finally:
            staging.remove()

    def read(self) -> DataFrame:
        """Return every `file_name` in the manifest."""
        lines_df = self.spark.read.text(self.location, recursiveFileLookup=True)
        return lines_df.select(rtrim("value").alias("file_name"))

    def stream(self) -> DataFrame:
        """Stream the file names. Each micro-batch reads one or more whole manifest files."""
        max_bytes = self.names_per_load * _LINE_BYTES
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes)
        lines_df = reader.text(self.location, recursiveFileLookup=True)
        return lines_df.select(rtrim("value").alias("file_name"))


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for an absolute URI."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)


def is_supported_location(folder: Folder) -> bool:
    """Return whether the folder exists, is accessible to Arrow and supports atomic renames."""
    if not folder.renames_in_one_step():
        return False
    try:
        fs, path = resolve_filesystem(folder.absolute())
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def write_named_files(df: DataFrame, root: Folder) -> DataFrame:
    """Return a DataFrame of `file_name` values that writes `df` under `root` when evaluated.

    A non-null `path` starts that file. Subsequent rows with a null `path` go to the same file.
    """
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_write, root.absolute(), None), "file_name string")


def write_in_folders(df: DataFrame, root: Folder, rows_per_file: int) -> DataFrame:
    """Like `write_named_files`, but split consecutive rows into new files in the folder `path`.

    File names are unique per attempt, so a retried task never overwrites a committed file.
    """
    ship_package(df.sparkSession)
    return df.mapInArrow(
        partial(_write, root.absolute(), rows_per_file), "file_name string"
    )


def read_files(files_df: DataFrame, root: Folder, schema: str) -> DataFrame:
    """Read each `file_name`, adding the columns of `files_df` and a 1-based `row_number`."""
    ship_package(files_df.sparkSession)
    output_schema = StructType([*StructType.fromDDL(schema), *files_df.schema]).add(
        "row_number", "long"
    )
    return files_df.mapInArrow(partial(_read, root.absolute()), output_schema)


def _chunk_by_path(
    batches: Iterator[pa.RecordBatch], max_rows: int | None
) -> Iterator[pa.Table]:
    """Yield chunks of up to `max_rows` consecutive rows per path. Chunks may span batches."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        paths = pc.fill_null_forward(table["path"].combine_chunks())
        spans = pairwise([0, *pc.run_end_encode(paths).run_ends.to_pylist()])
        starts = [
            start for span in spans for start in range(*span, max_rows or len(table))
        ]
        yield from (table[start:end] for start, end in pairwise(starts))
        pending_batches = table[starts[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _write(
    root: str, rows_per_file: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root_path = resolve_filesystem(root)
    attempt_id = uuid4().hex
    folder = None
    file_names = []
    for part_index, chunk in enumerate(_chunk_by_path(batches, rows_per_file)):
        path = chunk["path"][0].as_py()
        file_name = (
            f"{path}/part-{attempt_id}-{part_index:06d}.parquet"
            if rows_per_file
            else path
        )
        if folder != dirname(f"{root_path}/{file_name}"):
            fs.create_dir(folder := dirname(f"{root_path}/{file_name}"))
        buffer = pa.BufferOutputStream()
        pq.write_table(
            chunk.drop_columns("path"), buffer, use_dictionary=False, store_schema=False
        )
        with fs.open_output_stream(
            f"{folder}/.{attempt_id}", compression=None
        ) as temp_file:
            temp_file.write(buffer.getvalue())
        fs.move(f"{folder}/.{attempt_id}", f"{root_path}/{file_name}")
        file_names.append(file_name)
        if len(file_names) == _NAMES_PER_LIST:
            yield pa.record_batch({"file_name": file_names})
            file_names = []
    if file_names:
        yield pa.record_batch({"file_name": file_names})


def _read(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root_path = resolve_filesystem(root)
    for batch in batches:
        tables, buffered_bytes = [], 0
        for files_read, file_name in enumerate(batch["file_name"].to_pylist(), start=1):
            with fs.open_input_file(f"{root_path}/{file_name}") as file:
                parquet_file = pq.ParquetFile(pa.BufferReader(file.read_buffer()))
            tables.append(parquet_file.read(use_threads=False))
            buffered_bytes += tables[-1].get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                yield from _with_file_metadata(
                    tables, batch[files_read - len(tables) : files_read]
                ).to_batches()
                tables, buffered_bytes = [], 0


def _with_file_metadata(
    tables: list[pa.Table], file_metadata: pa.RecordBatch
) -> pa.Table:
    combined = pa.concat_tables(tables).combine_chunks()
    row_counts = np.array([len(table) for table in tables])
    file_indices = np.repeat(np.arange(len(file_metadata)), row_counts)
    row_numbers = (
        np.arange(1, len(combined) + 1)
        - (row_counts.cumsum() - row_counts)[file_indices]
    )
    columns = [
        *combined.columns,
        *file_metadata.take(file_indices).columns,
        pa.array(row_numbers),
    ]
    return pa.table(
        columns, [*combined.column_names, *file_metadata.column_names, "row_number"]
    )
