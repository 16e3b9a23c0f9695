"""Landing files named by partition and offset: topic/yyyy/MM/dd/HH/P-O.<format>.

P is the topic partition and O is the first offset, zero-padded to 20 digits, so a raw row's file
name and row number identify its position in the topic. Small Parquet files are written directly to
their final paths. Other files are written to a staging directory by Spark, which generates its own
file names, and tasks then move each file to its final path.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from posixpath import dirname

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lag,
    lit,
    regexp_extract,
    replace,
    sha2,
    split,
    struct,
    substring_index,
    try_make_timestamp,
    when,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from haulhouse import settings
from haulhouse.functions.times import HOUR, period_start
from haulhouse.ingest.landing import LANDED_RECORD, LandingArea, file_name
from haulhouse.ingest.small_files import resolve_filesystem, write_named_files
from haulhouse.operators.merge import append
from haulhouse.shipping import ship_package
from haulhouse.storage.files import Folder, OwnedFolder
from haulhouse.storage.scratch import materialize
from haulhouse.storage.tables import Table
from haulhouse.streaming import runner

_RECORD_KEY = ["topic", "topic_partition", "record_offset"]
_RUN_KEY = ["run", "topic_partition", "topic"]
_FILE_KEY = [*_RUN_KEY, "hour"]
_OFFSET_BUCKET_EXPR = "pmod(record_offset div 1000000, 4096)"
_FILE_NAME_PATTERN = r"\A[^/]+/(\d{4}/\d\d/\d\d/\d\d/\d+-\d+)\.%s\z"
_PATH_DEPTH = 6


def parse_file_name(path: Column | str, extension: str = "avro") -> dict[str, Column]:
    """Parse `landing_hour`, `topic_partition` and `start_offset` from a path; null if invalid."""
    numeric_path = replace(
        regexp_extract(path, _FILE_NAME_PATTERN % extension, 1), lit("-"), lit("/")
    )
    parts = split(numeric_path, "/")
    *time_parts, partition, offset = [
        get(parts, index).try_cast("bigint") for index in range(6)
    ]
    hour = try_make_timestamp(*time_parts, lit(0), lit(0), lit("UTC"))
    return {"landing_hour": hour, "topic_partition": partition, "start_offset": offset}


@dataclass(frozen=True)
class NamedLandingArea(LandingArea):
    """A landing area that names files by offset and deduplicates redelivered records.

    A table tracks the offsets landed so far. Each batch commits its offsets last, so replaying a
    batch after a restart produces the same files with the same names. The location must be
    accessible to pyarrow.
    """

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        ship_package(self.spark)
        self._lay_out()
        return runner.for_each_batch(
            records_df, lambda batch_df, _: self._land(batch_df)
        )

    def _land(self, batch_df: DataFrame) -> None:
        offsets_table = Table(
            self.spark, f"{self.location}/offsets", _OFFSET_BUCKET_EXPR
        )
        snapshot = offsets_table.snapshot()
        new_df = batch_df
        if snapshot.exists:
            new_df = batch_df.join(
                snapshot.read(snapshot.blocks_of(batch_df)), _RECORD_KEY, "anti"
            )

        num_tasks = settings.estimate_task_count(self.spark, batch_df.count())
        num_tasks = num_tasks or self.spark.sparkContext.defaultParallelism
        records_df = self._in_runs(new_df, num_tasks)
        if self._is_listed():
            row_number = F.row_number().over(
                Window.partitionBy(*_FILE_KEY).orderBy("record_offset")
            )
            path = file_name(col("topic"), "arrived_at", "record_offset", self.format)
            named_df = records_df.withColumn("path", when(row_number == 1, path))
            sorted_df = named_df.sortWithinPartitions(*_FILE_KEY, "record_offset")
            root = Folder(self.spark, self.files)
            written_files = write_named_files(
                sorted_df.select(*batch_df.columns, "path"), root
            )
            self._listing.add(snapshot.version, written_files)
        else:
            self._write_staged(records_df, num_tasks)
        append(offsets_table, new_df.select(_RECORD_KEY))

    def _in_runs(self, records_df: DataFrame, num_tasks: int) -> DataFrame:
        """Add `run` and `hour`, deduplicate, and repartition so that one task writes each file."""
        # Each file stays within one offset range (a run), which caps its size without having to
        # count records in order.
        offset_range = expr(f"record_offset div {self.records_per_file:d}")
        keyed_df = records_df.withColumns(
            {"run": offset_range, "hour": period_start("arrived_at", HOUR)}
        )
        # Deduplicate locally before the shuffle so that heavy duplication cannot skew one task.
        partitioned_df = keyed_df.mapInArrow(
            _deduplicate_batches, keyed_df.schema
        ).repartition(num_tasks, *_RUN_KEY)
        offset = struct("record_offset")
        prev_offset = lag(offset).over(
            Window.partitionBy(*_RUN_KEY).orderBy("record_offset")
        )
        flagged_df = partitioned_df.withColumn(
            "is_copy", prev_offset.eqNullSafe(offset)
        )
        return flagged_df.filter("NOT is_copy").drop("is_copy")

    def _write_staged(self, records_df: DataFrame, num_tasks: int) -> None:
        first_offset = F.min("record_offset").over(Window.partitionBy(*_FILE_KEY))
        path = file_name(col("topic"), "arrived_at", first_offset, self.format)
        named_df = records_df.withColumn("name", path).drop("run", "hour")
        named_df = materialize(named_df.withColumn("slot", sha2("name", 256)))
        sorted_df = named_df.repartition(num_tasks, "slot").sortWithinPartitions(
            "slot", "record_offset"
        )
        staging = OwnedFolder(self.spark, self.location, "staging")
        try:
            sorted_df.drop("name").write.save(
                staging.location, self.format, "append", "slot"
            )
            mover = _StagedFileMover(
                staging.absolute(), Folder(self.spark, self.files).absolute()
            )
            files_df = named_df.select("slot", "name").distinct().repartition(num_tasks)
            files_df.mapInArrow(mover, files_df.schema).write.save(
                format="noop", mode="append"
            )
        finally:
            staging.remove()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        records_df = reader.load(
            self.files, self.format, LANDED_RECORD, recursiveFileLookup=True
        )
        path = substring_index("_metadata.file_path", "/", -_PATH_DEPTH)
        return self._with_lineage(records_df, path, self._hour_of(path))

    def _hour_of(self, path: Column) -> Column:
        return parse_file_name(path, self.format)["landing_hour"]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first record per topic, partition and offset within each Arrow batch."""
    for batch in batches:
        indexed_keys = pa.table(batch.select(_RECORD_KEY)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_rows = indexed_keys.group_by(_RECORD_KEY, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].combine_chunks())


@dataclass(frozen=True)
class _StagedFileMover:
    """Moves staged files to their final paths. A retried task may find some already moved."""

    staging: str
    target: str

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, staging), (_, target) = resolve_filesystem(
            self.staging
        ), resolve_filesystem(self.target)
        for batch in batches:
            for slot, path in zip(batch["slot"].to_pylist(), batch["name"].to_pylist()):
                fs.create_dir(dirname(f"{target}/{path}"))
                for file_info in fs.get_file_info(
                    FileSelector(f"{staging}/slot={slot}")
                ):
                    if file_info.base_name.startswith("part-"):
                        fs.move(file_info.path, f"{target}/{path}")
            yield batch
