"""Partitioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a directory in place exposes partial writes. Instead,
Spark writes new directories next to the existing ones, and a small commit file then lists the
directories that make up each table partition (called a "block" in this API):

    <location>/data/<write id>/_block=<block>/part-*.parquet
    <location>/commits/<version>.json

Updates are merge-on-read: a write adds only the new rows and one delete marker ("mask") per changed
key, and reads exclude the older rows of those keys with an anti join. A run that fails before its
commit leaves the table unchanged. Files are never deleted.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import inf
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, unix_micros, xxhash64
from pyspark.sql.types import StructType

from haulhouse import settings
from haulhouse.storage import catalog, masks
from haulhouse.storage.files import Folder

logger = logging.getLogger(__name__)

MAX_TRIP_BLOCKS = 4096
LOAD_TIME = "ingested_at"
_BLOCK = "_block"
_LANE = "_lane"
_LANES_PER_BLOCK = 16


def build_trip_block_expression(spark: SparkSession) -> str:
    """Return the partition expression for tables keyed by trip.

    Trip IDs are sequential, so new changes fall into a few ID ranges and a merge does not touch
    older ranges. Ranges wrap around, which bounds the partition count regardless of the IDs.
    """
    return f"pmod(trip_id div {settings.get_trips_per_block(spark)}, {MAX_TRIP_BLOCKS})"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The failed write is not visible; retry it."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable table version. Version 0 is the table before its first commit.

    `key` lists the key columns of the delete markers. `latest_load` is the maximum ingestion time
    written since the last overwrite, in microseconds. `refiled` marks a version that reorganised
    files without changing any rows. `mask_bytes` maps each active write to the size of its delete
    markers.
    """

    spark: SparkSession
    location: str
    version: int = 0
    block_by: str | None = None
    schema: StructType | None = None
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    key: Sequence[str] = ()
    latest_load: int | None = None
    refiled: bool = False
    mask_bytes: Mapping[str, int] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    def has_columns(self, names: Collection[str]) -> bool:
        """Return whether the table exists and contains all the given columns."""
        return self.exists and set(names) <= set(self.schema.names)

    def paths(self, blocks: Collection[str] | None = None) -> list[str]:
        """Return data paths for the given partitions (default: all), oldest first within each."""
        selected = self.folders if blocks is None else blocks
        return [
            f"{self.location}/{name}"
            for key in selected
            for name in self.folders.get(key, [])
        ]

    def stacks(self, blocks: Collection[str] | None = None) -> list[list[str]]:
        """Return the same data paths as `paths`, grouped by partition."""
        return [
            self.paths([block])
            for block in (self.folders if blocks is None else blocks)
        ]

    def read(self, blocks: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        return self.read_stacks(self.stacks(blocks))

    def read_stacks(self, path_groups: Sequence[Sequence[str]]) -> DataFrame:
        """Read the given paths, excluding rows superseded by a delete marker in a later path."""
        write_ids = {
            _parse_write_id(path, self.block_by)
            for group in path_groups
            for path in group[1:]
        }
        total_mask_bytes = sum(
            self.mask_bytes.get(write_id, inf) for write_id in write_ids
        )
        can_broadcast = total_mask_bytes <= settings.get_broadcast_threshold(self.spark)
        return masks.read_visible_rows(self.scan, path_groups, self.key, can_broadcast)

    def scan(self, paths: Collection[str]) -> DataFrame:
        """Read all rows in `paths`, including delete markers. Columns added later are null."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self.location}")
        schema = masks.to_storage_schema(self.schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*sorted(paths))

    def stored_rows(self, blocks: Collection[str] | None = None) -> int:
        """Count physical rows in these partitions, including masked rows. Reads no columns."""
        paths = self.paths(blocks)
        return self.scan(paths).count() if paths else 0

    def block_sizes(self, df: DataFrame, weight: Column) -> dict[str, int]:
        """Return the sum of `weight` over `df` for each target partition."""
        block = expr(self.block_by or "0").cast("string")
        return dict(df.groupBy(block.alias(_BLOCK)).agg(F.sum(weight)).collect())

    def blocks_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows of `df` map to."""
        block = expr(self.block_by or "0").cast("string")
        return [row[0] for row in df.select(block).distinct().collect()]


class Table:
    """A versioned table that supports a single writer and concurrent readers.

    `block_by` is the SQL partition expression; it must be non-null and have low cardinality. A
    table keeps its original expression until it is overwritten. If `namespace` is set, each version
    is also published to the Spark catalog under the table's directory name. A `trial` table never
    replaces the catalog entry of a non-trial table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        block_by: str | None = None,
        namespace: str | None = None,
        trial: bool = False,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.block_by = block_by
        self.namespace = namespace
        self.trial = trial
        self.name = self.location.rpartition("/")[2]
        self._commits = Folder(spark, f"{self.location}/commits")
        self._seen_version = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version (default: latest)."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.location, block_by=self.block_by)
        commit = json.loads(self._commits.read_text(_commit_file_name(version)))
        commit["schema"] = StructType.fromJson(commit["schema"])
        return Snapshot(self.spark, self.location, version, **commit)

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read()

    def overwrite(
        self,
        df: DataFrame,
        properties: Mapping[str, Any] | None = None,
        regroup: bool = True,
    ) -> Snapshot:
        """Replace the table's data, schema and properties."""
        empty_base = Snapshot(
            self.spark, self.location, self._latest_version(), self.block_by
        )
        return self.commit(empty_base, df, properties=properties, regroup=regroup)

    def commit(
        self,
        base: Snapshot,
        df: DataFrame,
        replacing: Collection[str] = (),
        properties: Mapping[str, Any] | None = None,
        regroup: bool = True,
        masking: DataFrame | None = None,
        refiled: bool = False,
    ) -> Snapshot:
        """Commit the version after `base`, dropping the `replacing` partitions and appending `df`.

        Existing rows for the distinct keys in `masking` are logically deleted; a key must determine
        its partition. New columns in `df` are appended to the schema, and columns missing from `df`
        are retained. Rows are shuffled by partition so that not every task writes a file to every
        partition; disable `regroup` when each task is already known to cover only a few partitions.
        """
        schema = _evolve_schema(base.schema, df.schema)
        version = base.version + 1
        key = base.key if masking is None else masking.columns
        if base.key and set(key) != set(base.key):
            raise ValueError(f"{self.location} is merged on {base.key}, not on {key}")
        dropped = set(replacing)
        folders = {
            block: names
            for block, names in base.folders.items()
            if block not in dropped
        }
        versioned_df = masks.build_versioned_rows(df, masking, version)
        new_folders, latest_load = self._write(versioned_df, base.block_by, regroup)
        for block, name in new_folders.items():
            folders[block] = [*folders.get(block, []), name]
        mask_bytes = dict(base.mask_bytes)
        for write_id in {
            _parse_write_id(name, base.block_by) for name in new_folders.values()
        }:
            mask_bytes[write_id] = 0 if masking is None else masks.size_of(masking)
        active_ids = {
            _parse_write_id(name, base.block_by)
            for names in folders.values()
            for name in names
        }
        commit = {
            "block_by": base.block_by,
            "schema": schema.jsonValue(),
            "folders": folders,
            "properties": {**base.properties, **(properties or {})},
            "key": key,
            "latest_load": max({base.latest_load, latest_load} - {None}, default=None),
            "refiled": refiled,
            "mask_bytes": {
                write_id: size
                for write_id, size in mask_bytes.items()
                if write_id in active_ids
            },
        }
        try:
            self._commits.create_text(_commit_file_name(version), json.dumps(commit))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.location} changed during this write"
            ) from exc
        logger.info(
            "%s v%d: wrote %d of %d blocks",
            self.name,
            version,
            len(new_folders),
            len(folders),
        )
        self.publish()
        return self.snapshot(version)

    def publish(self) -> None:
        """Publish the latest version to the Spark catalog if a namespace is set."""
        if self.namespace and (snapshot := self.snapshot()).exists:
            snapshot = replace(
                snapshot, location=Folder(self.spark, self.location).absolute()
            )
            catalog.publish(snapshot, self.namespace, self.trial)

    def superseded_paths(self, versions_kept: int = 2) -> list[str]:
        """Return data paths referenced only by expired versions, for a retention job to remove."""
        latest = self._latest_version()
        min_retained = max(latest - max(versions_kept, 1) + 1, 1)

        def get_paths(versions: range) -> set[str]:
            return {
                path for version in versions for path in self.snapshot(version).paths()
            }

        return sorted(
            get_paths(range(1, min_retained))
            - get_paths(range(min_retained, latest + 1))
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list all commit files.
        """
        version, step = self._seen_version, 1
        while step:
            if self._commits.holds(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_version = version
        return version

    def _write(
        self, df: DataFrame, block_by: str | None, regroup: bool
    ) -> tuple[dict[str, str], int | None]:
        """Stage `df` for a commit; return its directories and maximum ingestion time."""
        write_dir = f"data/{uuid4().hex}"
        target = f"{self.location}/{write_dir}"
        output_df = df.withColumn(_BLOCK, expr(block_by)) if block_by else df
        if block_by and regroup:
            # Salt each partition across a few tasks; AQE splits any that are still too large.
            salt = pmod(xxhash64(*df.columns[:2]), lit(_LANES_PER_BLOCK))
            output_df = (
                output_df.withColumn(_LANE, salt)
                .hint("rebalance", _BLOCK, _LANE)
                .drop(_LANE)
            )
        observation = Observation() if LOAD_TIME in df.columns else None
        if observation:
            output_df = output_df.observe(
                observation, F.max(unix_micros(LOAD_TIME)).alias("latest")
            )
        output_df.write.parquet(target, partitionBy=block_by and _BLOCK)
        latest_load = observation and observation.get["latest"]
        if not block_by:
            return {"0": write_dir}, latest_load
        prefix = f"{_BLOCK}="
        subdirs = [
            name
            for name in Folder(self.spark, target).names()
            if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}" for name in subdirs
        }, latest_load


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_write_id(folder: str, block_by: str | None) -> str:
    return folder.split("/")[-2 if block_by else -1]


def _evolve_schema(stored: StructType | None, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raise TypeError if a column's type changes."""
    columns = {column.name: column for column in stored or []}
    for column in incoming.toNullable():
        existing = columns.setdefault(column.name, column)
        if existing.dataType != column.dataType:
            raise TypeError(
                f"Column {column.name} is stored as {existing.dataType.simpleString()}, "
                f"not {column.dataType.simpleString()}; rebuild the table to change it."
            )
    return StructType(list(columns.values()))
