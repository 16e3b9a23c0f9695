"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from haulhouse import settings
from haulhouse.storage.files import OwnedFolder

logger = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_scoped_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[str, OwnedFolder] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only local sessions may leave it unset; they fall back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_folder = OwnedFolder(spark, Path(tempfile.gettempdir()).as_uri(), "haulhouse")
    temp_folder.remove_on_exit()
    sc.setCheckpointDir(temp_folder.location)
    return sc.getCheckpointDir()


def get_work_root(spark: SparkSession) -> str:
    """Return the default output directory for tables and models."""
    configured_root = spark.conf.get(settings.WORK_ROOT, None)
    return (
        configured_root.rstrip("/")
        if configured_root
        else f"{get_shared_root(spark)}/haulhouse"
    )


def new_work_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the work root. It is not cleaned up automatically."""
    location = f"{get_work_root(spark)}/{prefix}-{uuid4().hex}"
    logger.info("%s goes to %s", prefix, location)
    return location


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write `df` to shared scratch space as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a row-based checkpoint, it allows
    column pruning on later reads and gives the planner accurate size statistics. With
    `free_shuffles`, upstream shuffle files are deleted immediately instead of waiting for garbage
    collection.
    """
    return _write_and_reload(df, _scoped_folder.get(), free_shuffles)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data materialized inside the `with` block when it exits.

    Unscoped scratch data is kept until the application ends, so it grows without bound in a stream.
    Yields a function like `materialize` for results that must outlive the scope.
    """
    outer_folder = _scoped_folder.get()
    folder = OwnedFolder(spark, get_shared_root(spark), "haulhouse-scratch")
    token = _scoped_folder.set(folder)
    try:
        yield lambda df: _write_and_reload(df, outer_folder, free_shuffles=True)
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _write_and_reload(
    df: DataFrame, folder: OwnedFolder | None, free_shuffles: bool
) -> DataFrame:
    spark = df.sparkSession
    location = f"{(folder or _get_application_folder(spark)).location}/{uuid4().hex}"
    output_df = (
        settings.with_settings(df, _SHUFFLE_CLEANUP_SETTINGS) if free_shuffles else df
    )
    output_df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    root = get_shared_root(spark)
    if root not in _application_folders:
        _application_folders[root] = OwnedFolder(spark, root, "haulhouse-scratch")
        _application_folders[root].remove_on_exit()
    return _application_folders[root]
