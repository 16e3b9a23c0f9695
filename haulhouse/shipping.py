"""Distribute this package to Python workers on clusters where it is not installed."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from haulhouse.storage.files import OwnedFolder
from haulhouse.storage.scratch import get_shared_root

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to workers via shared storage, once per SparkContext."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        buffer = BytesIO()
        with ZipFile(buffer, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = OwnedFolder(spark, get_shared_root(spark), "haulhouse-code")
        folder.remove_on_exit()
        zip_name = f"{folder.location.rpartition('/')[2]}.zip"
        folder.write_bytes(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.absolute()}/{zip_name}")
        _shipped_contexts.add(spark.sparkContext)
