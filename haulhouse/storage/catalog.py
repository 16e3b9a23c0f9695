"""Register stored tables in the Spark catalog so they can be queried with SQL."""

import logging
from collections.abc import Sequence
from hashlib import sha256
from threading import Lock
from typing import TYPE_CHECKING

from haulhouse.storage import masks

if TYPE_CHECKING:
    from haulhouse.storage.tables import Snapshot

logger = logging.getLogger(__name__)

_DIGEST_LENGTH = 16
_catalog_lock = Lock()


def publish(snapshot: "Snapshot", namespace: str, is_trial: bool) -> None:
    """Publish a table snapshot as a view named after the table's directory.

    Creates the namespace if needed. The view selects the snapshot's directories, registered as
    partitions of an external table. Altering the view is an atomic catalog update, so queries see
    either the old snapshot or the new one. With `is_trial`, the view is published only if its name
    is unused or belongs to another trial run.
    """
    spark = snapshot.spark
    database = _quote_identifier(namespace)
    parent, _, name = snapshot.location.rpartition("/")
    prefixes = {False: f"{name}_files_".lower(), True: f"{name}_trial_files_".lower()}
    schema = masks.to_storage_schema(snapshot.schema)
    backing_table = prefixes[is_trial] + _digest(snapshot.location + schema.json())
    with _catalog_lock:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(parent)}"
        )
        listing = spark.sql(
            f"SHOW TABLES IN {database} LIKE {_quote_literal(f'{name}*')}"
        ).collect()
        existing_tables = {
            row.tableName.lower() for row in listing if not row.isTemporary
        }
        prior_backing_tables = {
            table
            for table in existing_tables
            if table[:-_DIGEST_LENGTH] in prefixes.values()
        }
        is_owned_by_trial = any(
            table.startswith(prefixes[True]) for table in prior_backing_tables
        )
        if is_trial and name.lower() in existing_tables and not is_owned_by_trial:
            logger.warning(
                "%s.%s is taken; %s stays unnamed", namespace, name, snapshot.location
            )
            return
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{_quote_identifier(backing_table)} "
            f"({schema.toDDL()}, _folder STRING) USING parquet "
            f"PARTITIONED BY (_folder) LOCATION {_quote_literal(snapshot.location)}"
        )
        _define_view(
            snapshot,
            f"{database}.{_quote_identifier(name)}",
            f"{database}.{_quote_identifier(backing_table)}",
        )
        # These are external tables, so dropping them does not delete their data files.
        for stale_table in prior_backing_tables - {backing_table}:
            spark.sql(
                f"DROP TABLE IF EXISTS {database}.{_quote_identifier(stale_table)}"
            )


def _define_view(snapshot: "Snapshot", view: str, backing_table: str) -> None:
    def build_scan_sql(paths: Sequence[str]) -> str:
        partition_values = ", ".join(_quote_literal(_digest(path)) for path in paths)
        partition_filter = (
            f"_folder IN ({partition_values})" if partition_values else "false"
        )
        return (
            f"(SELECT * EXCEPT (_folder) FROM {backing_table} WHERE {partition_filter})"
        )

    partition_specs = [
        f"PARTITION (_folder = {_quote_literal(_digest(path))}) LOCATION {_quote_literal(path)}"
        for path in snapshot.paths()
    ]
    if partition_specs:
        snapshot.spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    query = masks.build_visible_rows_sql(
        build_scan_sql, snapshot.stacks(), snapshot.key
    )
    command = "ALTER" if snapshot.spark.catalog.tableExists(view) else "CREATE"
    snapshot.spark.sql(f"{command} VIEW {view} AS {query}")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
