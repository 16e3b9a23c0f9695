"""Upsert, append and delete operations on stored tables.

A merge writes only the groups affected by its input, in a single commit. Merges are idempotent,
which makes it safe to retry interrupted runs and replay batches. A block is compacted only when
the data merged into it exceeds its original size or spans too many folders.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
    timestamp_micros,
    when,
)

from haulhouse import settings
from haulhouse.operators.joins import join_on, join_summary
from haulhouse.storage.files import Folder
from haulhouse.storage.scratch import materialize
from haulhouse.storage.tables import LOAD_TIME, Snapshot, Table

MAX_FOLDERS_PER_BLOCK = 64

# Compacting appended folders of this size does not make them faster to read.
LARGE_FOLDER_BYTES = 16 << 20

# Up to this many blocks, writing one file per task and block is cheaper than shuffling by block.
FEW_BLOCKS = 16

_IS_STORED = "_is_stored"
_ROWS = "_rows"


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, ordered by the `recency` columns. Null keys compare equal.

    Spark plans this as a window group limit on both sides of the shuffle. Each task emits only its
    latest row per key, so a heavily duplicated key does not cause skew.
    """
    newest_first = Window.partitionBy(*key).orderBy(*map(desc, recency))
    ranked = df.withColumn("_place", row_number().over(newest_first))
    return ranked.filter("_place = 1").drop("_place")


def upsert(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    recency: Sequence[Column | str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return `stored` with new keys inserted and matches replaced by strictly more recent rows.

    Columns found only in `incoming` are null on unchanged rows. Columns found only in `stored`,
    and those in `insert_only`, keep their stored value on update.
    """
    return resolve_versions(
        union_versions(stored, incoming, key, recency, insert_only), key, recency
    )


def union_versions(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: Sequence[str],
    recency: Sequence[Column | str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Union both inputs and carry preserved column values forward (first step of `upsert`)."""
    incoming = incoming.withColumn(_IS_STORED, lit(False))
    if stored is None:
        return incoming
    preserved_cols = [
        name
        for name in stored.columns
        if name in insert_only or name not in incoming.columns
    ]
    if preserved_cols:
        # Carrying values forward needs a window over all of a key's rows, so deduplicate first.
        incoming = get_latest_per_key(incoming, key, recency)
    key_window = Window.partitionBy(*key)
    preserved_values = {
        name: coalesce(F.max(when(col(_IS_STORED), col(name))).over(key_window), name)
        for name in preserved_cols
    }
    flagged = stored.withColumn(_IS_STORED, lit(True))
    return flagged.unionByName(incoming, allowMissingColumns=True).withColumns(
        preserved_values
    )


def resolve_versions(
    versions: DataFrame, key: Sequence[str], recency: Sequence[Column | str]
) -> DataFrame:
    """Keep the latest row per key, preferring the stored row on a tie (second step of `upsert`)."""
    return get_latest_per_key(versions, key, [*recency, _IS_STORED]).drop(_IS_STORED)


def rewrite_groups(
    table: Table,
    groups: DataFrame,
    transform: Callable[[DataFrame | None], DataFrame],
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Replace the stored rows of `groups` with `transform(rows)`, leaving other groups unchanged.

    `groups` holds the grouping columns, which must determine a row's block. `transform` receives
    None when the table has no data in those blocks. Pass one row in `groups` per incoming row, so
    that the work is spread over enough shuffle partitions.
    """
    snapshot = table.snapshot()
    key = groups.columns
    group_counts = groups.withColumn(_ROWS, lit(1))
    if snapshot.folders:
        group_counts = materialize(groups.groupBy(*key).agg(count("*").alias(_ROWS)))
    blocks = snapshot.block_sizes(group_counts, col(_ROWS))
    if snapshot.paths(blocks):
        snapshot = _compact_blocks(table, snapshot, blocks)
        # Only existing groups need to be read and masked. Looking them up by key columns alone
        # avoids shuffling full rows whenever the key list is small enough to broadcast.
        stored = snapshot.read(blocks)
        matched_keys = materialize(
            join_on(stored.select(*key), group_counts, key, "left_semi").distinct()
        )
        result = transform(join_on(stored, matched_keys, key, "left_semi"))
    else:
        result, matched_keys = transform(None), None
    if blocks or properties or not snapshot.has_columns(result.columns):
        repartition = len(blocks) > FEW_BLOCKS
        result = settings.scale_shuffle_partitions(
            result, sum(blocks.values()) + snapshot.stored_rows(blocks)
        )
        table.commit(
            snapshot,
            result,
            properties=properties,
            regroup=repartition,
            masking=matched_keys,
        )
    else:
        table.publish()


def delete_groups(table: Table, groups: DataFrame) -> None:
    """Delete all rows of the given groups. Nothing is committed if none of them exist."""
    snapshot = table.snapshot()
    stored = snapshot.read(snapshot.blocks_of(groups))
    matched_keys = join_on(
        stored.select(*groups.columns), groups, groups.columns, "left_semi"
    )
    rewrite_groups(table, matched_keys, lambda _: stored.limit(0))


def upsert_trips(table: Table, df: DataFrame, recency: Sequence[Column | str]) -> None:
    """Upsert `df` into a table that holds the latest row per `trip_id`."""
    rewrite_groups(
        table,
        df.select("trip_id"),
        lambda stored: upsert(stored, df, ["trip_id"], recency),
    )


def append(
    table: Table, df: DataFrame, properties: Mapping[str, Any] | None = None
) -> None:
    """Append rows that span only a few blocks, leaving existing rows unchanged."""
    snapshot = table.snapshot()
    snapshot = _compact_blocks(table, snapshot, snapshot.folders)
    table.commit(snapshot, df, properties=properties, regroup=False)


def append_new_rows(table: Table, df: DataFrame) -> None:
    """Append the distinct rows of `df` that are not already in a table keyed by trip."""
    snapshot = table.snapshot()
    blocks = snapshot.blocks_of(df)
    new_rows = df.distinct()
    if snapshot.paths(blocks):
        snapshot = _compact_blocks(table, snapshot, blocks)
        trip_ids = df.select("trip_id").distinct()
        stored = join_summary(snapshot.read(blocks), trip_ids, ["trip_id"], "left_semi")
        new_rows = join_on(new_rows, stored, df.columns, "left_anti")
    table.commit(snapshot, new_rows, regroup=len(blocks) > FEW_BLOCKS)


def _compact_blocks(
    table: Table, snapshot: Snapshot, blocks: Collection[str]
) -> Snapshot:
    """Compact each eligible block in `blocks` into one folder and return the resulting snapshot.

    A masked block is eligible once it has doubled in size, which bounds write amplification by a
    constant factor. Large appends are skipped to avoid repeatedly rewriting a long backlog.
    """
    size_of = Folder(table.spark, table.location).size_of

    def needs_compaction(base: str, *deltas: str) -> bool:
        if len(deltas) >= MAX_FOLDERS_PER_BLOCK - 1:
            recent = deltas[1 - MAX_FOLDERS_PER_BLOCK :]
            return (
                bool(snapshot.key)
                or sum(map(size_of, recent)) < len(recent) * LARGE_FOLDER_BYTES
            )
        return bool(snapshot.key and deltas) and sum(map(size_of, deltas)) > size_of(
            base
        )

    eligible = [
        block
        for block in blocks
        if block in snapshot.folders and needs_compaction(*snapshot.folders[block])
    ]
    return (
        table.commit(
            snapshot, snapshot.read(eligible), replacing=eligible, refiled=True
        )
        if eligible
        else snapshot
    )


def past_high_water_mark(table: Table) -> Column:
    """Match rows loaded strictly after the table's high-water mark, or all rows if it has none."""
    high_water_mark = table.snapshot().latest_load
    return (
        lit(True)
        if high_water_mark is None
        else col(LOAD_TIME) > timestamp_micros(lit(high_water_mark))
    )


def compute_row_changes(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff `old` and `new`, returning a `change_type` and the new values for each changed key.

    The type is insert, update or delete; a delete has null values.
    """
    values = struct(*[name for name in new.columns if name not in key])
    joined = join_on(
        old.select(*key, values.alias("old")),
        new.select(*key, values.alias("new")),
        key,
        "full",
    )
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    )
    return joined.filter("NOT old <=> new").select(
        *key, change_type.alias("change_type"), "new.*"
    )


def apply_row_changes(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Apply the result of `compute_row_changes` to a stored table."""
    upserts = changes.filter("change_type != 'delete'").drop("change_type")
    rewrite_groups(table, changes.select(*key), lambda _: upserts, properties)
