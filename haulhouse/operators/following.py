"""Incrementally sync a target table by reading only the changes to its source table.

The target checkpoints the source version it has read in the same commit as the rows derived from
it. Every change is therefore processed exactly once, even if a run is interrupted.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulhouse.operators.joins import join_on
from haulhouse.storage.masks import IS_MASK
from haulhouse.storage.tables import Snapshot, Table


def build_checkpoint_properties(source: Table, snapshot: Snapshot) -> dict[str, int]:
    """Return the table properties that record which version of `source` a target has read."""
    return {source.name: snapshot.version}


class Backlog:
    """Changes committed to `source` since `target` last read it. Falsy if there are none."""

    def __init__(self, source: Table, target: Table):
        self._source = source
        self.latest = source.snapshot()
        version = target.snapshot().properties.get(source.name, 0)
        while version < self.latest.version and source.snapshot(version + 1).refiled:
            version += 1
        self._read = source.snapshot(version)

    def __bool__(self) -> bool:
        return self.latest.version != self._read.version

    @property
    def receipt(self) -> dict[str, int]:
        """The checkpoint properties the target commits to mark this backlog as processed."""
        return build_checkpoint_properties(self._source, self.latest) if self else {}

    def blocks(self) -> list[str]:
        """Return the source blocks that were written or dropped since the checkpoint."""
        old, new = self._read.folders, self.latest.folders
        return sorted(
            block for block in {*old, *new} if old.get(block) != new.get(block)
        )

    def added(self) -> DataFrame:
        """Return the current rows of the new folders, including any copied by a block rewrite."""
        appended = self._grown_blocks()
        paths_per_block = [
            self.latest.paths([block])[
                len(self._read.folders[block]) if block in appended else 0 :
            ]
            for block in self.blocks()
        ]
        return self.latest.read_stacks(paths_per_block)

    def signed(self) -> DataFrame:
        """Return added rows with a `sign` of 1 and removed rows with -1, so copies cancel out."""
        appended = self._grown_blocks()
        key = self.latest.key
        previous = replace(self.latest, folders=self._read.folders, key=self._read.key)
        removed = previous.read(set(self.blocks()) - appended)
        if key and appended:
            new_folders = set(self.latest.paths(appended)) - set(
                previous.paths(appended)
            )
            masked_keys = self.latest.scan(new_folders).filter(IS_MASK).select(*key)
            removed = removed.union(
                join_on(previous.read(appended), masked_keys, key, "left_semi")
            )
        added = self.added().withColumn("sign", lit(1))
        return added.union(removed.withColumn("sign", lit(-1)))

    def _grown_blocks(self) -> set[str]:
        """Return the changed blocks that only had new folders appended."""
        old, new = self._read.folders, self.latest.folders
        common_blocks = (
            block for block in self.blocks() if block in old and block in new
        )
        return {
            block
            for block in common_blocks
            if new[block][: len(old[block])] == old[block]
        }


def sync_totals(
    source: Table, target: Table, keys: Sequence[str], count: str, sums: Sequence[str]
) -> None:
    """Incrementally update `target` with the row count and column sums of `source` per key."""
    snapshot = target.snapshot()
    backlog = Backlog(source, target)
    if not backlog:
        return
    sign = col("sign")
    deltas = backlog.signed().select(
        *keys, sign.alias(count), *[(sign * col(name)).alias(name) for name in sums]
    )
    if snapshot.exists:
        deltas = deltas.unionByName(snapshot.read())
    totals = deltas.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in (count, *sums)]
    )
    target.commit(
        snapshot, totals.filter(col(count) > 0), snapshot.folders, backlog.receipt
    )
