"""Window calculations that stay parallel on skewed data.

A window sends each group to a single task, so a hot key such as a shared truck code or a trip with
very many rows stalls the job. `Grouping.measure` detects these skewed groups; all others use a
regular window. Skewed groups are range-partitioned into slices. Each slice is scanned separately,
and its one-row summary is carried into the following slices. Both paths give the same results.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    first,
    greatest,
    lag,
    last,
    lead,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from haulhouse import settings
from haulhouse.operators.joins import join_on
from haulhouse.storage.scratch import materialize

logger = logging.getLogger(__name__)

Order = Sequence[Column | str]

_SLICE = "_slice"
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class Scan:
    """A window aggregate over the preceding (or following) rows, excluding the current row.

    `value` is the per-row input and `fold` aggregates it over a window. `combine(near, far)` merges
    the partial aggregates of two adjacent row ranges, and `finish` produces the final value.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce
    finish: Callable[[Column], Column] = lambda acc: acc
    looks_ahead: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: Column | str) -> Scan:
    """Build a scan for the previous row's `columns` as a struct; null on a group's first row."""
    return Scan(struct(*columns), lambda value, window: lag(value).over(window))


def next_row(*columns: Column | str) -> Scan:
    """Build a scan for the next row's `columns` as a struct; null on a group's last row."""
    return Scan(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        looks_ahead=True,
    )


def last_before(column: Column) -> Scan:
    """Build a scan for the last non-null value in the preceding rows."""
    return Scan(
        column, lambda value, window: last(value, True).over(_preceding_frame(window))
    )


def max_before(column: Column) -> Scan:
    """Build a scan for the maximum over the preceding rows."""
    return Scan(
        column,
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        greatest,
    )


def sum_before(column: Column) -> Scan:
    """Build a scan for the sum over the preceding rows; 0 on a group's first row."""
    return Scan(
        column,
        lambda value, window: F.sum(value).over(_preceding_frame(window)),
        lambda near, far: zeroifnull(near) + zeroifnull(far),
        zeroifnull,
    )


def values_before(column: Column, count: int) -> Scan:
    """Build a scan for an array of up to `count` preceding values, nearest first, keeping nulls."""

    def collect_preceding(values: Column, window: WindowSpec) -> Column:
        lagged = [lag(values, offset).over(window) for offset in range(1, count + 1)]
        return F.slice(
            concat(*[coalesce(array, F.array()) for array in lagged]), 1, count
        )

    return Scan(
        F.array(column),
        collect_preceding,
        lambda near, far: F.slice(concat(near, far), 1, count),
    )


class Scanner(Protocol):
    """A callable that adds one column per scan. `order` must have no ties within a group."""

    def __call__(self, df: DataFrame, order: Order, **scans: Scan) -> DataFrame: ...


@dataclass(frozen=True)
class Grouping:
    """Grouping keys and the hashes of the skewed groups (`crowded`), too large for one task.

    The other groups are spread over `tasks` partitions, or as many as Spark chooses if it is None.
    """

    keys: tuple[str, ...]
    crowded: tuple[int, ...] = ()
    tasks: int | None = None

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> "Grouping":
        """Detect skewed groups: those with more rows than an average shuffle partition of `df`.

        There are always fewer skewed groups than shuffle partitions. Only the key columns are
        read, so call this on stored data rather than on the result of an expensive transformation.
        """
        spark = df.sparkSession
        total_rows = df.count()
        min_skewed_rows = settings.get_min_skewed_rows(spark)
        task_count = settings.estimate_task_count(spark, total_rows)
        if total_rows <= min_skewed_rows:
            return cls(keys, tasks=task_count)
        threshold = max(
            min_skewed_rows, total_rows // settings.get_shuffle_partitions(spark)
        )
        group_sizes = df.groupBy(xxhash64(*keys)).count()
        skewed = group_sizes.filter(col("count") > threshold).collect()
        logger.info(
            "%d groups by %s exceed %d of %d rows",
            len(skewed),
            keys,
            threshold,
            total_rows,
        )
        return cls(keys, tuple(sorted(key_hash for key_hash, _ in skewed)), task_count)

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, Scanner], DataFrame]
    ) -> DataFrame:
        """Apply `transform`, which must treat groups independently, with the appropriate scanner.

        Unskewed groups are repartitioned by key first, so all steps share one shuffle. Skewed
        groups are not, so they can be partially aggregated before the shuffle.
        """
        if not self.crowded:
            partition_args = (self.tasks, *self.keys) if self.tasks else self.keys
            return transform(df.repartition(*partition_args), self._scan_whole)
        is_skewed = xxhash64(*self.keys).isin(*self.crowded)
        unskewed = replace(self, crowded=()).apply(df.filter(~is_skewed), transform)
        return unskewed.unionByName(transform(df.filter(is_skewed), self._scan_sliced))

    def left_join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join a lookup table with one row per key, broadcasting its rows for skewed keys."""
        keys = list(self.keys)
        if not self.crowded:
            return df.join(lookup, keys, "left")
        is_skewed = xxhash64(*keys).isin(*self.crowded)
        skewed = df.filter(is_skewed).join(
            broadcast(lookup.filter(is_skewed)), keys, "left"
        )
        return df.filter(~is_skewed).join(lookup, keys, "left").union(skewed)

    def scan(self, df: DataFrame, order: Order, **scans: Scan) -> DataFrame:
        """Add one column per scan, computed within each group. See `Scanner`."""
        return self.apply(df, lambda subset, scanner: scanner(subset, order, **scans))

    def scan_distinct(self, df: DataFrame, order: Order, **scans: Scan) -> DataFrame:
        """Deduplicate the rows, then scan each group."""
        return self.apply(
            df, lambda subset, scanner: scanner(subset.distinct(), order, **scans)
        )

    def _scan_whole(self, df: DataFrame, order: Order, **scans: Scan) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return df.withColumns(_build_fold_columns(scans, window)).withColumns(
            _build_result_columns(scans)
        )

    def _scan_sliced(self, df: DataFrame, order: Order, **scans: Scan) -> DataFrame:
        slice_count = (
            settings.get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK
        )
        slice_key = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_key).orderBy(*order)
        # Range boundaries are non-deterministic, so materialize the slices to keep them stable.
        slices = materialize(
            df.repartitionByRange(slice_count, *self.keys, *order)
            .withColumn(_SLICE, spark_partition_id())
            .withColumns(
                {
                    **_build_fold_columns(scans, slice_window),
                    "_is_first": lag(_SLICE).over(slice_window).isNull(),
                    "_is_last": lead(_SLICE).over(slice_window).isNull(),
                }
            )
        )

        def aggregate_slice(name: str, scan: Scan) -> Column:
            is_boundary_row = col("_is_first" if scan.looks_ahead else "_is_last")
            return first(
                when(is_boundary_row, scan.combine(scan.value, col(name))), True
            )

        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = {name: f"_carried_{name}" for name in scans}
        carry_rows = (
            slices.filter("_is_first OR _is_last")
            .groupBy(*slice_key)
            .agg(
                *[
                    aggregate_slice(name, scan).alias(name)
                    for name, scan in scans.items()
                ]
            )
            .withColumns(
                {
                    carry_cols[n]: scan.fold(col(n), group_window)
                    for n, scan in scans.items()
                }
            )
            .drop(*scans)
        )
        # Safe to broadcast at any data size: at most one row per slice plus one per skewed group.
        return (
            join_on(slices, broadcast(carry_rows), slice_key)
            .withColumns(
                {n: s.combine(col(n), col(carry_cols[n])) for n, s in scans.items()}
            )
            .withColumns(_build_result_columns(scans))
            .drop(_SLICE, "_is_first", "_is_last", *carry_cols.values())
        )


def _build_fold_columns(
    scans: Mapping[str, Scan], window: WindowSpec
) -> dict[str, Column]:
    return {name: scan.fold(scan.value, window) for name, scan in scans.items()}


def _build_result_columns(scans: Mapping[str, Scan]) -> dict[str, Column]:
    return {name: scan.finish(col(name)) for name, scan in scans.items()}
