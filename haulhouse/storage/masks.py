"""Merge-on-read support: mask rows are delete markers that hide older rows with the same key.

Every stored row records the table version that wrote it. A block is a stack of directories, oldest
first: a base followed by any deltas. Only deltas can mask rows, so most blocks are read without a
join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnull, lit, octet_length, zeroifnull
from pyspark.sql.types import StructType

VERSION, IS_MASK = HIDDEN_COLUMNS = ("_version", "_is_mask")

FolderStacks = Sequence[Sequence[str]]


def to_storage_schema(schema: StructType) -> StructType:
    """Return the table schema with the hidden version and mask columns appended."""
    return StructType(list(schema)).add(VERSION, "long").add(IS_MASK, "boolean")


def build_versioned_rows(
    df: DataFrame, keys_df: DataFrame | None, version: int
) -> DataFrame:
    """Append a mask row for each key in `keys_df` and tag all rows with `version`."""
    if keys_df is not None:
        df = df.unionByName(
            keys_df.withColumn(IS_MASK, lit(True)), allowMissingColumns=True
        )
    return df.withColumn(VERSION, lit(version).cast("long"))


def size_of(keys_df: DataFrame) -> int:
    """Estimate the in-memory size in bytes of the mask rows for `keys_df`."""
    variable_width_cols = [
        name for name, dtype in keys_df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(8 * (len(keys_df.columns) + 2))
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in variable_width_cols), fixed_bytes
    )
    return keys_df.select(zeroifnull(F.sum(row_bytes))).first()[0]


def read_visible_rows(
    scan: Callable[[Sequence[str]], DataFrame],
    stacks: FolderStacks,
    key_cols: Sequence[str],
    broadcast_masks: bool,
) -> DataFrame:
    """Return the unmasked rows, using `scan` to read directories.

    Masks share files with data rows, so the planner cannot tell when they are small enough to
    broadcast. Set `broadcast_masks` to add the hint.
    """
    direct_paths, merge_paths, delta_paths = _classify_folders(stacks, key_cols)
    df = scan(merge_paths or direct_paths)
    if merge_paths:
        masks_df = scan(delta_paths).filter(IS_MASK).select(*key_cols, VERSION)
        masks_df = broadcast(masks_df) if broadcast_masks else masks_df
        df = df.alias("old").join(
            masks_df.alias("mask"), expr(_build_mask_condition(key_cols)), "anti"
        )
        df = df.union(scan(direct_paths)) if direct_paths else df
    return (df.filter(isnull(IS_MASK)) if key_cols else df).drop(*HIDDEN_COLUMNS)


def build_visible_rows_sql(
    build_scan_sql: Callable[[Sequence[str]], str],
    stacks: FolderStacks,
    key_cols: Sequence[str],
) -> str:
    """Build the SQL equivalent of `read_visible_rows`, using `build_scan_sql` for subqueries."""
    direct_paths, merge_paths, delta_paths = _classify_folders(stacks, key_cols)
    subquery = build_scan_sql(direct_paths)
    if merge_paths:
        subquery = (
            f"({subquery} UNION ALL SELECT * FROM {build_scan_sql(merge_paths)} old "
            f"ANTI JOIN {build_scan_sql(delta_paths)} mask ON mask.{IS_MASK} AND {_build_mask_condition(key_cols)})"
        )
    return f"SELECT * EXCEPT ({', '.join(HIDDEN_COLUMNS)}) FROM {subquery} WHERE {IS_MASK} IS NULL"


def _classify_folders(
    stacks: FolderStacks, key_cols: Sequence[str]
) -> tuple[list[str], list[str], list[str]]:
    """Return paths to read directly, paths to anti-join, and delta paths that may contain masks."""
    direct_paths = [
        path for stack in stacks if not key_cols or len(stack) == 1 for path in stack
    ]
    merge_paths = [
        path for stack in stacks if key_cols and len(stack) > 1 for path in stack
    ]
    return direct_paths, merge_paths, [path for stack in stacks for path in stack[1:]]


def _build_mask_condition(key_cols: Sequence[str]) -> str:
    key_condition = " AND ".join(f"mask.`{name}` <=> old.`{name}`" for name in key_cols)
    return f"{key_condition} AND mask.{VERSION} > zeroifnull(old.{VERSION})"
