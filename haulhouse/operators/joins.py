"""Null-safe joins, in which null keys match each other as they do in a `groupBy`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from haulhouse.storage.scratch import materialize


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a computed summary that has one row per key.

    The summary is materialized first, so the planner knows its size before any shuffle. Within
    `spark.sql.autoBroadcastJoinThreshold` it is broadcast and `df` is not shuffled. Otherwise Spark
    uses a shuffle join, and adaptive query execution splits any skewed partitions.
    """
    return join_on(df, materialize(summary), keys, how)
