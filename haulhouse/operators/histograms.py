"""Exact ranks and percentiles of integer values, computed from histograms.

Minutes and trip counts have low cardinality regardless of the row count. Counting each value first
allows partial aggregation before the shuffle, so no group's rows are ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when, zeroifnull

from haulhouse.operators.joins import join_summary


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, *aggs: Column
) -> DataFrame:
    """Return one row per group and `value`, with its `frequency` and any extra aggregates.

    `at_or_below` and `population` are the cumulative and total counts of the group's non-null
    values. Group the result by `keys` again and aggregate it with `percentile` or `median`.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("frequency"), *aggs
    )
    window = Window.partitionBy(*keys)
    non_null_count = F.sum(when(col("value").isNotNull(), col("frequency")))
    return counts.withColumns(
        {
            "at_or_below": non_null_count.over(window.orderBy("value")),
            "population": non_null_count.over(window),
        }
    )


def percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of its group at or below it."""
    return expr(
        f"min(value) FILTER (WHERE at_or_below * 100 >= population * {percent:d})"
    )


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = expr("min(value) FILTER (WHERE at_or_below * 2 > population)")
    return (percentile(50) + upper_median) / 2


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by `value_col` descending; ties share a rank and leave a gap."""
    preceding_frame = (
        Window.partitionBy(*keys)
        .orderBy(desc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = zeroifnull(F.sum("count").over(preceding_frame)) + 1
    ranks = (
        df.groupBy(*keys, value_col)
        .count()
        .select(*keys, value_col, rank.alias(rank_col))
    )
    return join_summary(df, ranks, [*keys, value_col])
