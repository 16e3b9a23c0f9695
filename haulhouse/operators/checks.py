"""Declarative data quality checks, all evaluated in a single pass over the input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. Each row with a null counts as one failure."""

    column: str
    name = "not_null"

    def suspect(self) -> Column:
        """Return a predicate matching rows that fail the check."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that each non-null value exactly matches one of `values`.

    Each distinct invalid value counts as one failure.
    """

    column: str
    values: Sequence[str]
    name = "accepted_values"

    def suspect(self) -> Column:
        """Return a predicate matching rows that fail the check."""
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    column: str
    name = "unique"

    def suspect(self) -> Column:
        """Return a predicate matching candidate rows, which fail only if their value is duplicated."""
        return col(self.column).isNotNull()


Check = NotNull | AcceptedValues | Unique


def _label_columns(check: Check) -> list[Column]:
    return [lit(check.name).alias("check_name"), lit(check.column).alias("column_name")]


def find_candidate_failures(
    df: DataFrame, checks: Sequence[Check], *extra_columns: str
) -> DataFrame:
    """Return one row for each pair of a check and an input row that may fail it.

    The output columns are `check_name`, `column_name`, `value` and any `extra_columns`.
    """
    candidates = [
        when(
            check.suspect(),
            struct(
                *_label_columns(check), col(check.column).cast("string").alias("value")
            ),
        )
        for check in checks
    ]
    return df.select(inline(array(*candidates)), *extra_columns).filter(
        "check_name IS NOT NULL"
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, passing or not, with `failures`, `failing_rows` and `passed`."""
    check_name = col("check_name")
    row_count = col("count")
    failures = (
        find_candidate_failures(df, checks)
        .groupBy("check_name", "column_name", "value")
        .count()
        .filter((check_name != Unique.name) | (row_count > 1))
        .select(
            "check_name",
            "column_name",
            when(check_name == NotNull.name, row_count).otherwise(1).alias("failures"),
            row_count.alias("failing_rows"),
        )
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*[struct(*_label_columns(check)) for check in checks])),
        lit(0).alias("failures"),
        lit(0).alias("failing_rows"),
    )
    return (
        failures.unionByName(zero_counts)
        .groupBy("check_name", "column_name")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("failing_rows").alias("failing_rows"),
        )
        .withColumn("passed", col("failures") == 0)
    )
