"""Tests for the generic operators against brute-force reference implementations."""

from itertools import groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, desc, lit

from haulhouse import settings
from haulhouse.operators import histograms, ordered
from haulhouse.operators.checks import AcceptedValues, NotNull, Unique, run_checks
from haulhouse.operators.components import find_component_roots
from haulhouse.operators.joins import join_on
from haulhouse.operators.ordered import Grouping
from tests.builders import create_df
from tests.comparing import collect_sorted_rows

SCHEMA = "key string, place int, value bigint"


def generate_skewed_rows(num_rows=400):
    rng = Random(3)
    keys = ["hot"] * 8 + [None] * 5 + list("abcdefghij")
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-2, 6)]))
        for n in range(num_rows)
    ]


def reference_scan(rows, descending):
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1]), reverse=descending
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        values = [value for _, _, value in group]
        for n, (_, position, _) in enumerate(group):
            preceding_non_null = [value for value in values[:n] if value is not None]
            yield (
                position,
                {"value": values[n - 1]} if n else None,
                {"value": values[n + 1]} if n + 1 < len(values) else None,
                preceding_non_null[-1] if preceding_non_null else None,
                max(preceding_non_null, default=None),
                sum(preceding_non_null),
                values[:n][::-1][:15],
            )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(("threshold", "crowded_groups"), [(1000, 0), (1, 2)])
def test_scans_match_brute_force_reference(
    spark, configure, threshold, crowded_groups, descending
):
    configure(settings.MIN_SKEWED_ROWS, threshold)
    df = create_df(spark, SCHEMA, generate_skewed_rows())
    value_col = col("value")
    scans = {
        "previous": ordered.previous_row("value"),
        "following": ordered.next_row("value"),
        "last_known": ordered.last_before(value_col),
        "highest": ordered.max_before(value_col),
        "total": ordered.sum_before(value_col),
        "trailing": ordered.values_before(value_col, 15),
    }
    grouping = Grouping.measure(df, "key")
    scanned_df = grouping.scan(df, [desc("place") if descending else "place"], **scans)

    assert len(grouping.crowded) == crowded_groups
    assert scanned_df.columns == [*df.columns, *scans]
    assert collect_sorted_rows(scanned_df, "place", *scans) == sorted(
        reference_scan(generate_skewed_rows(), descending)
    )


def test_skewed_group_is_split_across_tasks(spark, configure):
    configure(settings.MIN_SKEWED_ROWS, 100)
    # AQE would otherwise coalesce these small partitions, hiding how the group was split.
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(20_000).selectExpr("'only' AS key", "id")
    scanned_df = Grouping.measure(df, "key").scan(
        df, ["id"], place=ordered.sum_before(lit(1))
    )
    rows_per_task = [
        spark.read.parquet(file).count() for file in scanned_df.inputFiles()
    ]

    assert scanned_df.filter("place = id").count() == sum(rows_per_task) == 20_000
    assert max(rows_per_task) < 20_000 / 3


def test_percentiles_and_ranks_match_sort_based_reference(spark):
    rows = generate_skewed_rows()
    groups = {
        key: sorted(v for k, _, v in rows if k == key and v is not None)
        for key, *_ in rows
    }
    histogram = histograms.build_histogram(
        create_df(spark, SCHEMA, rows), ["key"], col("value")
    )
    summary = histogram.groupBy("key").agg(
        histograms.percentile(90), histograms.median()
    )
    for key, p90, median_value in collect_sorted_rows(summary):
        assert p90 == groups[key][-(-9 * len(groups[key]) // 10) - 1]
        assert median_value == median(groups[key])

    non_null_df = create_df(spark, SCHEMA, rows).dropna(subset="value")
    ranked_rows = collect_sorted_rows(
        histograms.with_rank(non_null_df, ["key"], "value", "rank")
    )
    assert len(ranked_rows) == sum(map(len, groups.values()))
    for key, _, value, rank in ranked_rows:
        assert rank == 1 + sum(other > value for other in groups[key])


def test_join_is_null_safe(spark):
    left = create_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right = create_df(spark, "key string, b int", [(None, 3), ("y", 4)])
    expected = [(None, 1, 3), ("x", 2, None), ("y", None, 4)]
    assert collect_sorted_rows(join_on(left, right, ["key"], "full")) == expected


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain_nodes = Random(5).sample(range(100), 100)
    star_edges = [(500, leaf) for leaf in range(200, 260)]
    edges = create_df(
        spark,
        "a int, b int",
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *star_edges, (900, 900)],
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 500)
    ]
    assert collect_sorted_rows(find_component_roots(edges)) == expected


def test_checks_count_failing_values_and_rows(spark):
    codes = ["A", "A", "a", "a", "", None, None]
    df = create_df(spark, "id int, code string", list(enumerate(codes)))
    checks = [
        NotNull("code"),
        AcceptedValues("code", ["A"]),
        Unique("code"),
        Unique("id"),
    ]
    assert collect_sorted_rows(run_checks(df, checks)) == [
        ("accepted_values", "code", 2, 3, False),
        ("not_null", "code", 2, 2, False),
        ("unique", "code", 2, 4, False),
        ("unique", "id", 0, 0, True),
    ]
