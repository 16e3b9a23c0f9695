"""Test the temporal join to URL filter lists against hand-computed cases and a reference replay."""

import random
from datetime import date, timedelta

from haulhouse.llm import url_filters
from tests.comparing import collect_sorted_rows
from tests.llm import corpora

LIST_ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at date, expires_at date"


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def create_filter_lists_df(spark, entries):
    return spark.createDataFrame(
        [(*e[:3], day(e[3]), day(e[4])) for e in entries], LIST_ENTRY_SCHEMA
    )


def run_url_filters(spark, captures, entries):
    rows = [
        (i, url, day(fetch_day), "mine", "mine")
        for i, (url, fetch_day) in enumerate(captures)
    ]
    schema = "at long, url string, fetched_at date, pattern string, labels string"
    return url_filters.flag_blocked_captures(
        spark.createDataFrame(rows, schema), create_filter_lists_df(spark, entries)
    )


def blocked(spark, captures, entries):
    return [
        flag
        for _, flag in collect_sorted_rows(
            run_url_filters(spark, captures, entries), "at", "blocked"
        )
    ]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "HTTP://Bad.Example:80/", "block", 1, None),
        ("a", "bad.example", "block", 1, None),
        ("a", "bad.example", "remove", 5, None),
        ("a", "bad.example", "allow", 7, None),
        ("a", "bad.example", " Block", 7, 9),
        (None, "bad.example/x/", "allow", 2, None),
        ("a", "late.example", "block", 5, 5),
        ("a", "odd.example", "ponder", 1, None),
        ("a", "odd.example", None, 1, None),
        ("a", "odd.example", "block", None, None),
        ("a", None, "block", 1, None),
        ("a", "/path", "block", 1, None),
    ]
    intervals = url_filters.build_validity_intervals(
        create_filter_lists_df(spark, entries)
    )
    assert collect_sorted_rows(
        intervals, "list_name", "pattern", "verdict", "valid_from", "valid_to"
    ) == [
        (None, "bad.example/x", "allow", day(2), None),
        ("a", "bad.example", "block", day(1), day(5)),
        ("a", "bad.example", "block", day(7), day(9)),
    ]


def test_patterns_match_whole_domain_labels_and_path_segments(spark):
    entries = [
        ("a", "bad.example", "block", 1, None),
        ("a", "ok.example/ads", "block", 1, None),
    ]
    cases = {
        "https://user:made-up@WWW.Bad.Example.:8080/x?y#z": True,
        "bad.example?next=/": True,
        "http://bad.example" + "/a" * 20_000: True,
        "http://ok.example//ads/1": True,
        "http://notbad.example/": False,
        "http://bad.example.org/": False,
        "http://bad.example@ok.example/": False,
        "http://ok.example/adsense": False,
        "http://ok.example/?to=bad.example/ads": False,
        "http://[::1]/": False,
        "": False,
        None: False,
    }
    assert blocked(spark, [(url, 3) for url in cases], entries) == list(cases.values())


def reference_is_blocked(url, fetch_day, entries):
    action_priority = {action: rank for rank, action in enumerate(url_filters.ACTIONS)}
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda e: (e[3], action_priority[e[2]], e[4] or 99)
    ):
        if entry[3] <= fetch_day:
            latest_entries[entry[:2]] = entry
    host, _, path = url.partition("/")
    matches = []
    for _, pattern, action, _, expiry_day in latest_entries.values():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        if is_match and action != "remove" and fetch_day < (expiry_day or 99):
            matches.append((len(domain), len(prefix), action_priority[action]))
    return bool(matches) and max(matches)[2] == action_priority["block"]


def test_blocked_flags_match_reference_implementation(spark):
    rng = random.Random(1)
    hosts = ("example", "a.example", "b.example", "w.a.example")
    urls = [host + path for host in hosts for path in ("", "/x", "/x/y", "/z")]
    entries = []
    for _ in range(90):
        effective_day = rng.randint(1, 20)
        action = rng.choice(url_filters.ACTIONS)
        expiry_day = rng.choice([None, effective_day + rng.randint(0, 6)])
        entries.append(
            (rng.choice("pq"), rng.choice(urls), action, effective_day, expiry_day)
        )
    captures = [(url, fetch_day) for url in urls for fetch_day in range(28)] * 2
    assert blocked(spark, captures, entries) == [
        reference_is_blocked(*capture, entries) for capture in captures
    ]


def test_preserves_rows_and_columns_for_edge_case_captures(spark):
    entries = [("a", "bad.example", "block", 1, None)]
    result = run_url_filters(
        spark, [("bad.example", 1), ("bad.example", None)], entries
    )
    assert collect_sorted_rows(
        result, "at", "blocked", "pattern", "labels"
    ) == corpora.in_order([(0, True, "bad.example", "mine"), (1, False, None, "mine")])
    assert blocked(spark, [], entries) == []
    assert blocked(spark, [("bad.example", 1)], []) == [False]
