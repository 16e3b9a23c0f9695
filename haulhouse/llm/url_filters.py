"""Check each captured page against the blocklists and allowlists as of its fetch time.

A list is a change log of timestamped entries. Each entry is valid until the list's next entry for
the same pattern, and captures are matched to entries with a point-in-time join. Only built-in
functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
)

from haulhouse.operators.joins import join_on
from haulhouse.operators.ordered import Grouping, next_row
from haulhouse.storage.scratch import materialize

# In ascending order of precedence, which breaks ties between entries with the same effective time.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port and the path.
_URL_REGEX = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/?#]*\]|[^:/?#\s]*)[^/?#]*([^?#\s]*)"
)
_CAPTURE_KEY = ["url", "fetched_at"]
_DECISION_COLUMNS = ["verdict", "list_name", "pattern", "valid_from", "valid_to"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build intervals from `list_name`, `pattern`, `action`, `effective_at` and `expires_at`.

    A pattern is a host, which also matches its subdomains, optionally followed by whole path
    segments. The result has the normalised pattern, the `verdict` (block or allow) and the
    half-open interval from `valid_from` to `valid_to`, which is null for an open-ended entry.
    Entries without a host, an effective time or a known action are dropped, as are duplicates.
    """
    labels, segments = _split_url(col("pattern"))
    precedence = array_position(lit(list(ACTIONS)), lower(trim("action")))
    normalised = entries.filter(size(labels) > 0).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        size(labels).alias("n_labels"),
        size(segments).alias("n_segments"),
        precedence.cast("int").alias("precedence"),
        col("effective_at").alias("valid_from"),
        "expires_at",
    )
    change_log = materialize(
        normalised.filter("precedence > 0 AND valid_from IS NOT NULL").distinct()
    )
    order_by = ["valid_from", "precedence", asc_nulls_last("expires_at")]
    with_next_entry = Grouping.measure(change_log, "list_name", "pattern").scan(
        change_log, order_by, following=next_row("valid_from")
    )
    intervals = with_next_entry.withColumns(
        {
            "verdict": element_at(lit(list(ACTIONS)), col("precedence")),
            "valid_to": least("following.valid_from", "expires_at"),
        }
    )
    non_empty = intervals.filter("valid_to IS NULL OR valid_to > valid_from")
    return non_empty.filter("verdict != 'remove'").select(
        *_DECISION_COLUMNS, "n_labels", "n_segments"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and the best-matching entry to each capture, by its `url` and `fetched_at`.

    Among entries valid at fetch time, the longest host takes precedence, then the longest path,
    then block over allow. The entry is added as `verdict`, `list_name`, `pattern`, `valid_from` and
    `valid_to`. All added columns replace input columns of the same name. A capture with no matching
    entry, host or fetch time is not blocked and has nulls in the entry columns.
    """
    intervals = materialize(build_validity_intervals(entries))
    length_bounds = intervals.agg(
        F.min("n_labels"), F.max("n_labels"), F.max("n_segments")
    ).first()
    capture_keys = captures.select(_CAPTURE_KEY).dropna().distinct()
    candidates = _with_covering_patterns(
        capture_keys, *(bound or 0 for bound in length_bounds)
    )

    is_active = expr(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    active_matches = candidates.join(intervals, "pattern").filter(is_active)
    best_entry = F.max(struct("n_labels", "n_segments", *_DECISION_COLUMNS)).alias(
        "entry"
    )
    best_matches = active_matches.groupBy(_CAPTURE_KEY).agg(best_entry)
    decisions = best_matches.select(
        *_CAPTURE_KEY, *(f"entry.{name}" for name in _DECISION_COLUMNS)
    )
    joined = join_on(captures.drop(*_DECISION_COLUMNS), decisions, _CAPTURE_KEY, "left")
    return joined.withColumn("blocked", col("verdict").eqNullSafe("block"))


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user, port or extra dots; empty if it has none."""
    return array_join(_split_url(url)[0], ".")


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (regexp_extract(url, _URL_REGEX, group) for group in (1, 2))
    return array_remove(split(lower(host), r"\."), ""), array_remove(
        split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _with_covering_patterns(
    capture_keys: DataFrame, min_labels: int, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per candidate `pattern` within the given length bounds."""
    parsed = capture_keys.withColumns(
        dict(zip(("labels", "segments"), _split_url(col("url"))))
    )
    labels = col("labels")
    segments = col("segments")
    min_labels = max(min_labels, 1)
    suffix_lengths = sequence(
        lit(min_labels), least(size(labels), lit(max(max_labels, 1)))
    )
    prefix_lengths = sequence(lit(0), least(size(segments), lit(max_segments)))
    exploded = (
        parsed.filter(size(labels) >= min_labels)
        .withColumn("suffix", explode(suffix_lengths))
        .withColumn("prefix", explode(prefix_lengths))
    )
    host = F.slice(labels, -col("suffix"), col("suffix"))
    pattern = _build_pattern(host, F.slice(segments, 1, col("prefix")))
    return exploded.select(*_CAPTURE_KEY, pattern.alias("pattern"))
