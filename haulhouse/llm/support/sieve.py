"""Find the hashed features that occur more than once in a large corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import Columns, select_columns
from haulhouse.llm.support.parcels import Exchange
from haulhouse.llm.support.texts import Texts, split_text_batches

FeatureExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]

ENTRIES_PER_BUCKET = 500_000

# The bucket and `check` together identify a feature. `weight` is the entry's occurrence count.
_ENTRY_SCHEMA = pa.schema(
    {
        "check": pa.uint32(),
        "doc_id": pa.int64(),
        "detail": pa.int32(),
        "weight": pa.int64(),
        "ticket": pa.int64(),
    }
)
_FEATURE_COUNT_SCHEMA = (
    "doc_id long, detail int, holders long, leader long, ticket long"
)


def find_shared_features(
    documents: DataFrame, extract_features: FeatureExtractor, estimated_count: float
) -> DataFrame:
    """Return one row per occurrence of each feature that occurs more than once.

    `extract_features` returns the row index, 64-bit hash and 32-bit `detail` of each occurrence in
    a batch of texts. `estimated_count` is the approximate number of occurrences in the corpus. The
    result has `doc_id`, `detail`, `holders` (the feature's occurrence count) and `leader` (its
    minimum document ID). Equal features always get the same `holders` and `leader`. About one
    feature in ten thousand has a hash collision, so use the result as a prefilter for exact checks.

    Occurrences are pre-aggregated during the shuffle, and only one entry carries their count to the
    feature's bucket. The others get the result by joining on `ticket`, so a hot feature cannot
    overload a bucket.
    """

    def emit_entries(batches):
        for batch in split_text_batches(batches):
            rows, hashes, details = extract_features(Texts.of(batch["text"]))
            entries = select_columns(batch, ["doc_id"], rows) | {
                "check": hashes.astype(np.uint32),
                "detail": details.astype(np.int32),
                "weight": np.ones(len(rows), np.int64),
                "ticket": np.zeros(len(rows), np.int64),
            }
            yield hashes, entries

    exchange = Exchange(
        _ENTRY_SCHEMA,
        1 + int(estimated_count / ENTRIES_PER_BUCKET),
        _pre_aggregate_entries,
    )
    counts_df = corpus.materialize_and_free_shuffle(
        exchange.run(
            documents, emit_entries, _count_shared_features, _FEATURE_COUNT_SCHEMA
        )
    )
    counted_df = counts_df.filter("holders > 0")
    pending_df = counts_df.filter("holders = 0")
    lookup_df = (
        counted_df.filter("ticket != 0")
        .select("ticket", "holders", "leader")
        .distinct()
    )
    joined_df = pending_df.drop("holders", "leader").join(lookup_df, "ticket")
    return counted_df.unionByName(joined_df).drop("ticket")


class _FeatureGroups:
    """Unresolved entries sorted by feature (`order`), with per-feature aggregates for each entry."""

    def __init__(self, entries: pa.RecordBatch):
        weights = entries["weight"].to_numpy()
        doc_ids = entries["doc_id"].to_numpy()
        feature_keys = (entries["bucket"].to_numpy() + 1) << 32 | entries[
            "check"
        ].to_numpy()
        unresolved_rows = np.flatnonzero(weights)
        self.order = unresolved_rows[np.argsort(feature_keys[unresolved_rows])]
        self.features = feature_keys[self.order]
        self.firsts, self.sizes = arrays.find_runs(arrays.changes(self.features))
        self.holders = np.repeat(
            np.add.reduceat(weights[self.order], self.firsts), self.sizes
        )
        self.leaders = np.repeat(
            np.minimum.reduceat(doc_ids[self.order], self.firsts), self.sizes
        )


def _pre_aggregate_entries(
    entries: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Sum each feature's weight into one leader entry, and set the join key on repeated features."""
    groups = _FeatureGroups(entries)
    columns = select_columns(entries, entries.schema.names)
    is_leader = entries["doc_id"].to_numpy()[groups.order] == groups.leaders
    weights = np.zeros(len(entries), np.int64)
    weights[np.maximum.reduceat(groups.order * is_leader, groups.firsts)] = (
        groups.holders[groups.firsts]
    )
    join_keys = entries["ticket"].to_numpy().copy()
    is_repeated = np.repeat(groups.sizes > 1, groups.sizes)
    join_keys[groups.order[is_repeated]] = groups.features[is_repeated]
    return (
        pa.record_batch(columns | {"weight": weights, "ticket": join_keys}),
        weights == 0,
    )


def _count_shared_features(entries: pa.RecordBatch) -> Iterator[Columns]:
    groups = _FeatureGroups(entries)
    counts, leaders = np.zeros((2, len(entries)), np.int64)
    counts[groups.order], leaders[groups.order] = groups.holders, groups.leaders
    shared_rows = np.flatnonzero(counts != 1)
    aggregates = {"holders": counts[shared_rows], "leader": leaders[shared_rows]}
    yield select_columns(
        entries, ["doc_id", "detail", "ticket"], shared_rows
    ) | aggregates
