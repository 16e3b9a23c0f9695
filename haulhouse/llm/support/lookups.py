"""Count corpus keys and compute per-document sums from a lookup table of any size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, log2

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import DOCUMENT_KEY, Columns, select_columns
from haulhouse.llm.support.parcels import Exchange
from haulhouse.llm.support.texts import Texts, split_text_batches
from haulhouse.storage.scratch import materialize

# Maps a batch of texts to a flat array of 64-bit keys and the offsets delimiting each text's keys.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

HEAD_ROWS = 2_000_000

_MAX_BUFFERED_BYTES = 16 << 20
_MAX_BUFFERED_KEYS = 2_000_000
_TEXT_BYTES_PER_BUCKET = 8 << 20
_COALESCED_BATCH_BYTES = 4 << 20
_BANDS_PER_DOUBLING = 8
_COUNT_SCHEMA = pa.schema(
    {"key": pa.int64(), "frequency": pa.int64(), "trained": pa.int64()}
)


def combine_counts(counts: Iterable[Columns], key: str) -> Iterator[Columns]:
    """Sum the non-key columns by `key` map-side, flushing partial sums when the buffer is full."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        value_columns = [name for name in table.column_names if name != key]
        totals = table.group_by(key, use_threads=False).aggregate(
            [(n, "sum") for n in value_columns]
        )
        renamed = totals.rename_columns({f"{name}_sum": name for name in value_columns})
        return renamed.select(table.column_names)

    def iter_batches(table: pa.Table) -> Iterator[Columns]:
        return (
            select_columns(batch, table.column_names) for batch in table.to_batches()
        )

    buffer = []
    for batch_counts in counts:
        buffer.append(pa.table(dict(batch_counts)))
        if sum(table.nbytes for table in buffer) > 2 * _MAX_BUFFERED_BYTES:
            buffer = [sum_by_key(buffer)]
            if buffer[0].nbytes > _MAX_BUFFERED_BYTES:
                yield from iter_batches(buffer.pop())
    if buffer:
        yield from iter_batches(sum_by_key(buffer))


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count occurrences of each `key` in all rows (`frequency`) and training rows (`trained`)."""

    def emit_partial_counts(batches):
        counter = _KeyCounter(_MAX_BUFFERED_KEYS)
        for batch in split_text_batches(batches):
            for in_training_set in (True, False):
                texts = Texts.of(
                    batch["text"].filter(pc.equal(batch["learns"], in_training_set))
                )
                sorted_keys = np.sort(extract_keys(texts)[0])
                run_starts, counts = arrays.find_runs(arrays.changes(sorted_keys))
                if len(run_starts) > counter.room:
                    yield from counter.in_order()
                    del counter
                    counter = _KeyCounter(max(_MAX_BUFFERED_KEYS, len(run_starts)))
                counter.add(sorted_keys[run_starts], counts, in_training_set)
        yield from counter.in_order()

    def merge_counts(counts: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        order = np.argsort(counts["key"].to_numpy(), kind="stable")
        run_starts = np.flatnonzero(arrays.changes(counts["key"].to_numpy()[order]))
        sums = {
            n: np.add.reduceat(counts[n].to_numpy()[order], run_starts)
            for n in _COUNT_SCHEMA.names[1:]
        }
        columns = select_columns(counts, ["key", "bucket"], order[run_starts]) | sums
        return pa.record_batch(columns, counts.schema), np.zeros(len(run_starts), bool)

    def reduce_bucket(counts: pa.RecordBatch) -> Iterator[Columns]:
        yield select_columns(merge_counts(counts)[0], _COUNT_SCHEMA.names)

    flagged_df = corpus.select_keyed_text(
        documents, is_training.eqNullSafe(True).alias("learns")
    )
    num_buckets = 1 + corpus.total_text_bytes(documents) // _TEXT_BYTES_PER_BUCKET
    exchange = Exchange(
        _COUNT_SCHEMA, num_buckets, merge_counts, _COALESCED_BATCH_BYTES
    )
    return exchange.run(
        flagged_df,
        emit_partial_counts,
        reduce_bucket,
        "key long, frequency long, trained long",
    )


class _KeyCounter:
    """Accumulates total and training counts for up to `capacity` distinct keys."""

    def __init__(self, capacity: int):
        self._index = arrays.KeyIndex(capacity)
        self._frequency, self._trained = np.zeros((2, capacity), np.int64)

    @property
    def room(self) -> int:
        return len(self._frequency) - self._index.size

    def add(
        self, distinct_keys: np.ndarray, counts: np.ndarray, is_training: bool
    ) -> None:
        indices = self._index.find(distinct_keys)
        is_new = indices < 0
        indices[is_new] = self._index.add(distinct_keys[is_new])
        self._frequency[indices] += counts
        self._trained[indices] += counts * is_training

    def in_order(self) -> Iterator[tuple[np.ndarray, Columns]]:
        """Yield partition keys and count records, sorted by key for better compression."""
        keys = self._index.keys.view(np.int64)
        for chunk in np.array_split(np.argsort(keys), 32):
            columns = (keys[chunk], self._frequency[chunk], self._trained[chunk])
            yield keys[chunk], dict(zip(_COUNT_SCHEMA.names, columns))


def sum_per_document(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    value_columns: Sequence[str],
    head_rows: int,
) -> DataFrame:
    """Return `n_keys` per document and the sums of `value_columns` over its keys, as doubles.

    `lookup_df` must be materialized and have one row per `key`, with a `frequency` column. Missing
    keys contribute 0. Up to `head_rows` of the most frequent rows are broadcast, which covers most
    lookups and every hot key. The remaining keys are looked up with a join.
    """
    hot_table = documents.sparkSession.sparkContext.broadcast(
        _HotKeyTable(lookup_df, value_columns, head_rows)
    )

    def sum_hot_key_values(batches):
        index = hot_table.value.index
        columns = hot_table.value.columns
        for batch in split_text_batches(batches):
            keys, bounds = extract_keys(Texts.of(batch["text"]))
            indices = index.find(keys)
            sums = {
                name: arrays.group_sums(columns[name][indices], bounds)
                for name in value_columns
            }
            unmatched_positions = np.flatnonzero(indices < 0)
            unmatched_keys = pa.ListArray.from_arrays(
                np.searchsorted(unmatched_positions, bounds),
                keys[unmatched_positions].view(np.int64),
            )
            yield select_columns(batch, DOCUMENT_KEY) | sums | {
                "n_keys": np.diff(bounds),
                "rest": unmatched_keys,
            }

    value_schema = ", ".join(f"{name} double" for name in value_columns)
    schema = f"doc_id long, variant long, n_keys long, rest array<long>, {value_schema}"
    partial_sums_df = materialize(
        corpus.map_batches(
            corpus.select_keyed_text(documents), sum_hot_key_values, schema
        )
    )
    cold_values_df = partial_sums_df.select(
        *DOCUMENT_KEY, explode("rest").alias("key")
    ).join(lookup_df, "key")
    combined_df = partial_sums_df.drop("rest").unionByName(
        cold_values_df.select(*DOCUMENT_KEY, *value_columns), allowMissingColumns=True
    )
    num_copies = count("n_keys")
    return combined_df.groupBy(*DOCUMENT_KEY).agg(
        F.max("n_keys").alias("n_keys"),
        *((F.sum(name) / num_copies).alias(name) for name in value_columns),
    )


class _HotKeyTable:
    """The most frequent rows of a lookup table, hottest first so they need the fewest probes.

    Each array in `columns` ends with a sentinel 0, so a missing key (index -1) resolves to 0.
    """

    def __init__(
        self, lookup_df: DataFrame, value_columns: Sequence[str], max_rows: int
    ):
        hot_df = lookup_df.filter(
            _frequency_band() >= _find_min_hot_band(lookup_df, max_rows)
        )
        with corpus.lean_memory():
            hot_rows = hot_df.select(
                _frequency_band().cast("short").alias("band"), "key", *value_columns
            ).toArrow()
            order = np.argsort(-hot_rows["band"].to_numpy(), kind="stable")
            self._keys = hot_rows["key"].to_numpy()[order]
            self.columns = {
                name: np.append(hot_rows[name].to_numpy()[order], 0.0)
                for name in value_columns
            }
            del hot_rows, order

    @cached_property
    def index(self) -> arrays.KeyIndex:
        index = arrays.KeyIndex(len(self._keys))
        for chunk in np.array_split(self._keys, 64):
            index.add(chunk)
        self._keys = index.keys
        return index


def _frequency_band() -> Column:
    return floor(log2(col("frequency") + 1) * _BANDS_PER_DOUBLING)


def _find_min_hot_band(lookup_df: DataFrame, max_rows: int) -> int:
    """Return the lowest frequency band with at most `max_rows` rows at or above it."""
    cumulative_rows = 0
    for band, row_count in sorted(
        lookup_df.groupBy(_frequency_band()).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > max_rows:
            return band + 1
    return 0
