"""Remove duplicate word sequences using super-k-mer partitioning.

A window's minimiser is the minimum hash of its word n-grams, so identical windows have the same
minimiser and adjacent windows usually share one. Consecutive windows with the same minimiser form
a super-k-mer, which is shuffled to that minimiser's bucket as a single string. This reduces shuffle
volume from 20x the text size to about 3x. Each bucket sorts its windows to group duplicates and
compares their bytes, so hash collisions cannot cause false matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, sha2

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import (
    DOCUMENT_KEY,
    Columns,
    map_batches,
    select_columns,
)
from haulhouse.llm.support.spans import (
    POSITION_KEY,
    SPANS_TYPE,
    Spans,
    find_repeated_spans,
)
from haulhouse.llm.support.texts import Texts, Words, slice_bytes, split_text_batches

BUCKET_BYTES = 6 << 20

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, kept_text string, removed_spans {SPANS_TYPE}"
)
_BATCH_BYTES = 2 << 20
_COMPARISON_BATCH_SIZE = 1 << 16
_SAMPLES_PER_BUCKET = 32
_MAX_HOT_MINIMISERS = 1_000_000


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 20,
    minimiser: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace. Occurrences are ordered by `doc_id`, then by position in
    the document. Every input row is returned with `n_words`, `n_removed`, `kept_text` (the
    remaining words, joined by single spaces) and `removed_spans` (half-open ranges of word
    positions); these replace input columns of the same name.

    Null text is treated as empty. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by hash. Rows with a null id are excluded from
    matching, so no words are removed from them.
    """
    spark = documents.sparkSession
    scheme = _MinimiserScheme(window, min(minimiser, window))
    spans = corpus.compute_and_materialize(
        spark, lambda: _find_repeated_spans(documents, scheme, bucket_bytes)
    )
    result_col = corpus.make_text_udf(_remove_word_spans, _RESULT_SCHEMA)(
        "text", "removed_spans"
    )
    return corpus.with_struct_fields(corpus.join_results(documents, spans), result_col)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and cleaned-text hash."""
    cleaned = remove_repeated_windows(corpus.read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


@dataclass(frozen=True)
class _MinimiserScheme:
    """Window and minimiser lengths, in words."""

    window: int
    minimiser: int

    @property
    def expansion(self) -> float:
        """The average number of times each word is replicated in the shuffle."""
        windows_per_run = (self.window - self.minimiser + 2) / 2
        return 1 + (self.window - 1) / windows_per_run


class _Windows:
    """Sliding word windows over a batch of single-spaced texts, in precedence order."""

    def __init__(self, words: Words, scheme: _MinimiserScheme):
        self.words, self.scheme = words, scheme
        self.rows, self.firsts = arrays.window_starts(words.bounds, scheme.window)
        self._word_hashes = words.hashes()

    def hashes(self) -> np.ndarray:
        return arrays.window_hashes(self._word_hashes, self.scheme.window)[self.firsts]

    def minimisers(self) -> np.ndarray:
        ngram_hashes = arrays.window_hashes(self._word_hashes, self.scheme.minimiser)
        ngrams_per_window = self.scheme.window - self.scheme.minimiser + 1
        return arrays.window_minima(ngram_hashes, ngrams_per_window)[self.firsts]

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Return the word offset of each selected window within its text."""
        return self.firsts[indices] - self.words.bounds[self.rows[indices]]

    def text(self, indices: np.ndarray, count: np.ndarray | int = 1) -> pa.Array:
        """Return the text covered by `count` consecutive windows starting at each index."""
        first_word = self.firsts[indices]
        last_word = first_word + count + self.scheme.window - 2
        return slice_bytes(
            self.words.data, self.words.starts[first_word], self.words.ends[last_word]
        )

    def earliest_equal(self) -> np.ndarray:
        """Return the index of each window's first occurrence, which may be the window itself.

        Each window is compared with the first in its hash group. Hash collisions are resolved in
        subsequent passes.
        """
        earliest = np.arange(len(self.firsts))
        index_bits = len(earliest).bit_length()
        packed = np.sort(
            self.hashes() >> index_bits << index_bits | earliest.view(np.uint64)
        )
        hashes = packed >> index_bits
        windows = (packed & (1 << index_bits) - 1).view(np.int64)
        while len(windows):
            is_first = arrays.changes(hashes)
            candidates = windows[is_first][np.cumsum(is_first)[~is_first] - 1]
            hashes = hashes[~is_first]
            windows = windows[~is_first]
            is_match = np.zeros(len(windows), bool)
            for start in range(0, len(windows), _COMPARISON_BATCH_SIZE):
                chunk = slice(start, start + _COMPARISON_BATCH_SIZE)
                is_match[chunk] = pc.equal(
                    self.text(windows[chunk]), self.text(candidates[chunk])
                )
            earliest[windows[is_match]] = candidates[is_match]
            hashes = hashes[~is_match]
            windows = windows[~is_match]
        return earliest


def _find_repeated_spans(
    documents: DataFrame, scheme: _MinimiserScheme, bucket_bytes: int
) -> DataFrame:
    """Return the unmerged word spans to remove for each document that contains duplicates."""
    texts = corpus.select_text_with_id(documents)
    num_buckets = 1 + int(
        corpus.total_text_bytes(documents) * scheme.expansion / bucket_bytes
    )
    hot_minimisers = arrays.KeyIndex.of(
        _find_hot_minimisers(texts, scheme, bucket_bytes)
    )
    hot_minimisers = documents.sparkSession.sparkContext.broadcast(hot_minimisers)

    def emit_super_kmers(batches):
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield from _extract_super_kmers(batch, scheme, hot_minimisers.value)

    return find_repeated_spans(
        texts,
        emit_super_kmers,
        num_buckets,
        partial(_find_bucket_duplicates, scheme=scheme),
        precedence=POSITION_KEY,
    )


def _find_hot_minimisers(
    texts: DataFrame, scheme: _MinimiserScheme, bucket_bytes: int
) -> np.ndarray:
    """Return minimisers frequent enough to fill a bucket, up to the top `_MAX_HOT_MINIMISERS`.

    Frequencies are estimated from a sample of documents. This affects partitioning, never results.
    """

    def extract_minimisers(batches):
        for batch in split_text_batches(batches):
            windows = _Windows(Texts.of(batch["text"]).words(), scheme)
            minimisers = windows.minimisers()
            yield {
                "minimiser": minimisers[arrays.changes(windows.rows, minimisers)].view(
                    np.int64
                )
            }

    typical_record_bytes = 8 * scheme.window
    fraction = min(1.0, _SAMPLES_PER_BUCKET * typical_record_bytes / bucket_bytes)
    sampled_df = map_batches(
        texts.sample(fraction, seed=0), extract_minimisers, "minimiser long"
    )
    hot_threshold = math.ceil(fraction * bucket_bytes / typical_record_bytes)
    hot_df = (
        sampled_df.groupBy("minimiser").count().filter(col("count") >= hot_threshold)
    )
    top_minimisers = hot_df.orderBy(desc("count")).limit(_MAX_HOT_MINIMISERS).toArrow()
    return top_minimisers["minimiser"].to_numpy().view(np.uint64)


def _extract_super_kmers(
    batch: pa.RecordBatch, scheme: _MinimiserScheme, hot_minimisers: arrays.KeyIndex
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield partition keys and super-k-mer records for a batch of documents.

    Duplicates within the batch are resolved map-side, so heavily duplicated text is shuffled once
    per batch. To avoid skew, windows with a hot minimiser are partitioned by their own hash.
    """
    windows = _Windows(Texts.of(batch["text"]).words().spaced(), scheme)
    partition_keys = windows.minimisers()
    if (is_hot := hot_minimisers.find(partition_keys) >= 0).any():
        partition_keys[is_hot] = windows.hashes()[is_hot]
    is_new_document = arrays.changes(*(batch[name].to_numpy() for name in DOCUMENT_KEY))
    is_duplicate = windows.earliest_equal() < np.arange(len(partition_keys))
    partition_keys[is_duplicate] = 0

    run_starts, run_lengths = arrays.find_runs(
        arrays.changes(windows.rows, partition_keys, is_duplicate)
    )
    for is_resolved in (False, True):
        mask = (is_duplicate[run_starts] == is_resolved) & is_new_document[
            windows.rows[run_starts]
        ]
        starts = run_starts[mask]
        counts = run_lengths[mask]
        content = pa.nulls(len(starts)) if is_resolved else windows.text(starts, counts)
        position_columns = select_columns(batch, DOCUMENT_KEY, windows.rows[starts]) | {
            "start": windows.positions(starts)
        }
        lengths = counts + scheme.window - 1
        yield partition_keys[starts], position_columns | {
            "length": lengths,
            "content": content.cast(pa.binary()),
        }


def _find_bucket_duplicates(
    bucket: pa.RecordBatch, scheme: _MinimiserScheme
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word spans covered by duplicate windows in one bucket's super-k-mers."""
    order = pc.sort_indices(
        bucket, [(name, "ascending") for name in POSITION_KEY]
    ).to_numpy()
    records = bucket.take(order)
    windows = _Windows(Texts.of(records["content"]).words(), scheme)
    earliest = windows.earliest_equal()
    candidates = np.flatnonzero(earliest < np.arange(len(earliest)))

    # Duplicate rows emit the same windows, so compare positions to exclude self-matches.
    doc_ranks = np.cumsum(
        arrays.changes(*(records[name].to_numpy() for name in DOCUMENT_KEY))
    )
    record_offsets = doc_ranks << 32 | records["start"].to_numpy()
    positions, earliest_positions = (
        record_offsets[windows.rows[indices]] + windows.positions(indices)
        for indices in (candidates, earliest[candidates])
    )
    duplicates = candidates[positions != earliest_positions]
    starts = windows.positions(duplicates)
    return arrays.merge_spans(
        order[windows.rows[duplicates]], starts, starts + scheme.window
    )


def _remove_word_spans(text: pa.Array, found: pa.Array) -> Columns:
    words = Texts.of(text).words()
    spans = Spans.of(found)
    kept_words = words.keep(~spans.cover(words.bounds))
    return {
        "n_words": words.counts,
        "n_removed": words.counts - kept_words.counts,
        "kept_text": kept_words.joined(),
        "removed_spans": spans.to_arrow(),
    }
