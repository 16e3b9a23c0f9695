"""Deduplicate byte sequences across documents using sharded suffix arrays.

Sharding by position would require comparing every pair of shards, so the data is partitioned by
content. A byte window's anchor is the minimum hash of its n-grams, and a segment is a run of
overlapping windows with the same anchor. Identical windows have the same anchor, so:

1. Segments whose anchor is unique in the corpus have no duplicates and are not shuffled.
2. The remaining segments are bucketed by anchor, and each bucket is split into shards.
3. A suffix array and a longest common prefix (LCP) array give each shard's sorted distinct windows
   and the earliest document containing each one.
4. A bucket's shards are merged by binary search to find each window's earliest document overall.

Hashes are only used to find candidates. Matches are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sha2, size, when

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import DOCUMENT_KEY, Columns, select_columns
from haulhouse.llm.support.sieve import find_shared_features
from haulhouse.llm.support.spans import (
    PASSAGE_SCHEMA,
    SPANS_TYPE,
    Spans,
    find_repeated_spans,
    settle_copies,
)
from haulhouse.llm.support.suffix_arrays import build_lcp_array, build_suffix_array
from haulhouse.llm.support.texts import (
    Texts,
    slice_bytes,
    pack_byte_windows,
    flatten_list_column,
    split_text_batches,
)

SHARD_BYTES = 1 << 20

_PRECEDENCE_COLUMNS = ["doc_id"]
_RESULT_SCHEMA = f"n_bytes long, n_removed long, n_spans long, kept_bytes binary, removed_spans {SPANS_TYPE}"
_HASH_BATCH_BYTES = 1 << 16
_WINDOWS_PER_SEGMENT = 64
_SHARDS_PER_BUCKET = 4


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_bytes` bytes also found in a document with a smaller `doc_id`.

    Every input row is returned with `n_bytes`, `n_removed`, `n_spans`, `kept_bytes` and
    `removed_spans` (half-open byte ranges); these replace input columns of the same name. With
    `whole_characters`, partially matched characters are preserved so the output is valid UTF-8.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are preserved. Rows with a null id are excluded from matching, so no bytes are removed from them.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    spans = corpus.compute_and_materialize(
        documents.sparkSession,
        lambda: _find_repeated_spans(documents, min_bytes, shard_bytes),
    )
    remove_spans_udf = corpus.make_text_udf(
        partial(_remove_byte_spans, whole_characters=whole_characters), _RESULT_SCHEMA
    )
    return corpus.with_struct_fields(
        corpus.join_results(documents, spans), remove_spans_udf("text", "removed_spans")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte windows and return each document's removal stats and cleaned-text hash."""
    cleaned = remove_repeated_bytes(corpus.read_documents(spark, data_dir))
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


@dataclass(frozen=True)
class _Stretches:
    """Segments of a text batch, each with its row, index within the row, anchor and byte range."""

    rows: np.ndarray
    numbers: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def anchor_bytes(width: int) -> int:
        return max(8, width // 16 * 8)

    @classmethod
    def mean_strings(cls, width: int) -> float:
        return (width - cls.anchor_bytes(width) + 2) / 2

    @classmethod
    def _anchor_changes(
        cls, data: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the new anchor at each."""
        positions, anchor_chunks = [], []
        for start in range(0, len(data) + 1, _HASH_BATCH_BYTES):
            chunk = data[start : start + _HASH_BATCH_BYTES + width - 1]
            packed = np.ascontiguousarray(pack_byte_windows(chunk)[:-8])
            hashes = packed * arrays.GOLDEN_GAMMA
            for offset in range(8, cls.anchor_bytes(width), 8):
                hashes = hashes[:-8]
                hashes ^= hashes >> 29
                hashes += packed[offset:]
                hashes *= arrays.GOLDEN_GAMMA
            anchors = arrays.window_minima(hashes, width - cls.anchor_bytes(width) + 1)
            changed = np.flatnonzero(arrays.changes(anchors))
            positions.append(start + changed)
            anchor_chunks.append(anchors[changed])
        positions = np.concatenate(positions)
        anchors = np.concatenate(anchor_chunks)
        changed = arrays.changes(anchors)
        return positions[changed], anchors[changed]

    @classmethod
    def of(cls, texts: Texts, width: int) -> "_Stretches":
        change_positions, anchors = cls._anchor_changes(texts.data, width)
        is_run_start = np.zeros(max(len(texts.data) - width + 1, 0), bool)
        is_run_start[change_positions] = is_run_start[
            texts.bounds[texts.bounds < len(is_run_start)]
        ] = True
        run_starts, run_lengths = arrays.find_runs(is_run_start)
        anchors = anchors[np.searchsorted(change_positions, run_starts, "right") - 1]
        rows = np.searchsorted(texts.bounds, run_starts, "right") - 1
        run_lengths = np.clip(
            texts.bounds[rows + 1] - width + 1 - run_starts, 0, run_lengths
        )

        # Split long runs, since periodic text can keep the same anchor indefinitely.
        segments_per_run = -(-run_lengths // _WINDOWS_PER_SEGMENT)
        run_ids = arrays.sizes_to_group_ids(segments_per_run)
        starts = run_starts[run_ids] + _WINDOWS_PER_SEGMENT * arrays.concat_ranges(
            0, segments_per_run
        )
        ends = (
            np.minimum(
                starts + _WINDOWS_PER_SEGMENT, (run_starts + run_lengths)[run_ids]
            )
            + width
            - 1
        )
        segment_indices = arrays.concat_ranges(0, np.bincount(rows[run_ids]))
        return cls(
            rows[run_ids], segment_indices, arrays.mix64(anchors[run_ids]), starts, ends
        )

    def listed_in(self, column: pa.Array) -> np.ndarray:
        """Convert per-row lists of segment indices to sorted batch-level indices."""
        rows, indices = flatten_list_column(column)
        indices = indices.to_numpy()
        counts = np.bincount(self.rows, minlength=len(column))
        return np.sort(
            (arrays.sizes_to_bounds(counts)[rows] + indices)[indices < counts[rows]]
        )


def _find_repeated_spans(
    documents: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the unmerged byte spans to remove for each document that contains duplicates."""

    def extract_anchors(text_batch: Texts):
        segments = _Stretches.of(text_batch, width)
        return segments.rows, segments.anchors, segments.numbers

    def emit_candidates(batches):
        for batch in split_text_batches(batches):
            yield from _find_candidate_segments(batch, width)

    texts = corpus.select_text_with_id(documents)
    avg_windows = _Stretches.mean_strings(width)
    avg_segment_bytes = avg_windows + width - 1
    shared_anchors_df = find_shared_features(
        texts, extract_anchors, corpus.total_text_bytes(documents) / avg_windows
    )
    is_hot = col("holders") * avg_segment_bytes > shard_bytes
    candidates_df = corpus.materialize_and_free_shuffle(
        shared_anchors_df.groupBy("doc_id").agg(
            collect_set(when(~is_hot, col("detail"))).alias("ordinary"),
            collect_set(when(is_hot, col("detail"))).alias("crowded"),
        )
    )
    shuffle_bytes = F.sum(
        size("ordinary") * avg_segment_bytes + size("crowded") * avg_windows * width
    )
    num_buckets = 1 + int(
        (candidates_df.agg(shuffle_bytes).first()[0] or 0)
        / (_SHARDS_PER_BUCKET * shard_bytes)
    )
    find_duplicates = partial(
        _find_bucket_duplicates, width=width, shard_bytes=shard_bytes
    )
    return find_repeated_spans(
        texts.join(candidates_df, "doc_id"),
        emit_candidates,
        num_buckets,
        find_duplicates,
        _PRECEDENCE_COLUMNS,
    )


def _find_candidate_segments(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield partition keys and passage records for segments that may contain duplicates.

    To avoid skew, windows with a hot anchor are partitioned individually by their own hash.
    """
    texts = Texts.of(batch["text"])
    segments = _Stretches.of(texts, width)

    def build_passages(indices: np.ndarray) -> Columns:
        rows, starts, ends = (
            a[indices] for a in (segments.rows, segments.starts, segments.ends)
        )
        return select_columns(batch, DOCUMENT_KEY, rows) | {
            "start": starts - texts.bounds[rows],
            "length": ends - starts,
            "content": slice_bytes(texts.data, starts, ends).cast(pa.binary()),
        }

    regular_indices = segments.listed_in(batch["ordinary"])
    yield segments.anchors[regular_indices], build_passages(regular_indices)

    hot_passages = pa.record_batch(
        build_passages(segments.listed_in(batch["crowded"])), PASSAGE_SCHEMA
    )
    hot_passages, is_resolved = settle_copies(hot_passages, _PRECEDENCE_COLUMNS)
    yield np.flatnonzero(is_resolved), select_columns(
        hot_passages.filter(is_resolved), PASSAGE_SCHEMA.names
    )
    hot_passages = hot_passages.filter(~is_resolved)
    for chunk in arrays.slice_by_size(
        hot_passages["length"].to_numpy(), SHARD_BYTES // 8
    ):
        yield _explode_windows(hot_passages[chunk], width)


def _explode_windows(
    segments: pa.RecordBatch, width: int
) -> tuple[np.ndarray, Columns]:
    contents = Texts.of(segments["content"])
    rows, starts = arrays.window_starts(contents.bounds, width)
    windows = slice_bytes(contents.data, starts, starts + width)
    return Texts.of(windows).hashes(), select_columns(segments, DOCUMENT_KEY, rows) | {
        "start": segments["start"].to_numpy()[rows] + starts - contents.bounds[rows],
        "length": np.full(len(rows), width),
        "content": windows.cast(pa.binary()),
    }


class _Shard:
    """The distinct windows of a set of segments, in byte order, with each one's minimum `doc_id`."""

    def __init__(self, segments: Texts, holders: np.ndarray, width: int):
        suffix_array = build_suffix_array(segments.data)
        group_ids = np.cumsum(
            build_lcp_array(segments.data, suffix_array) < width, dtype=np.int32
        )

        rows, starts = arrays.window_starts(segments.bounds, width)
        occurrence_by_offset = np.full(len(suffix_array), -1, np.int32)
        occurrence_by_offset[starts] = np.arange(len(starts))
        occurrences = occurrence_by_offset[suffix_array]
        valid_indices = np.flatnonzero(occurrences >= 0)
        occurrences = occurrences[valid_indices]
        run_starts, run_lengths = arrays.find_runs(
            arrays.changes(group_ids[valid_indices])
        )

        windows = sliding_window_view(segments.data, width)[
            starts[occurrences[run_starts]]
        ]
        self._strings = windows.view(f"S{width}").ravel()
        self._first_holders = np.minimum.reduceat(
            holders[rows[occurrences]], run_starts
        )
        self._string_of = np.empty(len(starts), np.int64)
        self._string_of[occurrences] = arrays.sizes_to_group_ids(run_lengths)

    def merge(self, other: "_Shard") -> None:
        """Update both shards in place with the minimum `doc_id` of each window they share."""
        positions = np.searchsorted(self._strings, other._strings).clip(
            max=len(self._strings) - 1
        )
        other_indices = np.flatnonzero(self._strings[positions] == other._strings)
        self_indices = positions[other_indices]
        min_doc_ids = np.minimum(
            self._first_holders[self_indices], other._first_holders[other_indices]
        )
        self._first_holders[self_indices] = other._first_holders[other_indices] = (
            min_doc_ids
        )

    def first_holders(self) -> np.ndarray:
        """Return the minimum `doc_id` for the window at each position of each segment."""
        return self._first_holders[self._string_of]


def _find_bucket_duplicates(
    bucket: pa.RecordBatch, width: int, shard_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte spans in a bucket's segments covered by windows from earlier documents."""
    doc_ids = bucket["doc_id"].to_numpy()
    encoded = bucket["content"].dictionary_encode()
    distinct_segments = encoded.dictionary
    segment_ids = encoded.indices.to_numpy()
    segment_min_doc_ids = np.full(len(distinct_segments), np.iinfo(np.int64).max)
    np.minimum.at(segment_min_doc_ids, segment_ids, doc_ids)
    sizes = Texts.of(distinct_segments).sizes
    shards = [
        _Shard(Texts.of(distinct_segments[chunk]), segment_min_doc_ids[chunk], width)
        for chunk in arrays.slice_by_size(sizes, shard_bytes)
    ]
    for left, right in combinations(shards, 2):
        left.merge(right)
    window_min_doc_ids = np.concatenate([shard.first_holders() for shard in shards])

    segment_offsets = arrays.sizes_to_bounds(sizes - width + 1)[segment_ids]
    window_counts = sizes[segment_ids] - width + 1
    rows = arrays.sizes_to_group_ids(window_counts)
    offsets = arrays.concat_ranges(0, window_counts)
    is_duplicate = window_min_doc_ids[segment_offsets[rows] + offsets] < doc_ids[rows]
    run_starts, run_lengths = arrays.find_runs(arrays.changes(rows, is_duplicate))
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    return (
        rows[run_starts],
        offsets[run_starts],
        offsets[run_starts] + run_lengths + width - 1,
    )


def _remove_byte_spans(
    text: pa.Array, found: pa.Array, whole_characters: bool
) -> Columns:
    texts, spans = Texts.of(text), Spans.of(found)
    if whole_characters:
        spans = _align_to_utf8_boundaries(spans, texts)
    removed_counts = np.bincount(
        spans.rows, spans.ends - spans.starts, spans.count
    ).astype(np.int64)
    kept_texts = Texts(
        texts.data[~spans.cover(texts.bounds)],
        arrays.sizes_to_bounds(texts.sizes - removed_counts),
    )
    return {
        "n_bytes": texts.sizes,
        "n_removed": removed_counts,
        "n_spans": spans.counts,
        "kept_bytes": kept_texts.to_arrow(),
        "removed_spans": spans.to_arrow(),
    }


def _align_to_utf8_boundaries(spans: Spans, texts: Texts) -> Spans:
    """Shrink spans so that both ends fall on UTF-8 character boundaries."""
    is_continuation = np.concatenate([texts.data & 0xC0 == 0x80, np.zeros(1, bool)])
    text_offsets = texts.bounds[spans.rows]
    starts = spans.starts
    ends = spans.ends
    for _ in range(3):
        starts = starts + is_continuation[text_offsets + starts]
        ends = ends - is_continuation[text_offsets + ends]
    return Spans(spans.count, spans.rows, starts, ends)
