"""Detect benchmark contamination in documents with spaced seeds, tolerating token substitutions.

A seed mask selects which tokens of a short span are hashed. Every document and benchmark item is
hashed with each mask at each position, the two sides are joined on the hash, and each hit is
verified against its surrounding tokens. The masks are lossless: wherever the allowed substitutions
fall in a window, at least one mask placement avoids them, so there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import (
    DOCUMENT_KEY,
    Columns,
    map_batches,
    select_columns,
)
from haulhouse.llm.support.texts import Texts, is_alphanumeric, split_text_batches
from haulhouse.storage.scratch import materialize

# Cap the broadcast Bloom filter at 2 ** 28 bits (32 MiB). False positives only add join input.
_MAX_FILTER_BITS = 28
_FILTER_BITS_PER_SEED = 2048


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks that detect `window` aligned tokens with at most `substitutions` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("101110111", "1101111001", "1110010111")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask finds a window whose tokens {replaced} were replaced."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the hashed tokens in each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def reach(self) -> int:
        """The maximum distance in tokens from the start of a window to a hit inside it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per document, benchmark item and alignment that contains an overlap.

    Tokens are alphanumeric runs with ASCII letters lowercased. Each row has the document key,
    `item_id`, `item_start`, and the half-open range [`start`, `end`) of document tokens spanning
    the verified windows. Items shorter than a window must match exactly and in full. Items shorter
    than every mask are too short to indicate contamination and never match. Null texts have no
    tokens, and duplicate rows on either side count once.
    """

    def extract_item_seeds(batches):
        for batch in split_text_batches(batches):
            yield from _extract_seeds(batch, ["item_id"], family, None)

    def extract_document_seeds(batches):
        for batch in split_text_batches(batches):
            yield from _extract_seeds(batch, DOCUMENT_KEY, family, bloom_filter.value)

    def verify_batches(batches):
        return (_verify_hits(batch, family) for batch in batches)

    seed_schema = "seed long, position int, context binary"
    item_seeds = map_batches(
        benchmark.select("item_id", "text").distinct(),
        extract_item_seeds,
        f"item_id long, n_tokens int, {seed_schema}",
    )
    item_seeds = materialize(
        item_seeds.toDF("item_id", "n_tokens", "seed", "item_at", "item_context")
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    texts = corpus.select_keyed_text(documents)
    hits = map_batches(
        texts, extract_document_seeds, f"doc_id long, variant long, {seed_schema}"
    )
    verified_windows = map_batches(
        materialize(hits).join(item_seeds, "seed"),
        verify_batches,
        "doc_id long, variant long, item_id long, shift int, start int, end int",
    )
    overlaps = verified_windows.groupBy(*DOCUMENT_KEY, "item_id", "shift").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return overlaps.withColumn("item_start", col("start") - col("shift")).drop("shift")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add `contaminated`, `n_items` (items matched) and `longest_overlap` (in tokens) to each row.

    Existing columns with these names are overwritten. Each row is evaluated on its own text,
    regardless of its id.
    """

    def summarize_overlaps() -> DataFrame:
        overlaps = find_overlaps(documents, benchmark, family)
        return overlaps.groupBy(*DOCUMENT_KEY).agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max(col("end") - col("start")).cast("long").alias("longest_overlap"),
        )

    return corpus.join_results(
        documents,
        corpus.compute_and_materialize(documents.sparkSession, summarize_overlaps),
    ).withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": zeroifnull("n_items"),
            "longest_overlap": zeroifnull("longest_overlap"),
        }
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a 13-token benchmark window with at most two substitutions."""
    documents = corpus.read_documents(spark, data_dir)
    flagged = flag_contaminated(documents, corpus.BENCHMARK.read(spark, data_dir))
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter, as bytes, to drop non-matching seeds before the shuffle."""
    target_index_bits = (_FILTER_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length()
    index_bits = min(target_index_bits, _MAX_FILTER_BITS)
    slots = item_seeds.select(shiftrightunsigned("seed", 64 - index_bits).alias("slot"))
    nonzero_words = slots.groupBy(expr("slot DIV 64")).agg(
        expr("bit_or(1L << INT(slot % 64))")
    )
    word_indices, word_values = (
        column.to_numpy() for column in nonzero_words.toArrow().columns
    )
    words = np.zeros(1 << index_bits - 6, "<i8")
    words[word_indices] = word_values
    return words.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    shift = 64 - (8 * len(bloom_filter) - 1).bit_length()
    filter_bytes = bloom_filter[(seeds >> shift + 3).view(np.int64)]
    candidates = np.flatnonzero(filter_bytes)
    return candidates[
        filter_bytes[candidates] >> (seeds[candidates] >> shift & 7) & 1 == 1
    ]


def _extract_seeds(
    batch: pa.RecordBatch,
    key_columns: list[str],
    family: SeedFamily,
    bloom_filter: np.ndarray | None,
) -> Iterator[Columns]:
    """Yield a batch's seeds with 32-bit hashes of their context tokens (0 outside the text)."""
    tokens = Texts.of(batch["text"]).lowered().words(is_alphanumeric)
    hashes = tokens.hashes()
    n_tokens = len(tokens.starts)
    hashes = np.concatenate([hashes, np.zeros(family.window, np.uint64)])
    for mask_index, offsets in enumerate(family.offsets):
        multipliers = arrays.mix64(np.array(offsets) + mask_index * family.window) | 1
        seeds = np.zeros(n_tokens, np.uint64)
        for offset, multiplier in zip(offsets, multipliers):
            seeds += hashes[offset : offset + n_tokens] * multiplier
        positions = (
            np.arange(n_tokens)
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        rows = np.searchsorted(tokens.bounds, positions, "right") - 1
        seed_fits = positions + offsets[-1] < tokens.bounds[rows + 1]
        positions = positions[seed_fits]
        rows = rows[seed_fits]

        context_indices = positions[:, None] + np.arange(-family.reach, family.window)
        in_bounds = (context_indices >= tokens.bounds[rows, None]) & (
            context_indices < tokens.bounds[rows + 1, None]
        )
        context = ((hashes[context_indices] >> 32).astype(np.uint32) | 1) * in_bounds
        bounds = np.arange(len(positions) + 1) * context.itemsize * context.shape[1]
        yield select_columns(batch, key_columns, rows) | {
            "n_tokens": tokens.counts[rows],
            "seed": seeds[positions].view(np.int64),
            "position": positions - tokens.bounds[rows],
            "context": Texts(context.ravel().view(np.uint8), bounds).to_arrow(),
        }


def _verify_hits(hits: pa.RecordBatch, family: SeedFamily) -> Columns:
    """Keep the hits inside an overlap and return the token span of each one's matching windows."""
    doc_context, item_context = (
        Texts.of(hits[name]).data.view(np.uint32).reshape(len(hits), -1)
        for name in ("context", "item_context")
    )
    in_bounds = (doc_context != 0) & (item_context != 0)
    is_equal = in_bounds & (doc_context == item_context)
    match_counts, lengths = (
        sliding_window_view(flags, family.window, axis=1).sum(axis=2)
        for flags in (is_equal, in_bounds)
    )
    is_window_match = (lengths == family.window) & (
        match_counts >= family.window - family.substitutions
    )

    position = hits["position"].to_numpy()
    item_length = hits["n_tokens"].to_numpy()
    shift = position - hits["item_at"].to_numpy()
    is_short_match = (item_length < family.window) & (
        is_equal.sum(axis=1) == item_length
    )
    start = np.where(
        is_short_match, shift, position - family.reach + is_window_match.argmax(axis=1)
    )
    last_window_start = position - is_window_match[:, ::-1].argmax(axis=1)
    end = np.where(
        is_short_match, shift + item_length, last_window_start + family.window
    )
    verified = np.flatnonzero(is_short_match | is_window_match.any(axis=1))
    spans = {"shift": shift[verified], "start": start[verified], "end": end[verified]}
    return select_columns(hits, [*DOCUMENT_KEY, "item_id"], verified) | spans
