"""Fingerprint documents by locally consistent parsing.

Each text is parsed bottom-up into progressively longer phrases until a single root remains. Phrase
boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986) and depend on only a
few neighbouring symbols. A phrase's signature is a hash of its children. Two copies of a passage
therefore produce the same phrases at every level, regardless of position, except near their ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import Columns, select_columns
from haulhouse.llm.support.texts import Texts, split_text_batches

SKETCH_BINS = 128

# Phrases at this level span about 25 bytes, long enough that unrelated texts rarely share them.
MIN_INFORMATIVE_LEVEL = 3

# Four rounds reduce 64-bit hashes to six colours, so a phrase has at most 12 children.
_COIN_TOSS_ROUNDS = 4
_HASH_MULTIPLIERS = arrays.mix64(np.arange(16)) | 1
_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("sketch", ">u2", SKETCH_BINS)])
_EMPTY_BIN = np.iinfo(np.uint64).max


def fingerprint(text: Column | str) -> Column:
    """Return a text's hex fingerprint: its root hash followed by a MinHash sketch of its phrases.

    Identical texts have identical fingerprints, and null is treated as an empty text. The first 16
    digits are enough to detect exact duplicates; `estimate_similarity` compares the rest.
    """
    digest = corpus.make_text_udf(_compute_fingerprints, "digest binary")(text)[
        "digest"
    ]
    return lower(F.hex(digest))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, including two empty texts, and null if either input is null.
    """

    def split_bins(hex_digest: Column | str) -> Column:
        return regexp_extract_all(
            F.right(hex_digest, lit(4 * SKETCH_BINS)), lit("...."), 0
        )

    def compare_bins(left_bin: Column, right_bin: Column) -> Column:
        return when(greatest(left_bin, right_bin) != "0000", left_bin == right_bin)

    bin_matches = array_compact(
        zip_with(split_bins(left), split_bins(right), compare_bins)
    )
    return 1 - array_size(array_remove(bin_matches, True)) / greatest(
        size(bin_matches), lit(1)
    )


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, overwriting any existing one."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def extract_phrase_signatures(
    documents: DataFrame, min_level: int = MIN_INFORMATIVE_LEVEL
) -> DataFrame:
    """Return one row per phrase at or above `min_level`.

    Each row has `doc_id`, `level`, `signature` and the byte range [`start`, `end`). Join on
    `signature` to find shared passages. Null or empty texts have no phrases, duplicate rows produce
    duplicate phrases, and other columns are ignored.
    """

    def extract_phrases(batches):
        for batch in split_text_batches(batches):
            texts = Texts.of(batch["text"])
            for level in parse_levels(texts):
                if level.number < min_level:
                    continue
                rows = level.rows(texts)
                next_starts = np.append(level.starts[1:], len(texts.data))
                ends = np.minimum(next_starts, texts.bounds[rows + 1])
                yield select_columns(batch, ["doc_id"], rows) | {
                    "level": np.full(len(rows), level.number),
                    "signature": level.names.view(np.int64),
                    "start": level.starts - texts.bounds[rows],
                    "end": ends - texts.bounds[rows],
                }

    schema = "doc_id long, level int, signature long, start long, end long"
    return corpus.map_batches(
        documents.select("doc_id", "text"), extract_phrases, schema
    )


@dataclass(frozen=True)
class ParseLevel:
    """One parse tree level: phrase hashes (`names`), starting byte offsets and root flags."""

    number: int
    names: np.ndarray
    starts: np.ndarray
    is_root: np.ndarray

    def rows(self, texts: Texts) -> np.ndarray:
        """Return the row index of the text that contains each phrase."""
        return arrays.sizes_to_group_ids(
            np.diff(np.searchsorted(self.starts, texts.bounds))
        )


def parse_levels(texts: Texts) -> Iterator[ParseLevel]:
    """Parse all texts together, yielding levels bottom-up. Each text stops at its root level."""
    symbols = texts.data
    starts = np.arange(len(texts.data), dtype=np.int32)
    is_text_start = np.zeros(len(symbols), bool)
    is_text_start[texts.bounds[:-1][texts.sizes > 0]] = True
    level_number = 0
    while len(symbols):
        # Coin tossing requires adjacent symbols to differ, so run-length encode them first.
        run_starts, run_lengths = arrays.find_runs(
            is_text_start | arrays.changes(symbols)
        )
        symbols = symbols[run_starts]
        is_text_start = is_text_start[run_starts]
        phrase_starts, sizes = arrays.find_runs(
            _find_phrase_starts(symbols, is_text_start)
        )
        terms = symbols + (run_lengths.view(np.uint64) << 8)
        terms *= _HASH_MULTIPLIERS[arrays.concat_ranges(0, sizes)]
        symbols = arrays.mix64(
            np.diff(np.cumsum(terms)[phrase_starts + sizes - 1], prepend=np.uint64(0))
        )
        starts = starts[run_starts[phrase_starts]]
        is_text_start = is_text_start[phrase_starts]
        is_root = is_text_start & np.roll(is_text_start, -1)
        level_number += 1
        yield ParseLevel(level_number, symbols, starts, is_root)
        if is_root.any():
            symbols = symbols[~is_root]
            starts = starts[~is_root]
            is_text_start = is_text_start[~is_root]


def _find_phrase_starts(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts: text starts and local colour minima not adjacent to them.

    Each coin-tossing round recolours a symbol using the index and value of the lowest bit that
    differs from its left neighbour. Adjacent symbols stay distinct, with far fewer colours.
    """
    colours = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    is_minimum = (colours < np.roll(colours, 1)) & (colours < np.roll(colours, -1))
    return is_text_start | is_minimum & ~np.roll(is_text_start, 1) & ~np.roll(
        is_text_start, -1
    )


def _compute_fingerprints(text: pa.Array) -> Columns:
    """Compute each text's root hash and one-permutation MinHash sketch.

    Each bin stores its minimum phrase hash truncated to 16 bits, with 0 reserved for empty bins.
    Levels below `MIN_INFORMATIVE_LEVEL` are used only when a text is too short to have enough
    higher-level phrases.
    """
    texts = Texts.of(text)
    digests = np.zeros(len(text), _FINGERPRINT_DTYPE)
    min_hashes = np.full(len(text) * SKETCH_BINS, _EMPTY_BIN, np.uint64)
    for level in parse_levels(texts):
        bounds = np.searchsorted(level.starts, texts.bounds)
        roots = np.flatnonzero(level.is_root)
        digests["root"][np.searchsorted(bounds, roots, "right") - 1] = level.names[
            roots
        ]
        counts = np.diff(bounds)
        if level.number < MIN_INFORMATIVE_LEVEL:
            counts[counts > SKETCH_BINS // 2] = 0
        hashes = level.names[arrays.concat_ranges(bounds[:-1], counts)]
        bins = arrays.sizes_to_group_ids(counts) * SKETCH_BINS + (
            (hashes >> 16) % SKETCH_BINS
        ).view(np.int64)
        np.minimum.at(min_hashes, bins, hashes)
    sketches = np.where(
        min_hashes == _EMPTY_BIN, 0, np.maximum(min_hashes.astype(np.uint16), 1)
    )
    digests["sketch"] = sketches.reshape(-1, SKETCH_BINS)
    bounds = np.arange(len(text) + 1) * _FINGERPRINT_DTYPE.itemsize
    return {"digest": Texts(digests.view(np.uint8), bounds).to_arrow()}
