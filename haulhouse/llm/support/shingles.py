"""Word shingling and candidate generation for near-duplicate detection."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.sieve import find_shared_features
from haulhouse.llm.support.texts import Texts
from haulhouse.storage.scratch import materialize

_SIZE_CLASSES = 32
_SMALLEST_CLASS = 5
_PARTS_PER_DIFFERENCE = 1.5
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: the shingle size in `words` and a Jaccard similarity `threshold`."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold lies above 0 and up to 1."
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

        ASCII letters are lowercased. A text shorter than the shingle size produces one shingle;
        a blank text produces none.
        """
        words = texts.lowered().words()
        hashes, counts = words.hashes(), words.counts
        padding = np.where(counts > 0, np.maximum(self.words - counts, 0), 0)
        padded = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
        sizes = np.maximum(counts + padding - self.words + 1, 0)
        starts = arrays.concat_ranges(
            arrays.sizes_to_bounds(counts + padding)[:-1], sizes
        )
        shingles = arrays.window_hashes(padded, self.words)[starts]
        return arrays.distinct_per_group(shingles, arrays.sizes_to_bounds(sizes))


def neighbourhoods(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each `doc_id` to candidate groups, so that any two near-duplicates share a `region`.

    `centrality` measures how common a document's parts are. It is highest for the original of many
    near-duplicates.

    Each shingle set is hash-partitioned into parts. Matching sets differ in few shingles, and thus
    in few parts, and must agree on the rest (Deng et al., 2015). A set that must agree on
    `min_overlap` parts therefore shares one outside its `min_overlap - 1` most frequent, and is
    assigned only to the regions of those rarer parts (prefix filtering). Documents that share only
    boilerplate are not assigned to any region.
    """
    ratio = similarity.ratio
    max_diff_ratio = (1 - ratio) / ratio

    def extract_part_signatures(texts: Texts):
        shingles, bounds = similarity.shingles(texts)
        sizes = np.diff(bounds)
        # A pair is matched in the size class of its smaller set.
        min_classes = _size_bucket(-(-sizes * ratio.numerator // ratio.denominator))
        class_counts = np.where(sizes > 0, _size_bucket(sizes) - min_classes + 1, 0)
        rows = arrays.sizes_to_group_ids(class_counts)
        size_classes = arrays.concat_ranges(min_classes, class_counts)
        capped_sizes = np.minimum(sizes[rows], 1 << size_classes)
        max_diffs = (
            capped_sizes * max_diff_ratio.numerator // max_diff_ratio.denominator
        )
        num_parts = (
            np.floor(
                (1 << size_classes) * float(max_diff_ratio) * _PARTS_PER_DIFFERENCE
            )
            + 1
        )

        elements = shingles[arrays.concat_ranges(bounds[rows], sizes[rows])]
        set_ids = arrays.sizes_to_group_ids(sizes[rows])
        part_ids = (elements >> 32) * num_parts.astype(np.uint64)[set_ids] >> 32
        part_starts = np.flatnonzero(arrays.changes(set_ids, part_ids))
        signatures = np.add.reduceat(elements, part_starts)
        set_ids = set_ids[part_starts]
        min_overlap = np.bincount(set_ids, minlength=len(rows)) - max_diffs

        # Sets partitioned so unevenly that no overlap is guaranteed get a shared empty part.
        skewed_set_ids = np.flatnonzero(min_overlap < 1)
        signatures = np.append(signatures, np.zeros(len(skewed_set_ids), np.uint64))
        set_ids = np.append(set_ids, skewed_set_ids)
        details = np.maximum(min_overlap, 1) * _SIZE_CLASSES + size_classes
        hashes = arrays.mix64(signatures + size_classes.view(np.uint64)[set_ids])
        return rows[set_ids], hashes, details[set_ids]

    parts_per_word = (
        min(2 * _PARTS_PER_DIFFERENCE * float(max_diff_ratio), 1 - math.log2(ratio))
        + 0.01
    )
    estimated_parts = (
        parts_per_word * corpus.total_text_bytes(documents) / _BYTES_PER_WORD
    )
    shared_df = find_shared_features(
        corpus.select_text_with_id(documents), extract_part_signatures, estimated_parts
    )
    set_window = Window.partitionBy("doc_id", "detail")
    ranked_df = shared_df.groupBy("doc_id", "detail", "holders", "leader").count()
    ranked_df = ranked_df.withColumns(
        {
            "rank": F.sum("count").over(set_window.orderBy(desc("holders"), "leader")),
            "centrality": F.sum(col("count") * col("holders")).over(set_window),
        }
    )
    rare_df = ranked_df.filter(col("rank") >= floor(col("detail") / _SIZE_CLASSES))
    rare_df = corpus.materialize_and_free_shuffle(
        rare_df.select("leader", "doc_id", "centrality")
    )

    # Near-duplicates are grouped under many leaders. Merge each leader's region into that of its
    # own smallest leader, so that they are shuffled to fewer regions.
    parents_df = materialize(
        rare_df.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "home")
    )
    region = coalesce("home", "leader").alias("region")
    memberships = rare_df.join(parents_df, "leader", "left").groupBy(region, "doc_id")
    return memberships.agg(F.max("centrality").alias("centrality"))


def _size_bucket(sizes: np.ndarray) -> np.ndarray:
    """Return each size's class: its bit length, with all small sizes sharing one class."""
    return np.maximum(np.frexp(sizes)[1], _SMALLEST_CLASS).astype(np.int64)
