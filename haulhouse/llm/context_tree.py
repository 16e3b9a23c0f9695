"""Score texts with a context-tree weighting model (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a context tree over the preceding
bytes, with a Krichevsky-Trofimov (KT) estimate at every node. A node's weighted probability is the
average of its KT estimate and the product of its children's weighted probabilities, so the root is
a mixture over all prunings of the tree. The model is frozen after training, so a byte's probability
depends only on its n-gram: the byte and its context.

The corpus is therefore reduced to n-gram counts, and Spark computes the tree weights bottom-up, two
levels at a time. A two-level subtree has at most 65,536 n-grams regardless of corpus size. A
top-down pass then uses joins to mix each n-gram's probabilities with those of its shorter contexts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    crc32,
    expr,
    lit,
    log10,
    pmod,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import DOCUMENT_KEY, Columns
from haulhouse.llm.support.lookups import HEAD_ROWS, count_keys, sum_per_document
from haulhouse.llm.support.texts import Texts, pack_byte_windows
from haulhouse.operators.joins import join_on

DEPTH = 6

_BIT_POSITIONS = range(8)
_GRAMS_PER_GROUP = 5_000
_END_OF_TEXT = b"\n"
_END_TOKEN = 0
_LOG_GAMMA_TABLE = np.array([math.inf, *(math.lgamma(n / 2) for n in range(1, 128))])


def score_texts(
    documents_df: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    head_rows: int = HEAD_ROWS,
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score every row.

    Each text is normalized by lowercasing A to Z, joining its words with single spaces and
    appending a line feed. `depth` is the maximum context length in bytes, from 0 to 7. Rows are
    returned with `score`, the log10 probability of the normalized bytes, and `bits_per_byte`.

    As a baseline, `base_score` is the log10 probability under an add-one smoothed unigram model of
    the words and an end token. It comes with `n_tokens`, `n_known` (tokens seen in training) and
    `train_tokens`.

    Output columns overwrite input columns of the same name. Null text is treated as empty, rows are
    scored regardless of their ID, and duplicate rows each count toward training.
    """
    if not 0 <= depth <= 7:
        raise ValueError("depth must be from 0 to 7.")
    spark = documents_df.sparkSession
    baseline_df = corpus.compute_and_materialize(
        spark, lambda: _compute_unigram_scores(documents_df, is_training, head_rows)
    )
    scores_df = corpus.compute_and_materialize(
        spark, lambda: _compute_tree_scores(documents_df, is_training, depth, head_rows)
    )
    return corpus.join_results(
        documents_df, join_on(baseline_df, scores_df, DOCUMENT_KEY)
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and baseline, holding out about one in seven from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scored_df = score_texts(corpus.read_documents(spark, data_dir), ~is_held_out)
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline_columns,
        "score",
        "bits_per_byte",
    )


def _compute_tree_scores(
    documents_df: DataFrame, is_training: Column, depth: int, head_rows: int
) -> DataFrame:
    extract_ngrams = partial(_encode_ngrams, depth=depth)

    def score_ngrams() -> DataFrame:
        counts_df = corpus.materialize_and_free_shuffle(
            count_keys(documents_df, extract_ngrams, is_training)
        )
        probs_df = _compute_bit_probabilities(
            counts_df, depth, groups=1 + counts_df.count() // _GRAMS_PER_GROUP
        )
        score = sum(log10(col("chance")[bit_pos]) for bit_pos in _BIT_POSITIONS)
        return probs_df.select("key", "frequency", score.alias("score"))

    lookup_df = corpus.compute_and_materialize(documents_df.sparkSession, score_ngrams)
    totals_df = sum_per_document(
        documents_df, extract_ngrams, lookup_df, ["score"], head_rows
    )
    bits_per_byte = -col("score") / math.log10(2) / col("n_keys")
    return totals_df.select(
        *DOCUMENT_KEY, "score", bits_per_byte.alias("bits_per_byte")
    )


def _compute_unigram_scores(
    documents_df: DataFrame, is_training: Column, head_rows: int
) -> DataFrame:
    counts_df = corpus.materialize_and_free_shuffle(
        count_keys(documents_df, _extract_token_keys, is_training)
    )
    in_vocab = col("trained") > 0
    train_tokens, vocab_size = counts_df.agg(
        zeroifnull(F.sum("trained")), count_if(in_vocab)
    ).first()
    prob = (col("trained") + 1) / (train_tokens + vocab_size + 1)
    lookup_df = counts_df.withColumns(
        {"n_known": in_vocab.cast("double"), "base_score": log10(prob)}
    )
    totals_df = sum_per_document(
        documents_df,
        _extract_token_keys,
        lookup_df,
        ["n_known", "base_score"],
        head_rows,
    )
    return totals_df.select(
        *DOCUMENT_KEY,
        col("n_keys").alias("n_tokens"),
        F.round("n_known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _extract_token_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lowered().words()
    keys = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
    return keys, arrays.sizes_to_bounds(words.counts + 1)


def _encode_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each n-gram into an integer, high to low: the byte, then its context, nearest first."""
    prefix, suffix, separator = (
        pa.scalar(_END_OF_TEXT * count, pa.large_binary()) for count in (depth, 1, 0)
    )
    normalized = texts.lowered().words().joined()
    padded = Texts.of(
        pc.binary_join_element_wise(prefix, normalized, suffix, separator)
    )
    full_window_mask = arrays.spans_to_mask(
        len(padded.data), padded.bounds[:-1], padded.bounds[1:] - depth
    )
    ngrams = pack_byte_windows(padded.data)[:-1] & (1 << 8 * (depth + 1)) - 1
    return ngrams[full_window_mask], arrays.sizes_to_bounds(padded.sizes - depth)


def _compute_bit_probabilities(grams: DataFrame, depth: int, groups: int) -> DataFrame:
    """Compute each n-gram's per-bit probability (`chance`), mixed over all depths up to `depth`.

    `rest` is the remaining mixture weight, assigned to longer contexts. N-grams with longer
    contexts carry `log_below`, their contribution to the child nodes' log weighted probabilities.
    """
    levels = min(2, depth + 1)
    context = col("key").bitwiseAND((1 << 8 * depth) - 1)
    group_id = pmod(F.hash(shiftright(context, 8 * (levels - 1))), groups)
    weighted_df = corpus.map_groups(
        grams.withColumn("group", group_id).groupBy("group"),
        partial(_compute_subtree_weights, depth=depth, levels=levels),
        "key long, frequency long, trained long, "
        "log_weighted array<double>, chance array<double>, rest array<double>",
    )
    if levels > depth:
        return weighted_df

    weighted_df = corpus.materialize_and_free_shuffle(weighted_df).withColumn(
        "parent", shiftrightunsigned("key", 8 * levels)
    )
    parents_df = weighted_df.groupBy(col("parent").alias("key")).agg(
        *(F.sum(name).alias(name) for name in ("frequency", "trained")),
        _per_bit_array("sum(log_weighted[{0}])").alias("log_below"),
    )
    parent_probs_df = _compute_bit_probabilities(parents_df, depth - levels, groups)
    parent_probs_df = parent_probs_df.selectExpr(
        "key AS parent", "chance AS given", "rest AS share"
    )
    return weighted_df.join(parent_probs_df, "parent").select(
        "key",
        "frequency",
        _per_bit_array("given[{0}] + share[{0}] * chance[{0}]").alias("chance"),
        _per_bit_array("share[{0}] * rest[{0}]").alias("rest"),
    )


def _per_bit_array(expr_template: str) -> Column:
    return array(*(expr(expr_template.format(bit_pos)) for bit_pos in _BIT_POSITIONS))


@dataclass(frozen=True)
class _Nodes:
    """Context tree nodes at a single depth, sorted by path.

    A path is the byte's preceding bits followed by its context, nearest byte first. `log_below` is
    the log of the product of the children's weighted probabilities, or None for leaves.
    """

    paths: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_below: np.ndarray | None = None

    @cached_property
    def _log_estimate(self) -> np.ndarray:
        log_numerator = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        return (
            log_numerator - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)
        )

    def log_weighted(self) -> np.ndarray:
        if self.log_below is None:
            return self._log_estimate
        return np.logaddexp(self._log_estimate, self.log_below) - math.log(2)

    def own_shares(self) -> np.ndarray:
        """Return the fraction of each node's weighted probability due to its own KT estimate."""
        if self.log_below is None:
            return np.ones(len(self.paths))
        return np.exp(-np.logaddexp(0, self.log_below - self._log_estimate))

    def estimates(self, node_indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the Krichevsky-Trofimov probability of each bit at its node."""
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        return (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)

    def parents(self) -> tuple["_Nodes", np.ndarray]:
        """Return the parent nodes and the index of each node's parent."""
        run_starts, run_lengths = arrays.find_runs(arrays.changes(self.paths >> 8))
        totals = (
            np.add.reduceat(v, run_starts)
            for v in (self.zeros, self.ones, self.log_weighted())
        )
        return _Nodes(self.paths[run_starts] >> 8, *totals), arrays.sizes_to_group_ids(
            run_lengths
        )


def _compute_subtree_weights(
    grams: pa.RecordBatch, depth: int, levels: int
) -> Iterator[Columns]:
    """Compute weights for `levels` tree levels, from `depth` upward.

    Each top-level node's log weighted probability is emitted on just one representative n-gram.
    """
    keys = grams["key"].to_numpy().view(np.uint64)
    train_counts = grams["trained"].to_numpy()
    symbols = keys >> 8 * depth
    contexts = keys & (1 << 8 * depth) - 1
    log_weighted, probs, remaining_weight = np.zeros(
        (3, len(_BIT_POSITIONS), len(grams))
    )
    for bit_pos in _BIT_POSITIONS:
        bits = (symbols >> bit_pos & 1).astype(bool)
        paths = symbols >> bit_pos + 1 << 8 * depth | contexts
        paths, node_indices = np.unique(paths, return_inverse=True)
        terms = [train_counts * ~bits, train_counts * bits]
        if "log_below" in grams.schema.names:
            terms.append(pc.list_element(grams["log_below"], bit_pos).to_numpy())
        nodes = _Nodes(paths, *(np.bincount(node_indices, term) for term in terms))
        remaining_weight[bit_pos] = 1
        for level in range(levels):
            if level:
                nodes, parent_indices = nodes.parents()
                node_indices = parent_indices[node_indices]
            weight = nodes.own_shares()[node_indices]
            probs[bit_pos] += weight * (
                nodes.estimates(node_indices, bits) - probs[bit_pos]
            )
            remaining_weight[bit_pos] *= 1 - weight
        representatives = np.empty(len(nodes.paths), np.int64)
        representatives[node_indices] = np.arange(len(grams))
        log_weighted[bit_pos, representatives] = nodes.log_weighted()

    offsets = np.arange(len(grams) + 1) * len(_BIT_POSITIONS)
    results = {"log_weighted": log_weighted, "chance": probs, "rest": remaining_weight}
    yield corpus.select_columns(grams, ["key", "frequency", "trained"]) | {
        name: pa.ListArray.from_arrays(offsets, values.T.ravel())
        for name, values in results.items()
    }


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma of positive multiples of 0.5 by lookup, or Stirling's series if large."""
    table_indices = (2 * values).astype(np.int64)
    result = _LOG_GAMMA_TABLE.take(table_indices, mode="clip")
    is_large = table_indices >= len(_LOG_GAMMA_TABLE)
    large = values[is_large]
    series = 1 / (12 * large) - 1 / (360 * large**3)
    result[is_large] = (
        (large - 0.5) * np.log(large) - large + math.log(2 * math.pi) / 2 + series
    )
    return result
