"""Test context-tree weighting against its textbook definition and by held-out code length."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from haulhouse.llm import context_tree
from tests.comparing import collect_sorted_rows
from tests.llm import corpora


def iter_bit_contexts(text, depth):
    """Yield (context, bit) pairs: the byte's earlier bits, then preceding bytes, nearest first."""
    data = (
        b"\n" * depth
        + " ".join(corpora.split_words(corpora.lowered(text))).encode()
        + b"\n"
    )
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield (bits[:bit_index], *data[pos - depth : pos][::-1]), int(
                bits[bit_index]
            )


def build_reference_tree_model(train_texts, depth):
    """Train a reference model and return a function that computes a text's log10 probability.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    observations = Counter(
        pair for text in train_texts for pair in iter_bit_contexts(text, depth)
    )
    for (path, bit), count in observations.items():
        for length in range(1, len(path) + 1):
            counts[path[:length]][bit] += count
            children[path[: length - 1]].add(path[:length])

    def weighted_log_prob(node, zeros, ones, split_log_prob):
        log_numerator = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5)
        kt_log_prob = log_numerator - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(node) > depth:
            return kt_log_prob
        return max(kt_log_prob, split_log_prob) + math.log(
            (1 + math.exp(-abs(kt_log_prob - split_log_prob))) / 2
        )

    @cache
    def children_log_prob(node):
        return math.fsum(map(node_log_prob, children[node]))

    def node_log_prob(node):
        return weighted_log_prob(node, *counts[node], children_log_prob(node))

    @cache
    def bit_log_prob(path, bit):
        delta = 0.0
        for node in (path[:length] for length in range(len(path), 0, -1)):
            zeros, ones = counts[node]
            delta = weighted_log_prob(
                node, zeros + 1 - bit, ones + bit, children_log_prob(node) + delta
            ) - node_log_prob(node)
        return delta

    return lambda text: sum(
        bit_log_prob(*pair) for pair in iter_bit_contexts(text, depth)
    ) / math.log(10)


def tokenize(text):
    return [*corpora.split_words(corpora.lowered(text)), None]


@pytest.mark.parametrize("depth, head_rows", [(6, 50), (2, 10**6), (7, 0), (0, 9)])
def test_scores_match_reference_model(spark, depth, head_rows):
    rows = (
        corpora.generate_duplicate_corpus(seed=depth, count=20)
        + corpora.generate_edge_case_rows()[: None if depth < 7 else 4]
    )
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ]
    documents_df = corpora.create_documents_df(spark, rows)
    is_even = col("doc_id") % 2 == 0
    result = context_tree.score_texts(documents_df, is_even, depth, head_rows).toArrow()

    reference_score = build_reference_tree_model(train_texts, depth)
    train_counts = Counter(token for text in train_texts for token in tokenize(text))
    assert result.num_rows == len(rows)
    for row in result.to_pylist():
        counts = [train_counts[token] for token in tokenize(row["text"])]
        base_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )
        assert row["train_tokens"] == train_counts.total()
        assert row["base_score"] == pytest.approx(base_score)
        assert row["score"] == pytest.approx(reference_score(row["text"]))
    corpora.assert_keeps_extra_columns(result)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = context_tree.score_texts(
        corpora.create_documents_df(spark, [(1, "some text")]), lit(False)
    )
    assert collect_sorted_rows(scored_df, "bits_per_byte", "n_known") == [
        (pytest.approx(8), 0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        context_tree.score_texts(
            corpora.create_documents_df(spark, []), lit(True)
        ).collect()
        == []
    )


def test_held_out_text_compresses_better_than_shuffled_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(corpora.generate_words(rng, 200))) for doc_id in range(50)
    ]
    # Shuffle the characters to keep their frequencies but remove any learnable order.
    rows.append((50, "".join(rng.sample(rows[49][1], len(rows[49][1])))))
    scored_df = context_tree.score_texts(
        corpora.create_documents_df(spark, rows), col("doc_id") < 49
    )
    bits_per_byte = dict(collect_sorted_rows(scored_df, "doc_id", "bits_per_byte"))
    assert bits_per_byte[49] < 2 and bits_per_byte[50] > 6


def test_job_holds_out_and_compresses_one_seventh_of_documents(spark, medium_dir):
    scored_df = context_tree.context_tree_scores(spark, medium_dir)
    rows = collect_sorted_rows(scored_df, "bits_per_byte", "doc_id", "held_out")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for _, doc_id, held_out in rows
    )
    held_out_scores = [bits_per_byte for bits_per_byte, _, held_out in rows if held_out]
    assert held_out_scores[len(held_out_scores) // 2] < 3
