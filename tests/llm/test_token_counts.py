"""Test unigram token counts against brute-force enumeration of segmentations."""

import math
import random

import pytest

from haulhouse.llm import token_counts
from haulhouse.llm.support.corpus import DOCUMENTS
from haulhouse.llm.token_counts import PreTokenTrie
from tests.comparing import collect_sorted_rows
from tests.llm import corpora

VOCABULARY = {
    "▁": -3.0,
    "a": -2.0,
    "b": -2.5,
    "ab": -4.5,
    "▁a": -4.0,
    "bab": -5.0,
    "éa": -6.0,
}


def segmentations(word):
    """Yield the log probability and token count of every segmentation of a word."""
    if not word:
        yield 0.0, 0
    for length in range(1, len(word) + 1):
        piece = word[:length]
        if piece in VOCABULARY or length == 1:
            n_tokens = 1 if piece in VOCABULARY else len(piece.encode())
            for score, count in segmentations(word[length:]):
                yield VOCABULARY.get(piece, -16.0) + score, n_tokens + count


def test_trie_matches_brute_force_segmentation():
    rng = random.Random(1)
    trie = PreTokenTrie(VOCABULARY)
    words = sorted(
        {"▁" + "".join(rng.choices("aabbé", k=rng.randint(1, 9))) for _ in range(400)}
    )
    for word in words:
        end_node, candidates = trie.insert(word), list(segmentations(word))
        assert (end_node.best, -end_node.n_tokens) == max(
            (score, -count) for score, count in candidates
        )
        assert end_node.total == pytest.approx(
            math.log(sum(math.exp(score) for score, _ in candidates))
        )
    prefixes = {word[: i + 1] for word in words for i in range(len(word))}
    assert trie.nodes_scored == len(prefixes)


def expected_counts(rows, vocabulary):
    trie = PreTokenTrie(vocabulary)
    for doc_id, text in rows:
        end_nodes = [trie.insert("▁" + word) for word in corpora.split_words(text)]
        yield doc_id, len(end_nodes), sum(node.n_tokens for node in end_nodes), sum(
            node.total for node in end_nodes
        )


def assert_token_counts(result, rows, vocabulary):
    expected = corpora.in_order(expected_counts(rows, vocabulary))
    actual = collect_sorted_rows(
        result, "doc_id", "n_pre_tokens", "n_tokens", "log_probability"
    )
    assert actual == [
        (*counts, pytest.approx(log_probability))
        for *counts, log_probability in expected
    ]


@pytest.mark.parametrize("head_rows", [0, 40, 10**6])
def test_sums_pre_token_counts_per_document(spark, head_rows):
    rows = (
        corpora.generate_duplicate_corpus(seed=2, count=30)
        + corpora.generate_edge_case_rows()
    )
    result = token_counts.count_tokens(
        corpora.create_documents_df(spark, rows), VOCABULARY, head_rows
    ).toArrow()
    assert_token_counts(result, rows, VOCABULARY)
    corpora.assert_keeps_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert (
        token_counts.count_tokens(
            corpora.create_documents_df(spark, []), VOCABULARY
        ).collect()
        == []
    )


def test_job_counts_tokens_with_normalized_default_vocabulary(spark, small_dir):
    vocabulary = token_counts.load_default_vocabulary()
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    rows = collect_sorted_rows(DOCUMENTS.read(spark, small_dir), "doc_id", "text")
    assert_token_counts(
        token_counts.unigram_token_counts(spark, small_dir), rows, vocabulary
    )
