"""Count tokens with a unigram tokenizer, segmenting each shared prefix once.

A unigram model's forward scores at a position depend only on the preceding characters. The corpus's
distinct pre-tokens are therefore inserted into a trie, where each node's scores are computed from
its ancestors' and a pre-token's terminal node stores its token count. Spark range-partitions and
sorts the pre-tokens, so each task processes adjacent branches of the trie.
"""

import math
import os
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulhouse.llm.support import corpus
from haulhouse.llm.support.corpus import DOCUMENT_KEY, map_batches, select_columns
from haulhouse.llm.support.lookups import HEAD_ROWS, combine_counts, sum_per_document
from haulhouse.llm.support.texts import Texts, split_text_batches

# SentencePiece's word-start marker and its penalty for an out-of-vocabulary character.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

_PIECE_END = ""

# Deeper nodes are scored but not cached, so a very long word cannot exhaust memory.
_MAX_CACHED_DEPTH = 1_000


def load_vocabulary(model_file: str) -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their natural log probabilities.

    BPE models store ranks instead, which are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in piece_ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return dict(zip(map(model.id_to_piece, piece_ids), scores.tolist()))


def segment_pre_tokens(
    documents: DataFrame, vocabulary: Mapping[str, float]
) -> DataFrame:
    """Return each distinct `pre_token` with its hash `key`, `frequency` and segmentation scores.

    Pre-tokens are delimited by ASCII whitespace. `n_tokens` is the length of the most likely
    segmentation, with ties broken by fewest tokens. `log_probability` is marginalized over all
    segmentations. An out-of-vocabulary character counts as one token per UTF-8 byte.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        dict(vocabulary)
    )

    def count_pre_tokens(batches):
        for batch in split_text_batches(batches):
            words = Texts.of(batch["text"]).words()
            pre_tokens, counts = pc.value_counts(words.to_arrow()).flatten()
            yield {"pre_token": pre_tokens, "frequency": counts}

    def segment_batches(batches):
        trie = PreTokenTrie(broadcast_vocabulary.value)
        for batch in batches:
            texts = Texts.of(batch["pre_token"])
            words = (
                word.decode(errors="replace") for word in texts.to_arrow().to_pylist()
            )
            word_scores = [trie.insert(WORD_START + word) for word in words]
            yield select_columns(batch, ["pre_token", "frequency"]) | {
                "key": texts.hashes().view(np.int64),
                "n_tokens": [scores.n_tokens for scores in word_scores],
                "log_probability": [scores.total for scores in word_scores],
            }

    counts_df = map_batches(
        documents.select("text"),
        lambda batches: combine_counts(count_pre_tokens(batches), "pre_token"),
        "pre_token string, frequency long",
    )
    grouped = counts_df.repartition("pre_token").groupBy("pre_token")
    sorted_df = grouped.agg(F.sum("frequency").alias("frequency")).orderBy("pre_token")
    schema = "pre_token string, key long, frequency long, n_tokens long, log_probability double"
    return map_batches(sorted_df, segment_batches, schema)


def count_tokens(
    documents: DataFrame, vocabulary: Mapping[str, float], head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Add `n_pre_tokens`, `n_tokens` and `log_probability`, summed over each row's pre-tokens.

    These replace input columns of the same name, and are 0 for null or blank text. Counts depend
    only on the row's own text, even if IDs or entire rows are duplicated.
    """

    def extract_pre_token_keys(texts: Texts):
        words = texts.words()
        return words.hashes(), words.bounds

    def compute_counts() -> DataFrame:
        lookup_df = corpus.materialize_and_free_shuffle(
            segment_pre_tokens(documents, vocabulary).drop("pre_token")
        )
        sum_columns = ["n_tokens", "log_probability"]
        return sum_per_document(
            documents, extract_pre_token_keys, lookup_df, sum_columns, head_rows
        ).select(
            *DOCUMENT_KEY,
            col("n_keys").alias("n_pre_tokens"),
            F.round("n_tokens").cast("long").alias("n_tokens"),
            "log_probability",
        )

    return corpus.join_results(
        documents,
        corpus.compute_and_materialize(documents.sparkSession, compute_counts),
    )


def load_default_vocabulary() -> dict[str, float]:
    """Load the vocabulary of the SentencePiece model in the `TOKENIZER_DIR` directory."""
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with its language and source for token budgeting."""
    counts_df = count_tokens(
        corpus.read_documents(spark, data_dir), load_default_vocabulary()
    )
    return counts_df.select(
        "doc_id", "lang", "source", "n_pre_tokens", "n_tokens", "log_probability"
    )


class Scores(NamedTuple):
    """A prefix's Viterbi log probability (`best`) and length, and its marginal log probability."""

    best: float
    n_tokens: int
    total: float


# A trie node holds its scores and partial piece matches. Each match pairs a node in the vocabulary
# trie with the scores of the ancestor where the match started.
_Node = tuple[Scores, list[tuple[dict, Scores]]]


class PreTokenTrie:
    """A trie that caches only the latest branch, as pre-tokens are inserted in sorted order."""

    def __init__(self, vocabulary: Mapping[str, float]):
        self._pieces = {}
        for piece, score in vocabulary.items():
            vocab_node = self._pieces
            for character in piece:
                vocab_node = vocab_node.setdefault(character, {})
            vocab_node[_PIECE_END] = score
        self._unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self._newest = ""
        root_scores = Scores(0.0, 0, 0.0)
        self._branch: list[_Node] = [(root_scores, [(self._pieces, root_scores)])]
        self.nodes_scored = 0

    def insert(self, pre_token: str) -> Scores:
        """Score the nodes that `pre_token` adds and return the scores of its terminal node."""
        prefix_length = len(os.path.commonprefix((self._newest, pre_token)))
        del self._branch[prefix_length + 1 :]
        node = self._branch[-1]
        for character in pre_token[prefix_length:]:
            node = self._child(node, character)
            if len(self._branch) <= _MAX_CACHED_DEPTH:
                self._branch.append(node)
        self._newest = pre_token[:_MAX_CACHED_DEPTH]
        self.nodes_scored += len(pre_token) - prefix_length
        return node[0]

    def _child(self, parent: _Node, character: str) -> _Node:
        partial_matches, candidates = [], []
        for vocab_node, prefix in parent[1]:
            if vocab_node := vocab_node.get(character):
                partial_matches.append((vocab_node, prefix))
                if _PIECE_END in vocab_node:
                    candidates.append((prefix, vocab_node[_PIECE_END], 1))
        if _PIECE_END not in self._pieces.get(character, ()):
            candidates.append((parent[0], self._unknown, len(character.encode())))

        loss, n_tokens = min(
            [
                (-prefix.best - score, prefix.n_tokens + added_tokens)
                for prefix, score, added_tokens in candidates
            ]
        )
        log_probs = [prefix.total + score for prefix, score, _ in candidates]
        max_log_prob = max(log_probs)
        total = max_log_prob + math.log(
            sum([math.exp(log_prob - max_log_prob) for log_prob in log_probs])
        )
        scores = Scores(-loss, n_tokens, total)
        return scores, [*partial_matches, (self._pieces, scores)]
