"""Test the toxicity model using hand-computed smoothing values and held-out accuracy."""

import random

import numpy as np
import pytest

from haulhouse.llm import toxicity
from haulhouse.llm.support.corpus import LABELS
from tests.comparing import collect_sorted_rows
from tests.llm import corpora

# Made-up placeholders for insults.
INSULTS = ("grobble", "snarf", "Blatherskite!")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def generate_examples(seed, count):
    """Yield texts of widely varying length; every fifth has at least one insult per hundred words."""
    rng = random.Random(seed)
    for doc_id in range(count):
        words = corpora.generate_words(rng, rng.choice([5, 60, 400]))
        words += rng.choices(INSULTS, k=(doc_id % 5 == 0) * (1 + len(words) // 100))
        yield doc_id, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    label_rows += [(0, 1), (1, None), (None, 1), (2_000, 1)]
    documents = corpora.create_documents_df(
        spark,
        [*generate_examples(seed=1, count=300), *corpora.generate_edge_case_rows()],
    )
    return toxicity.fit(documents, labels(spark, label_rows))


def test_smoothing_backs_off_to_shared_counts():
    counts = np.array([[[4, 0], [0, 0]], [[2, 2], [1, 0]]], float)
    probabilities = toxicity.kneser_ney(counts)
    shared_probability = (1 - 0.75) / 3 + (2 * 0.75 / 3) / 2
    assert probabilities.sum(axis=2) == pytest.approx(1)
    assert probabilities[0, 0, 1] == pytest.approx(0.75 / 4 * 0.75 * shared_probability)
    assert probabilities[0, 1, 1] == pytest.approx(0.75 * shared_probability)
    assert probabilities[1, 0, 1] == pytest.approx(
        1.25 / 4 + 1.5 / 4 * (0.25 / 3 + 1.5 / 3 * shared_probability)
    )


def test_classifies_unseen_texts_regardless_of_length(spark, model):
    scored = toxicity.score_toxicity(
        corpora.create_documents_df(spark, list(generate_examples(seed=2, count=200))),
        model,
    )
    assert collect_sorted_rows(scored, "doc_id", "predicted") == [
        (doc_id, doc_id % 5 == 0) for doc_id in range(200)
    ]


def test_scores_unseen_words_by_stem_and_counts_near_duplicates_once(spark):
    rng = random.Random(4)
    toxic_template = ["harmless", "grobble", *corpora.generate_words(rng, 300)]
    texts = [
        corpora.generate_words(rng, 50) + [f"grobble{i}"] * (i % 5 == 0)
        for i in range(200)
    ]
    texts += [[*toxic_template, f"reply{i}"] for i in range(40)]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 200)) for doc_id in range(len(texts))
    ]
    documents = corpora.create_documents_df(
        spark, list(enumerate(map(" ".join, texts)))
    )
    unseen_df = corpora.create_documents_df(
        spark, [(1, "what a grobblesome day"), (2, "what a harmless day")]
    )
    scored = toxicity.score_toxicity(
        unseen_df, toxicity.fit(documents, labels(spark, label_rows))
    )
    assert collect_sorted_rows(scored, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored = toxicity.score_toxicity(
        corpora.create_documents_df(spark, corpora.generate_edge_case_rows()), model
    ).toArrow()
    assert scored.num_rows == len(corpora.generate_edge_case_rows())
    for text, score, predicted in collect_sorted_rows(
        scored, "text", "score", "predicted"
    ):
        assert 0 < score <= model.prior and predicted == 0
        assert corpora.split_words(text) or score == model.prior
    corpora.assert_keeps_extra_columns(scored)


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, marks):
    documents = corpora.create_documents_df(
        spark, list(generate_examples(seed=3, count=10))
    )
    scored = toxicity.score_toxicity(
        documents, toxicity.fit(documents, labels(spark, marks))
    )
    assert set(collect_sorted_rows(scored, "predicted")) == {(0,)}


def test_empty_input_returns_no_rows(spark, model):
    assert (
        toxicity.score_toxicity(corpora.create_documents_df(spark, []), model).collect()
        == []
    )


def test_job_meets_precision_and_recall_thresholds_on_held_out_documents(
    spark, large_dir
):
    scored = toxicity.toxicity_scores(spark, large_dir).filter("held_out")
    outcomes = collect_sorted_rows(
        scored.join(LABELS.read(spark, large_dir), "doc_id"), "predicted", "toxic"
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.95 * sum(predicted for predicted, _ in outcomes)
    assert true_positives > 0.85 * sum(toxic for _, toxic in outcomes)
