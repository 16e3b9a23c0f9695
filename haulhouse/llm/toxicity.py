"""Score toxicity by comparing a toxic and a non-toxic Kneser-Ney language model.

Both are bigram models. A word gets its own symbol if it is strongly associated with toxic texts,
and otherwise maps to its longest stem that is. All other words share one out-of-vocabulary (OOV)
symbol, so noise in their frequencies cannot outweigh a few insults in a long text. Both models back
off to the same pooled continuation counts, so a bigram that is rare in both classes is neutral. A
text's margin is its per-word log-likelihood ratio, calibrated to a probability on held-out examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    crc32,
    lit,
    log,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from haulhouse.llm.support import arrays, corpus
from haulhouse.llm.support.corpus import map_batches
from haulhouse.llm.support.lookups import combine_counts
from haulhouse.llm.support.shingles import Similarity
from haulhouse.llm.support.texts import (
    Texts,
    Words,
    is_alphanumeric,
    split_text_batches,
)
from haulhouse.storage.scratch import scratch_scope

THRESHOLD = 0.7
MAX_EXAMPLES = 200_000
MAX_SYMBOLS = 1_500
DISCOUNT = 0.75

_FOLDS = 3
_STEM_BYTES = range(4, 9)
_MIN_USES = 3
_MIN_ODDS = 8
_OOV_SYMBOL = 0

# Pad each text with this many OOV words so that weak evidence cannot dominate a short text's score.
_PADDING_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: vocabulary hashes (`forms`), bigram `log_ratios` and a calibration curve."""

    forms: np.ndarray
    log_ratios: np.ndarray
    margins: np.ndarray
    chances: np.ndarray
    prior: float

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic, or the prior for a text with no words."""
        bigrams, offsets = _encode_bigrams(texts, self.forms)
        probabilities = np.interp(
            _compute_margins(self.log_ratios, bigrams, offsets),
            self.margins,
            self.chances,
        )
        return np.where(np.diff(offsets) > 0, probabilities, self.prior)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_symbols: int = MAX_SYMBOLS,
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks as `toxic` (1) or non-toxic (0).

    At most `max_examples` labelled ids are sampled by hash. The model has at most
    `(max_symbols + 1) ** 2` weights. Rows with a null id, label or text are ignored. Exact
    duplicates and most near-duplicates are removed, keeping the lowest id; otherwise every word in
    a repeated toxic text would look toxic.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    majority_labels = labels_by_doc.agg(
        (avg(col("toxic").cast("int")) >= 0.5).cast("long").alias("toxic")
    )
    sampled_labels = majority_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
    )
    labelled = corpus.with_struct_fields(
        labelled, corpus.make_text_udf(_compute_minhash, "family long")("text")
    )
    representatives = labelled.groupBy("family").agg(
        F.min(struct("doc_id", "text", "toxic")).alias("one")
    )
    deduplicated = representatives.select(
        "one.text", "one.toxic", pmod("family", _FOLDS).alias("fold")
    )
    with scratch_scope(documents.sparkSession):
        examples = corpus.materialize_and_free_shuffle(deduplicated)
        prior = _smoothed_rate(
            *examples.agg(count_if(col("toxic") == 1), F.count("*")).first()
        )
        forms = _select_toxic_forms(examples, max_symbols)
        counts = _count_bigrams(examples, forms)
        calibration_curve = _calibrate(
            *_compute_out_of_fold_margins(examples, forms, counts)
        )
    return ToxicityModel(
        forms, _compute_log_ratios(counts, len(forms)), *calibration_curve, prior
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    These replace input columns of the same name. The score depends only on the text, and a null
    text is treated as empty.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = corpus.make_text_udf(
        lambda text: {"score": broadcast_model.value.score(Texts.of(text))},
        "score double",
    )
    scored = corpus.with_struct_fields(documents, score_udf("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on two thirds of the labels."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = corpus.read_documents(spark, data_dir)
    model = fit(documents, corpus.LABELS.read(spark, data_dir).filter(~is_held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed probabilities `P[class, previous, word]` from bigram counts of that shape.

    Each class's bigrams back off to its continuation counts (the number of contexts a word
    follows), then to continuation counts pooled over both classes, then to a uniform distribution.
    """
    num_symbols = counts.shape[-1]
    pooled_probs = _apply_discount(
        counts.any(axis=0).sum(axis=0), np.full(num_symbols, 1 / num_symbols)
    )
    continuation_probs = _apply_discount(np.count_nonzero(counts, axis=1), pooled_probs)
    return _apply_discount(counts, continuation_probs[:, None, :])


def _apply_discount(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * backoff


def _compute_minhash(text: pa.Array) -> corpus.Columns:
    """Compute one MinHash per text. Two texts' collision probability is their Jaccard similarity."""
    shingles, offsets = Similarity().shingles(Texts.of(text))
    min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
    return {"family": np.where(np.diff(offsets) > 0, min_hashes, 0)}


def _hash_word_forms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashes) for each stem length, shortest first, then for whole words."""
    for length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= length)
        stems = replace(
            words,
            starts=words.starts[word_indices],
            ends=words.starts[word_indices] + length,
        )
        yield word_indices, ~stems.hashes()
    yield np.arange(len(words.starts)), words.hashes()


def _encode_bigrams(texts: Texts, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's flat index in the bigram matrix, and the offsets of the texts."""
    words = texts.lowered().words(is_alphanumeric)
    form_index = arrays.KeyIndex.of(forms)
    symbols = np.full(len(words.starts), _OOV_SYMBOL)
    for word_indices, hashes in _hash_word_forms(words):
        form_ids = form_index.find(hashes)
        symbols[word_indices[form_ids >= 0]] = form_ids[form_ids >= 0] + 1
    previous = np.roll(symbols, 1)
    previous[words.bounds[:-1][words.counts > 0]] = _OOV_SYMBOL
    return previous * (len(forms) + 1) + symbols, words.bounds


def _compute_margins(
    log_ratios: np.ndarray, bigrams: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = arrays.group_sums(log_ratios.ravel()[bigrams], offsets, np.float64)
    sums += _PADDING_WORDS * float(log_ratios[_OOV_SYMBOL, _OOV_SYMBOL])
    return np.round(sums / (np.diff(offsets) + _PADDING_WORDS), 9)


def _select_toxic_forms(examples: DataFrame, max_forms: int) -> np.ndarray:
    """Select the words and stems significantly associated with toxic texts, using a G-test.

    The threshold is corrected for the number of forms tested. Each distinct word counts once per
    example.
    """

    def count_batches(batches):
        for batch in split_text_batches(batches):
            words = Texts.of(batch["text"]).lowered().words(is_alphanumeric)
            row_ids = arrays.sizes_to_group_ids(words.counts)
            is_first = np.zeros(len(words.starts), bool)
            is_first[
                np.unique(words.hashes() + row_ids.view(np.uint64), return_index=True)[
                    1
                ]
            ] = True
            labels = batch["toxic"].to_numpy()[row_ids[is_first]]
            for word_indices, hashes in _hash_word_forms(words.keep(is_first)):
                class_counts = {
                    "toxic": labels[word_indices],
                    "ordinary": 1 - labels[word_indices],
                }
                yield {"form": hashes.view(np.int64), **class_counts}

    def log_likelihood(*counts):
        total = sum(counts)
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0) for count in counts
        )

    partial_counts = map_batches(
        examples,
        lambda batches: combine_counts(count_batches(batches), "form"),
        "form long, toxic long, ordinary long",
    )
    toxic = col("toxic")
    non_toxic = col("ordinary")
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "ordinary")]
    form_counts = partial_counts.repartition("form").groupBy("form").agg(*sums)
    form_counts = corpus.materialize_and_free_shuffle(
        form_counts.filter(toxic + non_toxic >= _MIN_USES)
    )
    num_tested, total_toxic, total_non_toxic = map(
        lit, map(float, form_counts.agg(F.count("*"), *sums).first())
    )
    gain = (
        log_likelihood(toxic, non_toxic)
        + log_likelihood(total_toxic - toxic, total_non_toxic - non_toxic)
        - log_likelihood(total_toxic, total_non_toxic)
    )
    meets_min_odds = toxic * total_non_toxic >= _MIN_ODDS * non_toxic * total_toxic
    ranked_forms = form_counts.filter(
        meets_min_odds & (gain > log1p(num_tested))
    ).orderBy(gain.desc(), "form")
    return ranked_forms.limit(max_forms).toArrow()["form"].to_numpy().view(np.uint64)


def _count_bigrams(examples: DataFrame, forms: np.ndarray) -> pa.Table:
    """Return sparse bigram counts keyed by `cell`, a flat (fold, class, previous, symbol) index."""

    def count_batches(batches):
        for batch in split_text_batches(batches):
            bigrams, offsets = _encode_bigrams(Texts.of(batch["text"]), forms)
            matrix_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            cells = (
                np.repeat(matrix_ids * (len(forms) + 1) ** 2, np.diff(offsets))
                + bigrams
            )
            yield dict(zip(("cell", "count"), np.unique(cells, return_counts=True)))

    partial_counts = map_batches(
        examples,
        lambda batches: combine_counts(count_batches(batches), "cell"),
        "cell long, count long",
    )
    return partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()


def _compute_log_ratios(
    counts: pa.Table, num_forms: int, held_out_fold: int | None = None
) -> np.ndarray:
    shape = (2, num_forms + 1, num_forms + 1)
    folds, cells = np.divmod(counts["cell"].to_numpy(), math.prod(shape))
    weights = counts["count"].to_numpy() * (folds != held_out_fold)
    non_toxic_probs, toxic_probs = kneser_ney(
        np.bincount(cells, weights, math.prod(shape)).reshape(shape)
    )
    return np.log(toxic_probs / non_toxic_probs).astype(np.float32)


def _compute_out_of_fold_margins(
    examples: DataFrame, forms: np.ndarray, counts: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return margins and labels, scoring each example with models fitted on the other folds."""
    models = [_compute_log_ratios(counts, len(forms), fold) for fold in range(_FOLDS)]
    broadcast_models = examples.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches):
        for batch in split_text_batches(batches):
            for fold, log_ratios in enumerate(broadcast_models.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                margins = _compute_margins(
                    log_ratios, *_encode_bigrams(Texts.of(held_out["text"]), forms)
                )
                yield {"margin": margins, "toxic": held_out["toxic"]}

    scored = map_batches(examples, score_batches, "margin double, toxic long").toArrow()
    return scored["margin"].to_numpy(), scored["toxic"].to_numpy()


def _calibrate(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic margin-to-probability curve (pool adjacent violators)."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for high, toxic, total in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * total >= toxic * pools[-1][3]:
            low, _, previous_toxic, previous_total = pools.pop()
            toxic = toxic + previous_toxic
            total = total + previous_total
        pools.append((low, high, toxic, total))
    pools = np.array(pools or [(0, 0, 0, 0)], float)
    probabilities = np.minimum.accumulate(
        _smoothed_rate(pools[:, 2], pools[:, 3])[::-1]
    )[::-1]
    return pools[:, :2].ravel(), np.repeat(probabilities, 2)


def _smoothed_rate(toxic, total):
    return (toxic + 0.5) / (total + 1)
