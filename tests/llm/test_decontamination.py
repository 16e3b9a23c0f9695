"""Test spaced-seed overlap detection against a brute-force comparison of all window pairs."""

import random
import re
from itertools import combinations

import pytest

from haulhouse.llm import decontamination
from haulhouse.llm.decontamination import SeedFamily
from haulhouse.llm.support.corpus import BENCHMARK, DOCUMENTS
from tests.comparing import collect_sorted_rows
from tests.llm import corpora


def tokenize(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", corpora.lowered(text))


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def find_overlaps(doc_tokens, item_tokens):
    for shift in range(13 - len(item_tokens), len(doc_tokens) - 12):
        positions = range(max(shift, 0), min(len(doc_tokens), shift + len(item_tokens)))
        matches = [doc_tokens[pos] == item_tokens[pos - shift] for pos in positions]
        starts = [
            pos
            for i, pos in enumerate(positions[:-12])
            if sum(matches[i : i + 13]) >= 11
        ]
        if starts:
            yield starts[0], starts[-1] + 13, starts[0] - shift


def test_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    benchmark_words = [corpora.generate_words(rng, length) for length in (13, 20, 45)]
    rows = []
    for doc_id in range(150):
        passage = corpora.apply_random_edits(
            rng, rng.choice(benchmark_words), rng.randint(0, 8)
        )
        padding = [corpora.generate_words(rng, rng.randint(0, 5)) for _ in range(2)]
        rows.append(
            (
                doc_id,
                rng.choice([" ", ", ", "\n"]).join(padding[0] + passage + padding[1]),
            )
        )
    benchmark_rows = list(enumerate(map(" ".join, benchmark_words)))
    overlaps_df = decontamination.find_overlaps(
        corpora.create_documents_df(spark, rows), items(spark, benchmark_rows)
    )
    assert collect_sorted_rows(
        overlaps_df, "doc_id", "item_id", "start", "end", "item_start"
    ) == sorted(
        (doc_id, item_id, *overlap)
        for doc_id, text in rows
        for item_id, item_text in benchmark_rows
        for overlap in find_overlaps(tokenize(text), tokenize(item_text))
    )


def test_flags_overlaps_with_two_substitutions_but_not_three(spark):
    item_words = [f"w{pos}" for pos in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            doc_id,
            " ".join(
                "other" if pos in positions else word
                for pos, word in enumerate(item_words)
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    benchmark_df = items(spark, [(1, " ".join(item_words))])
    flagged_df = decontamination.flag_contaminated(
        corpora.create_documents_df(spark, rows), benchmark_df
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == expected


def test_short_items_require_full_match_and_minimum_length(spark):
    benchmark_df = items(spark, [(1, "a b c d e f g h i j"), (2, "yes or no")])
    rows = [(1, "x A b c d e f g h i j."), (2, "a b c d e f g h i x"), (3, "yes or no")]
    overlaps_df = decontamination.find_overlaps(
        corpora.create_documents_df(spark, rows), benchmark_df
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "start", "end") == [(1, 1, 11)]


def test_edge_case_rows_are_flagged_independently(spark):
    rows = corpora.generate_edge_case_rows()
    shared_text = dict(rows)[2_004]
    benchmark_df = items(
        spark,
        [(1, shared_text), (1, shared_text), (None, shared_text), (2, None), (3, "")],
    )
    result = decontamination.flag_contaminated(
        corpora.create_documents_df(spark, rows), benchmark_df
    ).toArrow()
    expected = [
        (doc_id, *((2, 45) if text == shared_text else (0, 0))) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_items", "longest_overlap"
    ) == corpora.in_order(expected)
    corpora.assert_keeps_extra_columns(result)


def test_empty_inputs_flag_nothing(spark):
    rows = [(1, "a b c d e f g h i j k l m")]
    flag = decontamination.flag_contaminated
    assert (
        flag(corpora.create_documents_df(spark, []), items(spark, rows)).collect() == []
    )
    assert collect_sorted_rows(
        flag(corpora.create_documents_df(spark, rows), items(spark, [])), "contaminated"
    ) == [(False,)]


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="No mask finds"):
        SeedFamily(window=13, substitutions=2, masks=("1111111",))


def test_job_flags_exact_overlaps_with_few_false_positives(spark, medium_dir):
    def extract_ngrams(text, size):
        tokens = tokenize(text)
        return {
            tuple(tokens[pos : pos + size]) for pos in range(len(tokens) - size + 1)
        }

    def find_overlapping_ids(size):
        benchmark_ngrams = set().union(
            *(extract_ngrams(text, size) for (text,) in benchmark_rows)
        )
        return {
            doc_id
            for doc_id, text in document_rows
            if not benchmark_ngrams.isdisjoint(extract_ngrams(text, size))
        }

    document_rows = collect_sorted_rows(
        DOCUMENTS.read(spark, medium_dir), "doc_id", "text"
    )
    benchmark_rows = collect_sorted_rows(BENCHMARK.read(spark, medium_dir), "text")
    result = decontamination.benchmark_contamination(spark, medium_dir).filter(
        "contaminated"
    )
    assert (
        set()
        < find_overlapping_ids(13)
        <= {doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")}
        <= find_overlapping_ids(6)
    )
