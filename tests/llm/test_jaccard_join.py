"""Test the metric-space similarity join against an all-pairs comparison and the reference SQL."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from haulhouse.llm import jaccard_join
from haulhouse.llm.support.shingles import Similarity, neighbourhoods
from tests.comparing import assert_matches_sql_definition, collect_sorted_rows
from tests.llm import corpora


def shingles(text, size):
    words = corpora.split_words(corpora.lowered(text))
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def all_links(rows, similarity):
    shingle_sets = [
        (doc_id, shingles(text, similarity.words))
        for doc_id, text in rows
        if doc_id is not None
    ]
    threshold = Fraction(str(similarity.threshold))
    return {
        (max(left_id, right_id), min(left_id, right_id))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left_id != right_id
        and left
        and len(left & right) >= threshold * len(left | right)
    }


def brute_force(rows, similarity):
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id in all_links(rows, similarity):
        merged_roots = {roots[left_id], roots[right_id]}
        roots = {
            doc_id: min(merged_roots) if root in merged_roots else root
            for doc_id, root in roots.items()
        }
    results = (
        (doc_id, len(shingles(text, similarity.words)), roots[doc_id])
        for doc_id, text in rows
    )
    return corpora.in_order(results)


def generate_similarity_clusters(seed):
    """Generate a dense cluster, a sparsely connected cluster and a long chain of cumulative edits."""
    rng = random.Random(seed)
    dense_base = corpora.generate_words(rng, 100)
    sparse_base = corpora.generate_words(rng, 60)
    chain = [corpora.generate_words(rng, 70)]
    while len(chain) < 60:
        chain.append(corpora.apply_random_edits(rng, chain[-1], 1))
    texts = chain + [
        corpora.apply_random_edits(rng, dense_base, rng.randint(0, 2))
        for _ in range(40)
    ]
    texts += [
        corpora.apply_random_edits(rng, sparse_base, rng.randint(1, 4))
        for _ in range(40)
    ]
    return list(zip(rng.sample(range(3_000, 4_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity, region_bytes",
    [
        (Similarity(4, 0.85), jaccard_join.PARTITION_BYTES),
        (Similarity(5, 0.8), 12_000),
        (Similarity(2, 0.4), jaccard_join.PARTITION_BYTES),
    ],
    ids=["regions fit tasks", "regions are split", "low threshold"],
)
def test_components_match_brute_force(spark, similarity, region_bytes):
    rows = (
        corpora.generate_duplicate_corpus(seed=5)
        + generate_similarity_clusters(seed=6)
        + corpora.generate_edge_case_rows()
    )
    documents_df = corpora.create_documents_df(spark, rows)
    result = jaccard_join.with_similarity_components(
        documents_df, similarity, region_bytes
    ).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force(rows, similarity)
    corpora.assert_keeps_extra_columns(result)


def test_pivot_partitioning_alone_finds_all_pairs(spark, monkeypatch):
    def assign_single_region(documents_df, _):
        return documents_df.selectExpr("0L AS region", "doc_id", "0L AS centrality")

    monkeypatch.setattr(jaccard_join, "neighbourhoods", assign_single_region)
    rows = generate_similarity_clusters(seed=7)
    similarity = Similarity(4, 0.85)
    pairs_df, membership_df = jaccard_join.find_similar_pairs(
        corpora.create_documents_df(spark, rows), similarity, 25_000
    )
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    assert collect_sorted_rows(membership_df) == sorted(
        (doc_id, min_id_by_text[text]) for doc_id, text in rows
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        all_links(zip(min_id_by_text.values(), min_id_by_text), similarity)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, size):
        return " ".join(f"{prefix}{i}" for i in range(size))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("A", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    roots_df = jaccard_join.find_duplicate_roots(
        corpora.create_documents_df(spark, rows), Similarity(1, 0.85)
    )
    assert collect_sorted_rows(roots_df) == [(2, 1)]


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = random.Random(8)
    boilerplate = corpora.generate_words(rng, 80)
    rows = [
        (doc_id, " ".join(corpora.generate_words(rng, 120) + boilerplate))
        for doc_id in range(200)
    ]
    assert (
        neighbourhoods(corpora.create_documents_df(spark, rows), Similarity()).count()
        == 0
    )


def test_near_duplicate_cluster_limits_replication_and_skips_pairwise_join(
    spark, monkeypatch
):
    def assert_no_tiles(join, members_df):
        tiles_df = make_tiles(join, members_df)
        assert tiles_df.isEmpty()
        return tiles_df

    rng = random.Random(9)
    make_tiles = jaccard_join._MetricJoin._tiles
    original = corpora.generate_words(rng, 200)
    rows = [
        (
            doc_id,
            " ".join(corpora.apply_random_edits(rng, original, 3 * (doc_id != 150))),
        )
        for doc_id in range(300)
    ]
    documents_df = corpora.create_documents_df(spark, rows)
    assert neighbourhoods(documents_df, Similarity()).count() < 3 * len(rows)
    monkeypatch.setattr(jaccard_join._MetricJoin, "_tiles", assert_no_tiles)
    roots_df = jaccard_join.find_duplicate_roots(documents_df, region_bytes=400_000)
    assert collect_sorted_rows(roots_df) == [(doc_id, 0) for doc_id in range(1, 300)]


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join.with_similarity_components(
            corpora.create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    result = jaccard_join.jaccard_components(spark, medium_dir)
    assert_matches_sql_definition(result, "jaccard_components", medium_dir)
