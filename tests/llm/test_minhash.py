"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from stayledger.llm.minhash import drop_near_duplicates, find_near_duplicates
from stayledger.llm.queries import minhash_dedup
from stayledger.llm.similar_sets import TaskSizes
from stayledger.registry import load_reference_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_connected_components,
    random_words,
    word_shingles,
    split_words,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted_tuples


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of duplicates, near-threshold variants, chained edits and shared passages."""
    rng = random.Random(1)
    original, borderline, passage, chain = (
        random_words(rng, count) for count in (300, 70, 90, 120)
    )
    texts = [original] * 25 + [
        apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(40)
    ]
    texts += [apply_random_edits(rng, borderline, rng.randint(1, 3)) for _ in range(60)]
    texts += [random_words(rng, rng.randint(4, 40)) + passage for _ in range(40)]
    texts += [chain := apply_random_edits(rng, chain, 3) for _ in range(25)]
    # Sharing 17 of 20 shingles is exactly at the Jaccard threshold; 16 is below it.
    texts += [
        at_threshold := random_words(rng, 22),
        at_threshold[:19],
        below_threshold := random_words(rng, 22),
        below_threshold[:18],
    ]
    long_doc = random_words(rng, 60_000)
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        long_doc[:30_000] + random_words(rng, 30_000),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("sizes", [TaskSizes(), TaskSizes(sets=7, shingles=900)])
def test_connected_components_match_brute_force(spark, like_a_cluster, sizes):
    rows = make_near_duplicate_corpus()
    shingles = {
        doc_id: word_shingles(split_words(text, lower=True), 3) for doc_id, text in rows
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap and 100 * overlap >= 85 * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    rows += rows[:3]
    expected = [
        (key, len(shingles[key]), component_ids[key], key == component_ids[key])
        for key, _ in rows
    ]
    docs_df = documents(
        spark, [*rows, (None, "one")], node=1, digest="mine", component_id="mine"
    )
    result_df = find_near_duplicates(docs_df, width=3, threshold=0.85, sizes=sizes)
    assert collect_sorted_tuples(result_df) == sort_rows(
        [*expected, (None, 1, None, True)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    words = random_words(rng, 200)
    unrelated = " ".join(random_words(rng, 200))
    original = " ".join(words)
    near_duplicate = " ".join(apply_random_edits(rng, words, 2))
    rows = [
        (5, near_duplicate),
        (2, original),
        (2, original),
        (5, unrelated),
        (7, None),
        (8, None),
        (None, original),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, version="mine", extra="mine")
    )
    expected = [(None, original), (2, original), (5, unrelated), (7, None), (8, None)]
    assert collect_sorted_tuples(deduplicated_df) == [
        (*row, "mine", "mine") for row in expected
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_sample_data_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    assert_matches_sql(
        minhash_dedup(spark, dataset_dir),
        dataset_dir,
        load_reference_sql(minhash_dedup),
    )
