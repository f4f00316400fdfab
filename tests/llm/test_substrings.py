"""Test paragraph and substring deduplication against a brute-force reference."""

import random
from itertools import combinations

import pytest

from stayledger.llm.paragraphs import tune_lsh_bands
from stayledger.llm.similar_sets import TaskSizes
from stayledger.llm.substrings import deduplicate_substrings, remove_duplicate_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_doc_id,
    reference_connected_components,
    random_words,
    word_shingles,
    split_words,
)
from tests.support import collect_sorted_tuples


def words_to_remove(texts: list[str | None]) -> list[set[int]]:
    removed = [set() for _ in texts]
    seen = set()
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        words = split_words(text, lower=True)
        window_hashes = [
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        ]
        for pos, window_hash in enumerate(window_hashes):
            if window_hash in seen:
                removed[doc_id].update(range(pos, pos + 50))
        seen.update(window_hashes)
        start = 0
        for line in (text or "").split("\n"):
            end = start + len(split_words(line))
            if end - start >= 50:
                paragraphs[doc_id, start, end] = word_shingles(words[start:end], 5)
            start = end
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(paragraphs.items(), 2)
        if 9 * len(shingles_a & shingles_b) >= 4 * (len(shingles_a) + len(shingles_b))
    ]
    for (doc_id, start, end), (first_doc_id, *_) in reference_connected_components(
        paragraphs, edges
    ).items():
        if doc_id > first_doc_id:
            removed[doc_id].update(range(start, end))
    return removed


def test_removes_only_spans_duplicated_from_earlier_documents(spark, like_a_cluster):
    rng = random.Random(1)
    source_words = random_words(rng, 400)
    paragraph = random_words(rng, 98)

    def sample_excerpt() -> list[str]:
        start = rng.randrange(300)
        return source_words[start : start + rng.choice([30, 49, 50, 51, 100])]

    def join_with_random_whitespace(words: list[str]) -> str:
        return "".join(
            word + rng.choices([" ", "\n", " \t"], [60, 1, 1])[0] for word in words
        )

    texts = [
        join_with_random_whitespace(
            random_words(rng, n) + sample_excerpt() + random_words(rng, n % 7)
        )
        for n in range(50)
    ]
    # Editing the middle word breaks every exact 50-word match, but the paragraphs stay similar.
    for n in range(30):
        variant = apply_random_edits(rng, paragraph, n % 2)
        texts.append(
            "\n".join(
                map(
                    " ".join,
                    [random_words(rng, n), [*variant[:48], f"n{n}", *variant[49:]]],
                )
            )
        )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 50_000) + source_words[:60]).title(),
    ]
    rng.shuffle(texts)

    result_df = remove_duplicate_spans(
        documents(spark, texts), sizes=TaskSizes(sets=8, shingles=900)
    )
    for row, text, removed_positions in zip(
        collect_sorted_by_doc_id(result_df), texts, words_to_remove(texts), strict=True
    ):
        words = split_words(text)
        removed_text = " ".join(
            text[span["start"] : span["end"]] for span in row["removed_spans"]
        )
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert split_words(removed_text) == [
            words[pos] for pos in sorted(removed_positions)
        ]
        assert (row["n_words"], row["n_removed_words"]) == (
            len(words),
            len(removed_positions),
        )
        assert removed_positions or row["text"] == text


def test_preserves_whitespace_extra_columns_and_edge_case_rows(spark):
    passage = " ".join(random_words(random.Random(2), 60))
    non_ascii_prefix = "Añadió, después de pensarlo un buen rato y de mirar a todos los que estaban allí:"
    unchanged_rows = [(None, passage), (1, f"{passage}\n{passage}"), (5, ""), (6, None)]
    before = [
        (2, f"{non_ascii_prefix} {passage} and left."),
        (2, f"{non_ascii_prefix} {passage} and left."),
        (2, "Another text under the same id."),
        (3, f"Title\n\n{passage}\nEnd\n"),
        (4, f" {passage}\n"),
    ]
    after = [(2, f"{non_ascii_prefix} and left.")] * 2 + [
        before[2],
        (3, "Title\n\nEnd\n"),
    ]
    extra_columns = {"spans": 1, "version": 2, "n_words": 3}
    deduplicated_df = deduplicate_substrings(
        documents(spark, unchanged_rows + before, **extra_columns)
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        documents(spark, unchanged_rows + after, **extra_columns)
    )


def test_empty_input_with_column_collisions(spark):
    result_df = remove_duplicate_spans(
        documents(spark, [], removed_spans="mine", spans="mine")
    )
    assert (
        result_df.count() == 0
        and len(set(result_df.columns)) == len(result_df.columns) == 6
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_lsh_bands_meet_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = tune_lsh_bands(threshold, 0.999, most_hashes=96)
    assert (
        bands * rows_per_band <= 96
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.999
    )
