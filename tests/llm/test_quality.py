"""Test repetition metrics against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from stayledger.llm.quality import QualityRules, filter_low_quality, measure_quality
from stayledger.llm.queries import quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    random_words,
    split_words,
)
from tests.support import index_by_id, collect_dicts, stored, collect_sorted_tuples

DEFAULT_RULES = QualityRules()


def expected_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    total_chars = sum(map(len, words))

    def find_repeated_positions(width: int, include_first: bool) -> set[int]:
        ngrams = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        counts = Counter(ngrams)
        first_pos = {ngram: pos for pos, ngram in reversed(list(enumerate(ngrams)))}
        repeat_starts = [
            pos
            for pos, g in enumerate(ngrams)
            if first_pos[g] < pos or include_first and counts[g] > 1
        ]
        return {pos + offset for pos in repeat_starts for offset in range(width)}

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_line_chars = sum(
        (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
    )
    shares = {
        width: sum(len(words[pos]) for pos in find_repeated_positions(width, False))
        / max(total_chars, 1)
        for width in DEFAULT_RULES.gram_shares
    }
    n_symbols, n_repeat_words = sum(map((text or "").count, "#*$%&|<>")), len(
        find_repeated_positions(3, True)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    within_limits = [
        shares[width] <= limit for width, limit in DEFAULT_RULES.gram_shares.items()
    ]
    within_limits += [
        dup_line_chars <= 0.3 * total_chars,
        n_symbols <= 0.3 * len(words),
    ]
    return {
        "n_words": len(words),
        "word_chars": total_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": sum(line_counts.values()) - len(line_counts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed and all(within_limits),
        **{f"dup_{width}gram_share": share for width, share in shares.items()},
        "dup_line_share": dup_line_chars / max(total_chars, 1),
    }


def test_metrics_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "A", "bé", "#*", "<c>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=4 * n)) for n in range(150)),
    ]
    texts.append(" ".join(random_words(rng, 200_000)) + "\nthe very end" * 2)
    for row, text in zip(
        collect_sorted_by_doc_id(measure_quality(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert row == {
            "doc_id": row["doc_id"],
            "text": text,
            **expected_quality_metrics(text),
        }


def test_rejects_rule_violations_but_allows_repeated_footer(spark):
    rng = random.Random(2)
    body, footer, block = (" ".join(random_words(rng, count)) for count in (100, 12, 8))
    cases = {
        f"{footer}\n{body}\n{footer}": True,
        " ".join(random_words(rng, 50)): True,
        " ".join(random_words(rng, 49)): False,
        f"{body} {body}": False,
        f"{body} {' '.join([block] * 11)}": False,
        body.replace(" ", " | "): False,
        "\nadvertisement\n".join(random_words(rng, 60)): False,
    }
    actual = collect_sorted_tuples(filter_low_quality(documents(spark, cases)), "text")
    assert {text for (text,) in actual} == {
        text for text, should_keep in cases.items() if should_keep
    }


def test_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    text = " ".join(random_words(random.Random(3), 60))
    docs_df = documents(
        spark, [(1, text), (1, text), (None, text)], kept="mine", n_words="mine"
    )
    assert (
        collect_sorted_tuples(measure_quality(docs_df), "kept", "n_words")
        == [(True, 60)] * 3
    )
    assert collect_sorted_tuples(filter_low_quality(docs_df)) == collect_sorted_tuples(
        docs_df
    )
    assert measure_quality(documents(spark, [])).count() == 0


def test_sample_data_matches_reference_metrics_and_quality_labels(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    metrics_by_id = index_by_id(collect_dicts(quality_rules(spark, dataset_dir)))
    for doc in stored(dataset_dir, "documents"):
        assert metrics_by_id[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            **expected_quality_metrics(doc["text"]),
        }
    eligible_labels = [
        row
        for row in stored(dataset_dir, "labels")
        if metrics_by_id[row["doc_id"]]["n_words"] >= 50
    ]
    n_correct = sum(
        metrics_by_id[row["doc_id"]]["kept"] == row["quality"]
        for row in eligible_labels
    )
    assert n_correct == pytest.approx(len(eligible_labels), rel=0.01)
