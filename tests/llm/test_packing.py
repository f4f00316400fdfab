"""Test packing plans against their lower bound and packed token IDs against the tokenizer."""

import random
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayledger.llm.complements import SumIndex, best_fit_decreasing, plan_sequences
from stayledger.llm.packing import build_sequences, split_into_pieces, pack
from stayledger.llm.queries import WORD_TOKENIZER, sequence_packing
from stayledger.llm.segments import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words
from tests.support import collect_dicts, sort_rows, stored, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(WORD_TOKENIZER)


def sequences(plan) -> int:
    return sum(pattern.sequences for pattern in plan)


def expected_pieces(tokenizer, rows, capacity) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return sort_rows(pieces)


def validate_sequence_lengths(packed_df, capacity) -> Counter:
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    lengths = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id] <= capacity - length
        lengths[sequence_id] += length
    return lengths


@pytest.mark.parametrize("seed", range(30))
def test_plan_uses_every_piece_once_within_capacity(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 17, 100])
    counts = {
        rng.randint(1, capacity): rng.choice([1, 2, 7, 10**12]) for _ in range(seed)
    }
    used_counts = Counter()
    for runs, num_sequences in plan_sequences(counts, capacity):
        assert num_sequences > 0 and sum(length * n for length, n in runs) <= capacity
        for length, n in runs:
            used_counts[length] += n * num_sequences
    assert used_counts == counts


def test_complement_uses_only_available_pieces():
    rng = random.Random(1)
    pieces = rng.choices(range(1, 30), k=14)
    index = SumIndex(Counter(pieces), 60)
    while pieces:
        index.change(pieces.pop(), -1)
        for gap in range(61):
            solutions = [
                c
                for n in range(4)
                for c in combinations(sorted(pieces), n)
                if sum(c) == gap
            ]
            actual = index.complement(gap)
            assert (actual is None) == (not solutions)
            assert (
                not solutions
                or tuple(sorted(actual)) in solutions
                and len(actual) == len(solutions[0])
            )


def test_exact_fill_uses_fewer_sequences_than_best_fit_decreasing():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        sequences(plan_sequences(counts, 100)),
        sequences(best_fit_decreasing(counts, 100)),
    ) == (900, 1100)


@pytest.mark.parametrize("splits_words", [True, False])
def test_packs_edge_case_rows_without_losing_tokens(
    spark, like_a_cluster, tokenizer, splits_words
):
    rng = random.Random(2)
    fragments = [
        *"aAΣİé\u0301漢1.,!' \n\x1c\xa0\u3000",
        "'s",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(80)),
    ]
    texts += [" ".join(random_words(rng, 100_000)), *["the same length"] * 100]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    pieces_df = split_into_pieces(
        documents(spark, rows, length="mine"), tokenizer, 32, 0, splits_words
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "'mine' AS offset", "7 AS rank", "8 AS row"), 32
    )
    expected = expected_pieces(tokenizer, rows, 32)
    assert collect_sorted_tuples(packed_df, *pieces_df.columns, "rank", "row") == [
        (*piece, 7, 8) for piece in expected
    ]
    assert (
        len(validate_sequence_lengths(packed_df, 32))
        <= 1.01 * sum(piece[3] for piece in expected) / 32
    )

    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(build_sequences(packed_df))
    }
    for sequence_id, offset, ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert ids_by_sequence[sequence_id][4 * offset :].startswith(ids)


def test_empty_input(spark, tokenizer):
    assert (
        pack(split_into_pieces(documents(spark, []), tokenizer, 32, 0), 32).count() == 0
    )


def test_sample_data_packs_into_minimum_number_of_sequences(spark, data_dir, tokenizer):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in stored(data_dir / "sf0.01", "documents")
    ]
    packed_df = sequence_packing(spark, data_dir / "sf0.01")
    expected = [
        (*piece[:4], crc32(piece[4]))
        for piece in expected_pieces(tokenizer, rows, 2048)
    ]
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    lengths = validate_sequence_lengths(packed_df, 2048)
    assert len(lengths) == -(-lengths.total() // 2048)
