"""Tests for the batch-processing helpers shared by all text operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayledger.llm.arrays import iter_slices, spanning_forest_edges
from stayledger.llm.scratch import Scratch
from stayledger.llm.tasks import map_groups
from stayledger.llm.words import TokenizedTexts, not_punctuation, sliding_window_argmin
from tests.llm.support import reference_connected_components, split_words
from tests.support import collect_sorted_tuples

fast_settings = settings(deadline=None, database=None, derandomize=True)


def decode_words(words: TokenizedTexts) -> list[str]:
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


@fast_settings
@given(
    st.lists(st.none() | st.text("aAb\x00 \n\x0b\x1c\xa0É😀", max_size=40)),
    st.booleans(),
)
def test_tokens_match_reference_and_ngram_hashes_are_consistent(texts, lower):
    words = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:], lower)
    tokens = decode_words(words)
    assert [tokens[span] for span in iter_slices(words.bounds)] == [
        split_words(t, lower) for t in texts
    ]
    for width in (1, 3):
        starts = words.gram_starts(width)
        ngrams = [tuple(tokens[start : start + width]) for start in starts]
        hashes = words.hash_runs(starts, starts + width).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_tokenizer_can_split_on_punctuation():
    words = TokenizedTexts(pa.array(["“Él”—said: v2.0 © ok"]), inside=not_punctuation)
    assert decode_words(words) == ["Él", "said", "v2", "0", "ok"]


@fast_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 12))
def test_sliding_window_argmin_matches_brute_force(values, width):
    starts = range(len(values) - width + 1)
    expected = [start + np.argmin(values[start : start + width]) for start in starts]
    assert sliding_window_argmin(np.array(values), width).tolist() == expected


@pytest.mark.parametrize("density", [0, 0.02, 0.06, 0.9])
def test_spanning_forest_preserves_connected_components(density):
    adjacency = np.random.default_rng(1).random((30, 40)) < density
    rows, columns = np.arange(30), np.arange(20, 60)
    forest_edges = list(zip(*spanning_forest_edges(adjacency, rows, columns)))
    all_edges = [
        (rows[row], columns[column]) for row, column in zip(*np.nonzero(adjacency))
    ]
    assert len(forest_edges) < 70
    assert reference_connected_components(
        range(60), forest_edges
    ) == reference_connected_components(range(60), all_edges)


def test_map_groups_reassembles_groups_spanning_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(300).selectExpr("id % 20 AS key")
    sizes_df = map_groups(
        df, ["key"], lambda group: {"size": [len(group)]}, "size long"
    )
    assert collect_sorted_tuples(sizes_df) == [(15,)] * 20


def test_scratch_drops_tables_on_exit_and_leaves_config_unchanged(spark):
    original_conf = spark.conf.getAll
    with Scratch(spark) as outer:
        stored_df = outer.store(spark.range(3))
        with Scratch(spark) as inner:
            inner.store(stored_df)
        assert not inner.has("") and stored_df.count() == 3
    assert not outer.has("") and spark.conf.getAll == original_conf
