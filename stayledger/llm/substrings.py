"""Substring deduplication: remove text that already appears in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, struct

from stayledger.llm.arrays import (
    to_list_array,
    row_indices,
    row_sums,
    run_offsets,
    iter_slices,
)
from stayledger.llm.paragraphs import find_duplicate_paragraphs
from stayledger.llm.passages import find_duplicate_passages
from stayledger.llm.similar_sets import TaskSizes
from stayledger.llm.tasks import Columns, map_column, with_struct_fields
from stayledger.llm.words import TokenizedTexts
from stayledger.plans.merges import union_all

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed_words long, "
    "removed_spans array<struct<start long, end long>>"
)


def remove_duplicate_spans(
    docs: DataFrame,
    least_words: int = 50,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove spans of ``text`` that duplicate documents with smaller ids, keeping every row.

    Matching lowercases A-Z and splits words on any ASCII whitespace. Two kinds of duplicates are
    removed, both at least ``least_words`` words long:

    - paragraphs (lines) that are directly or transitively similar to one in an earlier document,
      using the Jaccard ``threshold`` on shingles of ``width`` words. ``recall`` is the probability
      of detecting a pair right at the threshold;
    - passages that appear verbatim in an earlier document, including within or across paragraphs.

    Adds ``n_words`` (before removal), ``n_removed_words`` and ``removed_spans`` (code point offsets
    into the original text, end exclusive), replacing any existing columns with those names.
    Duplicates within a single document are kept, and duplicate rows get identical results. Null
    texts and rows with a null id are left unchanged. Very long texts are searched in full, and
    empty input produces empty output.
    """
    paragraphs = find_duplicate_paragraphs(
        docs, least_words, width, threshold, recall, sizes
    )
    marked, removal_result, spans = _attach_removal_spans(
        docs, paragraphs, find_duplicate_passages(docs, least_words)
    )
    return with_struct_fields(marked, removal_result).drop(spans)


def deduplicate_substrings(
    docs: DataFrame, least_words: int = 50, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Like :func:`remove_duplicate_spans`, but update only ``text`` and drop rows it empties."""
    paragraphs = find_duplicate_paragraphs(docs, least_words, width, threshold)
    marked, removal_result, spans = _attach_removal_spans(
        docs, paragraphs, find_duplicate_passages(docs, least_words)
    )
    # A row filter on the new text would be pushed below the projection, running the removal twice.
    retained_text = F.filter(
        array(removal_result["text"]), lambda text: spans.isNull() | (text != "")
    )
    return marked.withColumn("text", explode(retained_text)).drop(spans)


def _attach_removal_spans(
    docs: DataFrame, *span_dfs: DataFrame
) -> tuple[DataFrame, Column, Column]:
    """Return ``docs`` joined to its removal spans, the removal result column and the spans column."""
    span = struct("first_word", "end_word")
    spans_by_text = (
        union_all(*span_dfs)
        .groupBy("doc_id", "version")
        .agg(collect_set(span).alias("spans"))
    )
    join_condition = (docs["doc_id"] == spans_by_text["doc_id"]) & (
        F.hash("text") == spans_by_text["version"]
    )
    marked = docs.join(spans_by_text, join_condition, "left").drop(
        spans_by_text["doc_id"], spans_by_text["version"]
    )
    return (
        marked,
        map_column(
            marked,
            struct("text", spans_by_text["spans"]),
            _apply_span_removal,
            _RESULT_SCHEMA,
        ),
        spans_by_text["spans"],
    )


def _apply_span_removal(marked: pa.StructArray) -> Columns:
    texts, spans = marked.flatten()
    words = TokenizedTexts(texts)
    starts, ends = _merge_spans(words, spans)
    rows = words.rows[starts]
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    cleaned = texts.cast(pa.binary()).to_pylist()
    for row, row_slice in enumerate(iter_slices(bounds)):
        if row_slice.start < row_slice.stop:
            cleaned[row] = _remove_word_ranges(
                words, row, starts[row_slice], ends[row_slice]
            )
    char_offsets = [
        words.offsets(rows, words.starts[starts]),
        words.offsets(rows, words.ends[ends - 1]),
    ]
    return {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed_words": row_sums(ends - starts, bounds),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays(char_offsets, ["start", "end"]), bounds
        ),
    }


def _merge_spans(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's overlapping or adjacent spans and return their start and end word indices."""
    offsets = words.bounds[row_indices(spans.value_lengths().fill_null(0).to_numpy())]
    start_counts, end_counts = (
        np.bincount(offsets + field.to_numpy(), minlength=len(words) + 1)
        for field in spans.flatten().flatten()
    )
    is_covered = np.cumsum(start_counts - end_counts)[: len(words)] > 0
    run_bounds = run_offsets(is_covered, words.rows)
    is_removed = is_covered[run_bounds[:-1]]
    return run_bounds[:-1][is_removed], run_bounds[1:][is_removed]


def _remove_word_ranges(
    words: TokenizedTexts, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Return one text with the given word ranges removed.

    Of the two whitespace gaps around an interior range, the one with more newlines is kept.
    """
    data = memoryview(words.data)
    cursor = words.text_starts[row]
    text_end = words.text_starts[row + 1] - 1
    parts = []
    for start, end in zip(starts, ends):
        is_leading = start == words.bounds[row]
        is_trailing = end == words.bounds[row + 1]
        cut_start = cursor if is_leading else words.ends[start - 1]
        cut_end = text_end if is_trailing else words.starts[end]
        parts.append(data[cursor:cut_start])
        if not (is_leading or is_trailing):
            gaps = (
                data[cut_start : words.starts[start]],
                data[words.ends[end - 1] : cut_end],
            )
            parts.append(max(gaps, key=lambda gap: bytes(gap).count(b"\n")))
        cursor = cut_end
    return b"".join([*parts, data[cursor:text_end]])
