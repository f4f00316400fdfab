"""Heuristic quality filters based on repetition within a text.

Words are split on ASCII whitespace and compared case-sensitively. A null text is treated as empty:
all its metrics are 0 and it is rejected. Each row is evaluated independently on its full text, so
ids, duplicate rows and other columns have no effect. Thresholds are inclusive, and empty input
produces empty output.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stayledger.llm.arrays import factorize, row_sums
from stayledger.llm.tasks import Columns, map_column, with_struct_fields
from stayledger.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"

# Window size, in words, used to compute ``n_repeat_words``.
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a text.

    ``gram_shares`` maps each n-gram size to the maximum fraction of word characters allowed in
    n-grams seen earlier in the text. Short n-grams recur in any long prose, so their thresholds are
    higher. The defaults allow a short page to contain its header or footer twice.
    """

    least_words: int = 50
    repeat_word_percent: int = 50
    gram_shares: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.8, 3: 0.5, 5: 0.35, 7: 0.32, 10: 0.3}
    )
    line_share: float = 0.3
    symbols_per_word: float = 0.3


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags, replacing existing columns with the same names.

    - ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, those in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated three-word windows, including the first occurrence.
    - ``dup_line_share``, ``dup_<n>gram_share``: fraction of word characters in duplicates of
      earlier lines or n-grams.
    - ``base_failed``: too few words or too many repeated words. ``kept``: passes every rule.
    """
    return with_struct_fields(docs, _quality_metrics_column(docs, rules))


def filter_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`measure_quality` flags as ``kept``, with the schema unchanged."""
    return docs.where(_quality_metrics_column(docs, rules)["kept"])


def _quality_metrics_column(docs: DataFrame, rules: QualityRules) -> Column:
    ngram_fields = "".join(
        f"dup_{n}gram_share double, " for n in sorted(rules.gram_shares)
    )
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        f"base_failed boolean, kept boolean, {ngram_fields}dup_line_share double"
    )
    return map_column(
        docs, "text", partial(_compute_quality_metrics, rules=rules), schema
    )


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> Columns:
    words = TokenizedTexts(texts)
    word_lengths = words.characters_before(words.ends) - words.characters_before(
        words.starts
    )
    word_chars = row_sums(word_lengths, words.bounds)

    def char_fraction(mask: np.ndarray) -> np.ndarray:
        return row_sums(word_lengths * mask, words.bounds) / np.maximum(word_chars, 1)

    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    dup_line_starts, dup_line_ends = _find_repeated_lines(words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_starts)),
        "n_dup_lines": np.diff(np.searchsorted(dup_line_starts, words.bounds)),
        "dup_line_share": char_fraction(
            _span_coverage_mask(words, dup_line_starts, dup_line_ends)
        ),
    }
    passed = metrics["dup_line_share"] <= rules.line_share
    passed &= metrics["n_symbols"] <= rules.symbols_per_word * words.counts
    for n, starts, dup_starts in _find_repeated_ngrams(
        words, {REPEAT_WINDOW, *rules.gram_shares}
    ):
        if n == REPEAT_WINDOW:
            repeat_mask = _span_coverage_mask(words, starts, starts + n)
            metrics["n_repeat_words"] = row_sums(repeat_mask, words.bounds)
        if n in rules.gram_shares:
            metrics[f"dup_{n}gram_share"] = fraction = char_fraction(
                _span_coverage_mask(words, dup_starts, dup_starts + n)
            )
            passed &= fraction <= rules.gram_shares[n]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.repeat_word_percent * words.counts
    )
    base_failed = (words.counts < rules.least_words) | is_repetitive
    return {**metrics, "base_failed": base_failed, "kept": passed & ~base_failed}


def _find_repeated_ngrams(
    words: TokenizedTexts, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, dup_starts)`` for the n-grams of each size that repeat within a text.

    ``starts`` includes every occurrence, while ``dup_starts`` excludes the first. An n-gram can
    only repeat if its prefix does, so each size prunes the candidates for the next.
    """
    starts = np.arange(len(words))
    text_ends = np.repeat(words.bounds[1:], words.counts)
    for n in sorted(ngram_sizes):
        starts = starts[starts + n <= text_ends[starts]]
        codes, is_duplicate = _flag_duplicate_hashes(
            words.hash_runs(starts, starts + n), words.rows[starts]
        )
        dup_starts = starts[is_duplicate]
        starts = starts[np.bincount(codes)[codes] > 1]
        yield n, starts, dup_starts


def _find_repeated_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end word offsets of lines that duplicate an earlier line in their text."""
    byte_offsets, word_offsets = words.lines()
    lines = np.flatnonzero(np.diff(word_offsets))
    hashes = words.hash_bytes(byte_offsets[lines], byte_offsets[lines + 1]).view(
        np.int64
    )
    _, is_duplicate = _flag_duplicate_hashes(hashes, words.rows[word_offsets[lines]])
    return word_offsets[lines[is_duplicate]], word_offsets[lines[is_duplicate] + 1]


def _flag_duplicate_hashes(
    hashes: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize (row, hash) pairs, returning their codes and a mask of those already seen."""
    _, codes = factorize(hashes + row_ids)
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _span_coverage_mask(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by any span. Starts must be unique and ends ascending."""
    span_ends = np.zeros(len(words), np.int64)
    span_ends[starts] = ends
    return np.maximum.accumulate(span_ends) > np.arange(len(words))
