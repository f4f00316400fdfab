"""Detect licenses in texts, even when they are re-wrapped, commented out or edited.

The templates are winnowed (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for
Document Fingerprinting") into a broadcast inverted index. Index hits identify candidate templates
and positions, and a banded local alignment around the hits measures each candidate's coverage.
Band width is bounded, so texts with many hits need no extra memory for alignment.
"""

from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from stayledger.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    find,
    row_indices,
    ranges,
    run_offsets,
    iter_slices,
)
from stayledger.llm.license_templates import LicenseTemplate, standard_templates
from stayledger.llm.tasks import Columns, map_column
from stayledger.llm.words import TokenizedTexts, not_punctuation, sliding_window_argmin

# Words per fingerprint, and template size limits. The total character limit bounds the broadcast.
NGRAM_SIZE = 3
MAX_TEMPLATE_CHARACTERS = 32 << 20
MAX_TEMPLATE_WORDS = 20_000

# Insertions and deletions may shift a match by half the template's word count, up to this limit.
# Bands extend slightly beyond their outermost hits to allow for edits before or after them.
MAX_DIAGONAL_DRIFT = 512
_MAX_BAND_MARGIN = 64

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_FILTER_MASK = (1 << 20) - 1
_MATCHES_SCHEMA = "matches array<struct<license string, form string, coverage double, start long, end long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    coverage: float = 0.7,
) -> DataFrame:
    """Add or replace columns with each text's license ``matches`` and distinct ``licenses``.

    Each match has the template's ``license`` and ``form``, its ``coverage`` (the fraction of
    template words found in order, at least the ``coverage`` argument), and its ``start`` and
    ``end`` offsets in code points. ASCII case and punctuation are ignored. Overlapping matches are
    resolved by alignment score, then coverage, then template order, so a full license text
    suppresses other licenses that it mentions. ``templates`` defaults to the standard templates.

    A null or empty text has no matches, and empty input produces an empty result. Each row is
    scanned independently and in full, regardless of its length or other columns.
    """
    templates = standard_templates() if templates is None else templates
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates, coverage))
    matches = map_column(
        docs, "text", lambda texts: index.value.scan(texts), _MATCHES_SCHEMA
    )["matches"]
    licenses = sort_array(array_distinct(matches["license"]))
    return docs.withColumns({"licenses": licenses, "matches": matches})


class _Match(NamedTuple):
    coverage: float
    template: int
    first_word: int
    last_word: int


class _AlignmentBand(NamedTuple):
    """A range of diagonals around a cluster of ``hits``.

    ``stretch`` is the text span, and ``in_common`` counts the words it shares with the template.
    """

    hits: np.ndarray
    low: int
    high: int
    stretch: slice
    in_common: int


class _CompiledTemplate:
    """A template's ``words``, distinct ``fingerprints`` and their first positions (``places``)."""

    def __init__(self, template: LicenseTemplate, coverage: float):
        words = _tokenize_words(pa.array([template.text, template.required]))
        self.words, required = np.split(words.hashes, words.bounds[1:2])
        if not NGRAM_SIZE <= len(self.words) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"need {NGRAM_SIZE} words or more, up to {MAX_TEMPLATE_WORDS}"
            )
        # Winnowing keeps the minimum n-gram hash in each window. Short templates keep all n-grams.
        starts = np.arange(len(self.words) - NGRAM_SIZE + 1)
        ngram_hashes = words.hash_runs(starts, starts + NGRAM_SIZE)
        selected = np.unique(
            sliding_window_argmin(ngram_hashes, min(max(len(ngram_hashes) // 32, 1), 4))
        )
        self.fingerprints, first_indices = np.unique(
            ngram_hashes[selected], return_index=True
        )
        self.places = selected[first_indices]
        # One edit changes several fingerprints, so their match rate is far below the word coverage.
        self.least_hits = max(len(self.places) * coverage**NGRAM_SIZE / 3, 1)
        self._coverage = coverage
        self._required = set(required.tolist())
        self._vocabulary, self._counts = np.unique(self.words, return_counts=True)
        self._drift = min(max(len(self.words) // 2, 2), MAX_DIAGONAL_DRIFT)

    def clusters(
        self, starts: np.ndarray, ngram_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield clusters of hits, as text and template positions, for the n-grams at ``starts``.

        Hits are bucketed into diagonal bands that are twice the drift wide and overlap by half, so
        all hits of one match share a cluster.
        """
        indices = find(self.fingerprints, ngram_hashes)
        hits = np.array([starts, self.places[indices]])[:, indices >= 0]
        buckets = (hits[0] - hits[1]) // self._drift
        order = np.argsort(buckets, kind="stable")
        hits, buckets = hits[:, order], buckets[order]
        bands = np.union1d(buckets, buckets - 1)
        spans = np.unique(buckets.searchsorted([bands, bands + 2]), axis=1)
        for start, end in spans.T[spans[1] - spans[0] >= self.least_hits]:
            yield hits[:, start:end]

    def band(
        self, text: np.ndarray, hits: np.ndarray, start: int, end: int
    ) -> _AlignmentBand | None:
        """Return the band around the hits in ``text[start:end]``, or None if it cannot match."""
        text_positions, template_positions = hits = hits[
            :, (hits[0] >= start) & (hits[0] + NGRAM_SIZE <= end)
        ]
        if len(np.unique(template_positions)) < self.least_hits:
            return None
        margin = min(self._drift, _MAX_BAND_MARGIN)
        low = (text_positions - template_positions).min() - margin
        high = (text_positions - template_positions).max() + margin
        span = slice(max(start, low), min(end, high + len(self.words)))
        word_counts = np.bincount(
            find(self._vocabulary, text[span]) + 1, None, len(self._counts) + 1
        )
        shared_words = self._vocabulary.repeat(
            np.minimum(word_counts[1:], self._counts)
        )
        return (
            _AlignmentBand(hits, low, high, span, len(shared_words))
            if self.met_by(shared_words)
            else None
        )

    def align(self, text: np.ndarray, band: _AlignmentBand) -> tuple[int, np.ndarray]:
        segment = text[band.stretch]
        offset = band.stretch.start
        score, matched_positions = banded_alignment(
            self.words, segment, band.low - offset, band.high - offset
        )
        return score, offset + np.array(matched_positions)

    def met_by(self, matched_words: np.ndarray) -> bool:
        meets_coverage = len(matched_words) / len(self.words) >= self._coverage
        return meets_coverage and self._required <= set(matched_words.tolist())


class TemplateIndex:
    """An inverted index from each fingerprint to the templates that contain it."""

    def __init__(self, templates: Sequence[LicenseTemplate], coverage: float):
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                "need templates; if there are very many, scan for them in parts"
            )
        self._templates = [template._replace(text="") for template in templates]
        self._patterns = [
            _CompiledTemplate(template, coverage) for template in templates
        ]
        self._least_hits = np.array([pattern.least_hits for pattern in self._patterns])
        fingerprints = np.concatenate(
            [pattern.fingerprints for pattern in self._patterns]
        )
        order = np.argsort(fingerprints)
        self._postings = row_indices(
            [len(pattern.places) for pattern in self._patterns]
        )[order]
        self._bounds = run_offsets(fingerprints[order])
        self._fingerprints = fingerprints[order[self._bounds[:-1]]]
        self._filter = np.zeros(_FILTER_MASK + 1, bool)
        self._filter[fingerprints & _FILTER_MASK] = True

    def scan(self, texts: pa.Array) -> Columns:
        words = _tokenize_words(texts)
        matches = sorted(self._matches(words), key=lambda match: match.first_word)
        first_words, last_words = (
            np.array([match[-2:] for match in matches], np.int64).reshape(-1, 2).T
        )
        rows = words.rows[first_words]
        fields = {
            "license": pa.array(
                [self._templates[match.template].license for match in matches],
                pa.string(),
            ),
            "form": pa.array(
                [self._templates[match.template].form for match in matches], pa.string()
            ),
            "coverage": pa.array([match.coverage for match in matches], pa.float64()),
            "start": words.offsets(rows, words.starts[first_words]),
            "end": words.offsets(rows, words.ends[last_words]),
        }
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
        return {
            "matches": to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
        }

    def _matches(self, words: TokenizedTexts) -> Iterator[_Match]:
        """Align each text against the templates it shares enough distinct fingerprints with."""
        starts = words.gram_starts(NGRAM_SIZE)
        ngram_hashes = words.hash_runs(starts, starts + NGRAM_SIZE)
        passes_filter = self._filter[ngram_hashes & _FILTER_MASK]
        fingerprint_ids = find(self._fingerprints, ngram_hashes[passes_filter])
        starts = starts[passes_filter][fingerprint_ids >= 0]
        fingerprint_ids = fingerprint_ids[fingerprint_ids >= 0]
        rows, distinct_ids = np.divmod(
            np.unique(words.rows[starts] << 32 | fingerprint_ids), 1 << 32
        )
        posting_counts = np.diff(self._bounds)[distinct_ids]
        template_ids = self._postings[
            ranges(self._bounds[distinct_ids], posting_counts)
        ]
        pairs, hit_counts = np.unique(
            np.repeat(rows, posting_counts) << 32 | template_ids, return_counts=True
        )
        rows, template_ids = np.divmod(pairs, 1 << 32)
        rows, template_ids = np.array([rows, template_ids])[
            :, hit_counts >= self._least_hits[template_ids]
        ]
        for row_slice in iter_slices(run_offsets(rows)):
            start, end = words.bounds[rows[row_slice.start] :][:2]
            hit_slice = slice(*starts.searchsorted([start, end]))
            row_hits = starts[hit_slice], self._fingerprints[fingerprint_ids[hit_slice]]
            clusters = (
                (i, hits)
                for i in template_ids[row_slice]
                for hits in self._patterns[i].clusters(*row_hits)
            )
            yield from self._best_first(words.hashes, start, end, clusters)

    def _best_first(
        self,
        text: np.ndarray,
        start: int,
        end: int,
        clusters: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[_Match]:
        """Yield the non-overlapping matches in one text, best first.

        Bands enter a priority queue ranked by an upper bound on their score. Once a full license
        has matched, it covers the bands of similar licenses, which are skipped without alignment.
        """
        queue = []
        covered = np.zeros(end - start, bool)
        tiebreaker = count()

        def enqueue(
            template_id: int,
            score: int,
            n_matched: int,
            entry: _AlignmentBand | np.ndarray,
        ) -> None:
            priority = (
                -score,
                -n_matched / len(self._patterns[template_id].words),
                template_id,
            )
            heappush(
                queue,
                (priority, isinstance(entry, _AlignmentBand), next(tiebreaker), entry),
            )

        def enqueue_band(
            template_id: int, hits: np.ndarray, span_start: int, span_end: int
        ) -> None:
            if band := self._patterns[template_id].band(
                text, hits, span_start, span_end
            ):
                enqueue(template_id, _MATCH * band.in_common, band.in_common, band)

        for cluster in clusters:
            enqueue_band(*cluster, start, end)
        while queue:
            (*_, template_id), is_band, _, entry = heappop(queue)
            pattern = self._patterns[template_id]
            if not is_band:
                if not (
                    span := covered[entry[0] - start : entry[-1] + 1 - start]
                ).any():
                    span[:] = True
                    yield _Match(
                        len(entry) / len(pattern.words),
                        template_id,
                        entry[0],
                        entry[-1],
                    )
            elif (
                np.count_nonzero(~covered[entry.hits[0] - start]) >= pattern.least_hits
            ):
                score, matched_positions = pattern.align(text, entry)
                if pattern.met_by(text[matched_positions]):
                    enqueue(
                        template_id, score, len(matched_positions), matched_positions
                    )
                enqueue_band(
                    template_id, entry.hits, entry.stretch.start, matched_positions[0]
                )
                enqueue_band(
                    template_id,
                    entry.hits,
                    matched_positions[-1] + 1,
                    entry.stretch.stop,
                )


def banded_alignment(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> tuple[int, list[int]]:
    """Return the best local alignment's score and the positions of its matches in ``text``.

    Uses banded Smith-Waterman: ``template[i]`` may only align with
    ``text[i + low : i + high + 1]``.
    """
    width = high - low + 1
    positions = np.arange(low, high + len(template))
    is_match = (
        sliding_window_view(text.take(positions, mode="clip"), width)
        == template[:, None]
    )
    is_match &= sliding_window_view((positions >= 0) & (positions < len(text)), width)
    pair_scores = np.where(is_match, np.int8(_MATCH), np.int8(_MISMATCH))
    scores = np.zeros((len(template) + 1, width + 1), np.int32)
    gap_penalties = _GAP * np.arange(width, dtype=np.int32)
    for prev_row, curr_row, row_pair_scores in zip(scores, scores[1:], pair_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + row_pair_scores, prev_row[1:] + _GAP), 0
        )
        curr_row[:-1] = (
            np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    best_score = int(scores[row, column])
    matched_positions = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + pair_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                matched_positions.append(int(positions[row + column]))
        elif score == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, matched_positions[::-1]


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, lower=True, inside=not_punctuation)
