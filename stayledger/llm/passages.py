"""Exact-match detection of passages copied from earlier documents, at any word offset.

A quotation inside a longer paragraph leaves the two paragraphs dissimilar, so paragraph-level LSH
misses it. Here each sliding window of ``least_words`` words is fingerprinted by its minimizer, the
minimum hash of its shingles. Identical windows always collide, and adjacent windows usually share
a minimizer, so the corpus is indexed with one row per *run* of such windows: about one row per
twenty words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, min_by, struct

from stayledger.llm.arrays import row_indices, ranges, run_offsets
from stayledger.llm.scratch import Scratch, checkpoint_result
from stayledger.llm.similar_sets import TEXT_KEY, add_text_version
from stayledger.llm.tasks import Columns, map_texts
from stayledger.llm.words import TokenizedTexts, sliding_window_argmin
from stayledger.plans.joins import lookup


def find_duplicate_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Return spans covering exactly the windows that also occur under a smaller ``doc_id``.

    The columns are ``doc_id``, ``version``, ``first_word`` and ``end_word``; spans may overlap.
    A run identical to the first run with the same minimizer is marked as a duplicate directly. Only
    the remaining runs, such as the two ends of a quotation, are compared window by window.
    """
    docs = add_text_version(docs).where(col("doc_id").isNotNull())
    schema = "doc_id long, version int, first_word int, windows int, least long, content long"
    with Scratch(docs.sparkSession) as scratch:
        extract_runs = partial(_extract_window_runs, least_words=least_words)
        runs = scratch.store(map_texts(docs, extract_runs, schema))
        first_content = min_by("content", "doc_id").alias("original")
        has_variants = (F.min("content") < F.max("content")).alias("varied")
        candidates = scratch.store(
            _filter_cross_document_duplicates(
                runs, ["least"], first_content, has_variants
            )
            .withColumn("copied", expr("content = original AND doc_id > first_doc"))
            .where("copied OR varied")
            .drop("content", "original", "varied")
        )

        unresolved_runs = (
            candidates.where(~col("copied"))
            .groupBy(TEXT_KEY)
            .agg(
                collect_list(struct("first_word", "windows", "least")).alias(
                    "stretches"
                )
            )
        )
        expand_runs = partial(_extract_windows, least_words=least_words)
        windows = scratch.store(
            map_texts(docs.join(unresolved_runs, TEXT_KEY), expand_runs, schema)
        )
        matches = _filter_cross_document_duplicates(
            windows, ["least", "content"]
        ).unionByName(candidates.where("copied"), allowMissingColumns=True)
        end_word = col("first_word") + col("windows") + (least_words - 1)
        duplicates = matches.where("doc_id > first_doc")
        return checkpoint_result(
            duplicates.select(*TEXT_KEY, "first_word", end_word.alias("end_word"))
        )


def _filter_cross_document_duplicates(
    df: DataFrame, key_columns: list[str], *extra_aggs
) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the lowest id as ``first_doc``."""
    duplicate_keys = (
        df.groupBy(key_columns)
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            *extra_aggs
        )
        .where("first_doc < last_doc")
    )
    return lookup(df, duplicate_keys.drop("last_doc"), key_columns, "inner")


def _extract_window_runs(batch: pa.RecordBatch, least_words: int) -> Columns:
    words = TokenizedTexts(batch["text"], lower=True)
    shingle_size = max(1, least_words // 4)
    shingle_starts = np.arange(len(words) - shingle_size + 1)
    shingle_hashes = words.hash_runs(shingle_starts, shingle_starts + shingle_size)
    starts = words.gram_starts(least_words)
    minimizers = shingle_hashes[
        sliding_window_argmin(shingle_hashes, least_words - shingle_size + 1)[starts]
    ]
    offsets = run_offsets(minimizers, words.rows[starts])
    run_starts = offsets[:-1]
    return _build_window_rows(
        batch,
        words,
        starts[run_starts],
        np.diff(offsets),
        minimizers[run_starts],
        least_words,
    )


def _extract_windows(batch: pa.RecordBatch, least_words: int) -> Columns:
    words = TokenizedTexts(batch["text"], lower=True)
    first_words, counts, minimizers = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    row_ids = row_indices(batch["stretches"].value_lengths().to_numpy())
    starts = ranges(words.bounds[row_ids] + first_words, counts)
    return _build_window_rows(
        batch,
        words,
        starts,
        np.ones_like(starts),
        np.repeat(minimizers, counts),
        least_words,
    )


def _build_window_rows(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    window_counts: np.ndarray,
    minimizers: np.ndarray,
    least_words: int,
) -> Columns:
    row_ids = words.rows[starts]
    return {
        "doc_id": batch["doc_id"].take(row_ids),
        "version": batch["version"].take(row_ids),
        "first_word": starts - words.bounds[row_ids],
        "windows": window_counts,
        "least": minimizers,
        "content": words.hash_runs(starts, starts + window_counts + least_words - 1),
    }
