"""Near-duplicate paragraph detection across documents using MinHash LSH."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from stayledger.llm.arrays import to_list_array, mix
from stayledger.llm.shingles import JaccardThreshold, ShingleSets
from stayledger.llm.similar_sets import TaskSizes, cluster_similar_spans
from stayledger.llm.words import TokenizedTexts


def tune_lsh_bands(
    threshold: float, recall: float, most_hashes: int = 96
) -> tuple[int, int]:
    """Return the number of bands and rows per band that achieve ``recall`` at ``threshold``.

    A pair at the threshold collides in a band of ``r`` hashes with probability ``threshold ** r``.
    Among the configurations that reach ``recall`` within ``most_hashes``, the one with the most
    rows per band is chosen because it produces the fewest false positives.
    """
    for rows_per_band in range(most_hashes, 0, -1):
        miss_prob = 1 - threshold**rows_per_band
        if miss_prob < 1:
            num_bands = ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1
            if num_bands * rows_per_band <= most_hashes:
                return num_bands, rows_per_band
    raise ValueError(
        f"{most_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class LshBandingScheme:
    """Indexes lines of at least ``least_words`` words by the bands of their MinHash signatures."""

    width: int
    similarity: JaccardThreshold
    least_words: int
    bands: int
    rows: int

    def spans(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, offsets = words.lines()
        long_lines = np.flatnonzero(np.diff(offsets) >= self.least_words)
        return (
            words.rows[offsets[long_lines]],
            offsets[long_lines],
            offsets[long_lines + 1],
        )

    def keys(self, shingle_sets: ShingleSets) -> pa.ListArray:
        # Shingle hashes are already uniform, so an odd multiplier is a sufficient permutation.
        seeds = mix(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        hashes = shingle_sets.hashes.astype(np.uint32)
        band_keys = np.repeat(
            seeds[: self.bands, None], len(shingle_sets.sizes), axis=1
        )
        for key, band_multipliers in zip(band_keys, multipliers):
            for multiplier in band_multipliers:
                key[:] = mix(
                    key
                    ^ np.minimum.reduceat(hashes * multiplier, shingle_sets.bounds[:-1])
                )
        return to_list_array(
            band_keys.T.ravel().view(np.int64),
            np.arange(len(shingle_sets.bounds)) * self.bands,
        )

    def least_shared(self, n_shingles: Column) -> Column:
        return lit(1)


def find_duplicate_paragraphs(
    docs: DataFrame,
    least_words: int = 50,
    shingle_size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    task_sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``first_word`` and ``end_word`` of the paragraphs to remove.

    LSH candidate pairs are linked if the exact Jaccard similarity of their shingles is at least
    ``threshold``. In each connected component, only paragraphs from the first document are kept.
    """
    scheme = LshBandingScheme(
        shingle_size,
        JaccardThreshold(threshold),
        least_words,
        *tune_lsh_bands(threshold, recall),
    )
    duplicates = cluster_similar_spans(docs, scheme, task_sizes).where(
        "doc_id != component_id"
    )
    return duplicates.select("doc_id", "version", "first_word", "end_word")
