"""Near-duplicate document detection using bottom-k MinHash sketches (a single hash function).

Each document is indexed under every hash in its sketch. The inverted index yields candidate pairs,
which are filtered using the sketch of their union and then verified with exact Jaccard similarity
on the full sets. See :mod:`stayledger.llm.similar_sets`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit

from stayledger.llm.shingles import JaccardThreshold, ShingleSets
from stayledger.llm.similar_sets import TaskSizes, cluster_similar_spans
from stayledger.llm.words import TokenizedTexts


@dataclass(frozen=True)
class BottomKScheme:
    """Indexes whole documents by their k smallest shingle hashes."""

    width: int
    similarity: JaccardThreshold

    def spans(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.arange(len(words.counts)), words.bounds[:-1], words.bounds[1:]

    def keys(self, sets: ShingleSets) -> pa.ListArray:
        return sets.sketches(self.similarity.sketch_size).to_arrow()

    def least_shared(self, n_shingles: Column) -> Column:
        min_set_overlap = greatest(
            floor(n_shingles * self.similarity.threshold), lit(1)
        )
        return least(lit(self.similarity.least_matches), min_set_overlap)


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented
    by its set of distinct ``width``-word shingles, or by a single shingle if it has fewer words.
    Two documents match when their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component of matches, and that document is marked ``kept``.

    A null or blank text has an empty set, so it matches nothing and is kept, as is a row with a
    null id. Long texts are shingled and compared in full. Duplicate rows get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    clusters = cluster_similar_spans(
        docs, BottomKScheme(width, JaccardThreshold(threshold, sketch_size)), sizes
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, with its columns unchanged.

    Rows with the same id and text are also deduplicated.
    """
    clusters = cluster_similar_spans(
        docs, BottomKScheme(width, JaccardThreshold(threshold))
    )
    duplicates = (
        clusters.where("doc_id != component_id")
        .select("doc_id", "version")
        .alias("extra")
    )
    same_id = col("docs.doc_id") == col("extra.doc_id")
    # Subtracting keeps the version out of the join key, so the join and dedup share one id shuffle.
    same_text = F.hash("docs.text").cast("long") - col("extra.version") == 0
    retained = docs.alias("docs").join(duplicates, same_id & same_text, "left_anti")
    return retained.dropDuplicates(["doc_id", "text"])
