"""An exact similarity join for strings within edit distance 2, without comparing every pair.

Each string is split into segments, of which two edits can affect at most two. For each pair of
segments, the text before, between and after them forms a *signature*, and any string within two
edits contains one of these signatures at a predictable offset. This extends the partition filter of
Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins". More segments
give longer, more selective signatures, so a block's segment count is increased while too many of
its strings share a signature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    xxhash64,
)

from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all

SEGMENT_COUNTS = (3, 5, 10, 20, 40)

# A block is skewed if a string's signatures are each shared by more than this many strings on average.
MOST_SHARING = 100

# Possible length changes of the two edited segments, given that the string does not get shorter.
SEGMENT_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (0, 1), (1, 0), (1, 1))


def pairs_within_two_edits(df: DataFrame, block: Sequence[str]) -> DataFrame:
    """Pair similar, distinct ``text`` values within each block, adding ``other_text`` and ``edits``."""
    unskewed_dfs = []
    for num_segments in SEGMENT_COUNTS:
        df = df.withColumn("segments", lit(num_segments))
        if (
            num_segments == SEGMENT_COUNTS[-1]
            or (skewed_df := _find_skewed_blocks(df, block)).isEmpty()
        ):
            break
        unskewed_dfs.append(lookup(df, skewed_df, block, "left_anti"))
        df = lookup(df, skewed_df, block, "left_semi")
    return _find_similar_pairs(
        _explode_segment_pairs(union_all(df, *unskewed_dfs)), block
    )


def _explode_segment_pairs(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("length", length("text"))
        .withColumn("first", explode(sequence(lit(0), col("segments") - 2)))
        .withColumn("second", explode(sequence(col("first") + 1, col("segments") - 1)))
    )


def _find_skewed_blocks(df: DataFrame, block: Sequence[str]) -> DataFrame:
    frequency = col("count").cast("double")
    return checkpointed(
        _explode_segment_pairs(df)
        .groupBy(*block, _signature(block, 0, 0))
        .count()
        .groupBy(*block)
        .agg((F.sum(frequency * frequency) / F.sum(frequency)).alias("sharing"))
        .where(col("sharing") > MOST_SHARING)
    )


def _find_similar_pairs(segment_pairs_df: DataFrame, block: Sequence[str]) -> DataFrame:
    """Compare each string with the shorter or lexicographically smaller ones matching its signatures."""
    index_df = segment_pairs_df.select(
        _signature(block, 0, 0).alias("signature"),
        *block,
        col("text").alias("other_text"),
    )
    variants = array_distinct(
        array(*(_signature(block, *deltas) for deltas in SEGMENT_LENGTH_DELTAS))
    )
    probe_df = segment_pairs_df.select(
        explode(variants).alias("signature"), *block, "text"
    )
    text = col("text")
    other_text = col("other_text")
    # Force a sort-merge join: size estimates ignore the explode into signatures, so broadcast is unsafe.
    return (
        probe_df.join(index_df.hint("merge"), ["signature", *block])
        .where((text > other_text) | (length(text) > length(other_text)))
        .drop("signature")
        .withColumn("edits", levenshtein("text", "other_text", 2))
        .where(col("edits") > 0)
        .distinct()
    )


def _signature(block: Sequence[str], first_delta: int, second_delta: int) -> Column:
    """Return the unedited string's signature, assuming these length changes to the two segments."""
    text = col("text")
    original_length = col("length") - (first_delta + second_delta)

    def offset(segment: Column) -> Column:
        return (segment * original_length / col("segments")).cast("int")

    first, second = col("first"), col("second")
    prefix = left(text, offset(first))
    middle = text.substr(
        offset(first + 1) + first_delta + 1, offset(second) - offset(first + 1)
    )
    suffix = right(text, original_length - offset(second + 1))
    return xxhash64(*block, original_length, first, second, prefix, middle, suffix)
