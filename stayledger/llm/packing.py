"""Pack tokenized documents into fixed-capacity training sequences with little padding.

:func:`split_into_pieces` tokenizes and splits documents, :func:`pack` assigns the pieces to
sequences, and :func:`build_sequences` concatenates their token ids. Token ids are stored in binary
columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from stayledger.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    from_list_array,
    row_indices,
    ranges,
)
from stayledger.llm.complements import PackingPattern, plan_sequences
from stayledger.llm.scratch import checkpoint_result
from stayledger.llm.segments import SegmentEncoder
from stayledger.llm.tasks import Columns, map_texts


def split_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int,
    eos_id: int,
    splits_words: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. ``tokenizer_json`` is the content of a tokenizers JSON file. If its tokens can span
    whitespace or a word-punctuation boundary, pass ``splits_words=False``, which is slower.

    A null or empty text produces one piece containing only ``eos_id``. Rows are processed
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces no pieces.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _CachedTokenizer(tokenizer_json, splits_words)
    )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_idx = row_indices(piece_counts)
        piece_idx = ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(ids_with_eos, counts_to_offsets(lengths)),
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_texts(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if they exist.

    Sequences are numbered from 0 and filled without gaps. Planning collects only the ``length``
    histogram, at most ``capacity`` rows, to the driver. The plan assigns a position to the n-th
    piece of each length. Pieces of equal length are distinguished by ``doc_id`` and ``piece``, and
    duplicate rows each get their own position.
    """
    pieces = checkpoint_result(pieces.drop("sequence_id", "offset"))
    length_counts = dict(pieces.groupBy("length").count().collect())
    placements = pieces.sparkSession.createDataFrame(
        list(_iter_placements(plan_sequences(length_counts, capacity))),
        "length long, first_rank long, end_rank long, first_sequence long, run long, offset long",
    )
    # The plan has only a few patterns per possible length, so capacity bounds the broadcast size.
    rank = col("rank")
    relative_rank = col("rank") - col("first_rank")
    return (
        _rank_within_length(pieces)
        .join(broadcast(placements), "length")
        .where((col("first_rank") <= rank) & (rank < col("end_rank")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div run").alias("sequence_id"),
            (col("offset") + relative_rank % col("run") * col("length")).alias(
                "offset"
            ),
        )
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequence_ids = aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    return packed_pieces.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        sequence_ids.alias("ids"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each piece as a ``row`` struct with its zero-based ``rank`` within its length.

    Most pieces may have the same length. To avoid skew, pieces are ranked within salted buckets,
    then offset by the number of pieces in earlier buckets.
    """
    n_buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "piece"), lit(n_buckets)).alias("lane")
    salted = pieces.select(struct("*").alias("row"), "length", salt)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane").count().withColumn("earlier", preceding_count)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "row", "length", rank.alias("rank")
    )


def _iter_placements(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per run in each pattern, with the rank range of the pieces assigned to it."""
    next_rank, first_sequence = {}, 0
    for runs, n_sequences in plan:
        offset = 0
        for length, n_pieces in runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_pieces * n_sequences
            yield length, first_rank, next_rank[
                length
            ], first_sequence, n_pieces, offset
            offset += n_pieces * length
        first_sequence += n_sequences


class _CachedTokenizer:
    """A tokenizer that is lazily loaded once per worker and keeps a per-worker segment cache."""

    def __init__(self, tokenizer_json: str, splits_words: bool):
        self._settings = tokenizer_json
        self._splits_words = splits_words

    @cached_property
    def encode(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """A function that encodes texts into a flat array of token ids and per-text offsets."""
        tokenizer = Tokenizer.from_str(self._settings)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_strings(texts: list[str]) -> Iterator[list[int]]:
            return (
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            )

        def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            id_lists = list(encode_strings(texts.fill_null("").to_pylist()))
            return from_list_array(pa.array(id_lists, pa.list_(pa.uint32())))

        return (
            SegmentEncoder(encode_strings) if self._splits_words else encode_full_texts
        )
