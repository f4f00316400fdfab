"""A corpus-wide n-gram language model for scoring how natural texts are.

Orders are interpolated with absolute discounting, down to a unigram with add-one smoothing:

    P(w | h) = (count(h w) - D) / count(h)  +  D * followers(h) / count(h) * P(w | shorter h)

The model is partitioned into shards of bounded size. N-gram lookups are shuffled to the matching
shard, so neither the model nor the vocabulary is ever broadcast or collected.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    when,
)

from stayledger.functions.columns import is_true
from stayledger.llm.arrays import counts_to_offsets, row_sums
from stayledger.llm.images import ImageStore
from stayledger.llm.ngrams import (
    NgramOrder,
    build_and_query_tries,
    build_tries,
    context_hashes,
    interpolate,
    query_tries,
    aggregate_hot_context_stats,
)
from stayledger.llm.parcels import (
    MAX_FAN_OUT,
    Parcels,
    ShuffleExchange,
    deliver_messages,
)
from stayledger.llm.scratch import Scratch, checkpoint_result, write_table
from stayledger.llm.tasks import Columns
from stayledger.llm.vocabulary import (
    ResolvedBlock,
    count_words,
    assign_block_ids,
    resolve,
    build_token_blocks,
)
from stayledger.plans.lineage import new_scratch_dir
from stayledger.plans.merges import union_all
from stayledger.sources.folders import Folder

DISCOUNTS = (0.9, 0.9)

# A hot context accounts for at least this fraction of all tokens, which bounds their number.
_MIN_HOT_CONTEXT_FRACTION = 2**-16

# Score blocks in several passes so only part of the shuffle data is on disk alongside the model.
_NUM_SCORING_PASSES = 2


class ShardSizes(NamedTuple):
    """The target number of n-grams per ``shard`` and the maximum shuffle rows that each emits.

    Neither setting affects the scores.
    """

    shard: int = 750_000
    fan_out: int = MAX_FAN_OUT


@dataclass(frozen=True)
class LanguageModel:
    """A model stored at ``path``, trained on ``n_tokens`` tokens and ``n_words`` distinct words."""

    path: str
    n_tokens: int
    n_words: int
    sizes: ShardSizes
    word_shards: int
    orders: tuple[NgramOrder, ...]
    tries_in_files: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        metadata = json.loads(Folder(spark, path).read_text("model.json"))
        orders = tuple(NgramOrder(**order) for order in metadata["orders"])
        return cls(
            **{
                **metadata,
                "path": path,
                "sizes": ShardSizes(*metadata["sizes"]),
                "orders": orders,
            }
        )


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    discounts: Sequence[float] = DISCOUNTS,
    sizes: ShardSizes = ShardSizes(),
) -> LanguageModel:
    """Count all tokens and n-grams in the ``text`` column and write the model to a new directory.

    ``discounts`` holds one value between 0 and 1 per order, starting with bigrams. Texts are not
    truncated, null texts are treated as empty, and duplicate rows are counted each time. A model
    trained on empty input assigns probability 1 to every token.

    ``path`` defaults to a new directory under ``spark.checkpoint.dir``. A ``file:`` URI must point
    to a disk mounted on all executors; each trie is then stored as a file that tasks memory-map.
    With other storage, each task reads the trie for its shard.
    """
    with Scratch(docs.sparkSession) as scratch:
        train_blocks = build_token_blocks(docs).withColumn("learned", lit(True))
        return _train_model(train_blocks, path, discounts, sizes, scratch)[0]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Tokens are the ASCII-lowercased words plus an end marker, so a null or empty text has one token.
    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under the
    unigram model alone. All out-of-vocabulary words are treated as a single word. Rows are scored
    independently regardless of length, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        with Scratch(spark) as staging:
            corpus = _Corpus.of(
                staging.store(assign_block_ids(build_token_blocks(docs)))
            )
            vocabulary = spark.read.parquet(f"{model.path}/words")
            exchange = corpus.post(model.word_shards, model.sizes, corpus.n_entries)
            blocks = scratch.store(
                resolve(corpus.blocks, vocabulary, exchange, staging)
            )
        return _score_corpus(corpus._replace(blocks=blocks), model)


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    path: str | None = None,
    discounts: Sequence[float] = DISCOUNTS,
    sizes: ShardSizes = ShardSizes(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows that are not ``held_out`` and score all rows, tokenizing only once.

    The results match :func:`train_language_model` and :func:`score_texts`, including for edge cases
    and empty input. Rows where ``held_out`` is null are used for training.
    """
    is_training = ~is_true(held_out)
    blocks = [
        build_token_blocks(docs.where(is_training == flag)).withColumn(
            "learned", lit(flag)
        )
        for flag in (True, False)
    ]
    with Scratch(docs.sparkSession) as scratch:
        model, corpus = _train_model(
            union_all(*blocks), path, discounts, sizes, scratch, to_score=True
        )
        return model, _score_corpus(corpus, model)


class _Corpus(NamedTuple):
    """Materialized token blocks and their counts. An entry is a distinct word within one block.

    ``answered`` holds the highest-order lookup results for the training (``learned``) blocks, if
    they were computed during training.
    """

    blocks: DataFrame
    n_blocks: int
    n_tokens: int
    n_entries: int
    answered: DataFrame | None = None

    @classmethod
    def of(cls, blocks: DataFrame) -> "_Corpus":
        counts = blocks.agg(
            F.count("*"), F.sum("n_tokens"), F.sum("n_distinct")
        ).first()
        return cls(blocks, *(count or 0 for count in counts))

    def post(self, n_shards: int, sizes: ShardSizes, n_items: int) -> ShuffleExchange:
        """Build an exchange sized for a shard's share of items plus a hot key in every block."""
        n_lanes = max(1, round((n_items / n_shards + self.n_blocks) / sizes.shard))
        return ShuffleExchange(self.n_blocks, n_shards, n_lanes, sizes.fan_out)


def _train_model(
    blocks: DataFrame,
    path: str | None,
    discounts: Sequence[float],
    sizes: ShardSizes,
    scratch: Scratch,
    to_score: bool = False,
) -> tuple[LanguageModel, _Corpus]:
    """Train on the ``learned`` blocks and return the model and all blocks resolved to its word ids.

    If ``to_score`` is set, the highest order is queried while it is built. Lower orders are not,
    since their lookup results would occupy disk during the largest shuffle.
    """
    if not discounts or not all(0 < discount < 1 for discount in discounts):
        raise ValueError("need one or more discounts, each above 0 and below 1")
    if sizes.shard < 1 or sizes.fan_out < 2:
        raise ValueError("need a shard size of 1 or more and a fan-out of 2 or more")
    spark = blocks.sparkSession
    path = path or new_scratch_dir(spark)
    with Scratch(spark) as staging:
        corpus = _Corpus.of(staging.store(assign_block_ids(blocks)))
        train_corpus = _Corpus.of(corpus.blocks.where("learned"))
        word_shards = train_corpus.n_entries // sizes.shard + 1
        count_exchange, lookup_exchange = (
            c.post(word_shards, sizes, c.n_entries) for c in (train_corpus, corpus)
        )
        vocabulary = write_table(
            count_words(train_corpus.blocks, count_exchange), f"{path}/words"
        )
        blocks = scratch.store(
            resolve(corpus.blocks, vocabulary, lookup_exchange, staging)
        )
    n_tokens = train_corpus.n_tokens
    trie_store = ImageStore.at(f"{path}/tries")
    orders = []
    hot_threshold = max(sizes.shard // 2, int(n_tokens * _MIN_HOT_CONTEXT_FRACTION))
    n_words, hot_counts = _collect_vocabulary_stats(vocabulary, hot_threshold)
    exchange = train_corpus.post(n_tokens // sizes.shard + 1, sizes, n_tokens)
    train_blocks = blocks.where("learned")
    train_responses = None
    for n, discount in enumerate(discounts, start=2):
        totals = [hot_counts[context] for context in sorted(hot_counts)]
        order = NgramOrder(
            n, n_tokens, discount, exchange.shards, sorted(hot_counts), totals, []
        )
        if to_score and n == len(discounts) + 1:
            built_tries, train_responses = build_and_query_tries(
                train_blocks, order, hot_threshold, trie_store, exchange, scratch
            )
        else:
            built_tries = build_tries(
                train_blocks, order, hot_threshold, trie_store, exchange
            )
        tries = write_table(built_tries, f"{path}/{n}-grams")
        orders.append(aggregate_hot_context_stats(order, tries))
        hot_counts = dict(tries.select(inline("wide")).collect())
    tries_in_files = trie_store.folder is not None
    model = LanguageModel(
        path, n_tokens, n_words, sizes, word_shards, tuple(orders), tries_in_files
    )
    Folder(spark, path).create_text("model.json", json.dumps(asdict(model)))
    return model, corpus._replace(blocks=blocks, answered=train_responses)


def _score_corpus(corpus: _Corpus, model: LanguageModel) -> DataFrame:
    scores = []
    for pass_id in range(_NUM_SCORING_PASSES):
        subset = corpus._replace(
            blocks=corpus.blocks.where(_scoring_pass_id("block") == pass_id)
        )
        if corpus.answered is not None:
            subset = subset._replace(
                answered=corpus.answered.where(_scoring_pass_id("to") == pass_id)
            )
        with Scratch(subset.blocks.sparkSession) as scratch:
            scores.append(_run_scoring_pass(subset, model, scratch))
    return union_all(*scores)


def _scoring_pass_id(block_id_col: str) -> Column:
    return pmod(F.hash(block_id_col, lit(0)), _NUM_SCORING_PASSES)


def _run_scoring_pass(
    corpus: _Corpus, model: LanguageModel, scratch: Scratch
) -> DataFrame:
    def score_block(row: pa.RecordBatch, responses: pa.RecordBatch) -> Columns:
        block = ResolvedBlock(row)
        offsets = counts_to_offsets(block.lengths)
        probabilities = (block.counts + 1) / (model.n_tokens + model.n_words + 1)
        base_score = row_sums(np.log10(probabilities), offsets)
        for order in model.orders:
            order_responses = Parcels.in_crates(
                responses.filter(pc.equal(responses["n"], order.n))
            )
            interpolate(probabilities, block, order, order_responses.content)
        return {
            "doc_id": row["doc_ids"].flatten(),
            "n_tokens": block.lengths,
            "n_known": row_sums(block.counts > 0, offsets),
            "base_score": base_score,
            "score": row_sums(np.log10(probabilities), offsets),
        }

    responses = []
    trie_store = ImageStore(f"{model.path}/tries" if model.tries_in_files else None)
    for order in reversed(model.orders):
        tries = corpus.blocks.sparkSession.read.parquet(f"{model.path}/{order.n}-grams")
        exchange = corpus.post(order.shards, model.sizes, corpus.n_tokens)
        query_blocks = corpus.blocks
        if corpus.answered is not None and order is model.orders[-1]:
            responses.append(corpus.answered.withColumn("n", lit(order.n)))
            query_blocks = query_blocks.where(~col("learned"))
        query_results = query_tries(query_blocks, order, tries, trie_store, exchange)
        responses.append(scratch.store(query_results).withColumn("n", lit(order.n)))
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return checkpoint_result(
        deliver_messages(
            union_all(*responses), corpus.blocks, "block", score_block, schema
        )
    )


def _collect_vocabulary_stats(
    vocabulary: DataFrame, frequent: int
) -> tuple[int, dict[int, int]]:
    """Return the vocabulary size and the counts of hot single-word contexts, keyed by hash."""
    entries = vocabulary.select(inline(arrays_zip("ids", "counts")))
    hot_words_agg = collect_list(when(col("counts") > frequent, array("ids", "counts")))
    n_words, hot_words = entries.agg(F.count("*"), hot_words_agg).first()
    ids, counts = np.array(hot_words, np.int64).reshape(-1, 2).T
    return n_words, dict(zip(context_hashes([ids]).tolist(), counts.tolist()))
