"""Mix sources to target weights, producing shuffled shards of fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Every shard samples how many of its
slots go to each source, a pseudorandom permutation maps a source's n-th slot to a block, and blocks
are joined to slots on that index. Only document offsets and sizes are tracked until
:func:`build_mixed_blocks` fetches the tokens. All row processing uses built-in DataFrame functions.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stayledger.functions.columns import coalesce_zero
from stayledger.llm.scratch import Scratch, write_table
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import new_scratch_dir
from stayledger.plans.ordered import Ordered, with_window_measures, total

_BLOCK_KEY = ["source", "block"]
_SWAP_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix.

    The token budget is ``share`` times the total tokens in all sources, and no source is used for
    more than ``most_epochs`` epochs. ``tokens`` names an array column, such as token ids. If it is
    unset, the words of ``text`` are used as tokens.
    """

    share: float = 1.0
    most_epochs: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0
    tokens: str | None = None

    def __post_init__(self):
        if (
            not self.share >= 0
            or min(self.most_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "need a share of 0 or more, and epochs and sizes of 1 or more"
            )


@dataclass(frozen=True)
class MixPlan:
    """The materialized plan for a data mix.

    ``documents`` holds each row's ``size`` and ``start`` token offset within its source.
    ``sources`` holds each ``source_size`` and ``target``. ``slots`` holds the ``block`` assigned to
    each ``shard`` and ``slot``, its ``epoch``, and the number of tokens used from it (``length``).
    """

    recipe: MixConfig
    documents: DataFrame
    sources: DataFrame
    slots: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    path: str | None = None,
) -> MixPlan:
    """Plan a mix of all rows by each ``source``'s ``weight``, and write it to a new directory.

    The token budget is allocated in proportion to the weights. If a source reaches its epoch limit,
    the shortfall is redistributed among the others in the same way. Each source contributes exactly
    its target, rounded to a whole token: its blocks are full except for the last one of each epoch
    and the last one sampled. When shards are read in order, no block repeats until all other blocks
    of its source have appeared.

    A null source is treated like any other. Sources without a positive, finite weight contribute
    nothing, and the largest weight is used if a source has several. A null or empty text has no
    tokens, a long text spans multiple blocks, and duplicate rows are counted individually. The
    result depends on the rows and the seed, not on row order or partitioning. Other columns are
    ignored, and empty input produces an empty mix. ``path`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    path = path or new_scratch_dir(spark)
    with Scratch(spark) as scratch:
        doc_sizes = scratch.store(
            _tokenize_documents(docs, config).select(
                "doc_id",
                "source",
                "content",
                F.size("tokens").cast("long").alias("size"),
                monotonically_increasing_id().alias("row"),
            )
        )
        ordered = Ordered.of(
            doc_sizes, ["source"], ["content", "doc_id", "row"], least_rows=1
        )
        with_offsets = ordered.scan(start=total("size")).rows
        with_offsets = with_offsets.withColumn("start", col("start") - col("size"))
        documents = write_table(with_offsets, f"{path}/documents")
        sources = write_table(
            _compute_token_targets(doc_sizes, weights, config, scratch),
            f"{path}/sources",
        )
        slots = write_table(_assign_slots(sources, config, scratch), f"{path}/slots")
    return MixPlan(config, documents, sources, slots)


def count_sampled_tokens(plan: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` per row.

    ``taken`` is the number of the row's tokens sampled across all slots, including repeats.
    """
    used_length = least("piece_length", greatest(col("length") - col("offset"), lit(0)))
    token_counts = (
        lookup(
            _split_by_block(plan.documents, plan.recipe),
            plan.slots,
            _BLOCK_KEY,
            "inner",
        )
        .groupBy("row")
        .agg(F.sum(used_length).alias("taken"))
    )
    return lookup(
        plan.documents.join(token_counts, "row", "left"), plan.sources, "source"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce_zero("taken").alias("taken"),
        "source",
    )


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return ``shard``, ``slot``, ``source``, ``epoch``, ``doc_ids`` and ``tokens`` for each slot.

    ``docs`` must contain the rows that the plan was built from.
    """
    # Struct keys are never null, so each join can reuse the shuffle of the preceding aggregation.
    doc_key = struct("doc_id", "content").alias("id")
    block_key = struct(_BLOCK_KEY).alias("id")
    doc_tokens = (
        _tokenize_documents(docs, plan.recipe)
        .select(doc_key, "tokens")
        .dropDuplicates(["id"])
    )
    pieces = _split_by_block(
        plan.documents.select("*", doc_key).join(doc_tokens, "id"), plan.recipe
    )
    tokens = F.slice(
        "tokens", (col("first") + 1).cast("int"), col("piece_length").cast("int")
    )
    piece = struct("offset", "doc_id", tokens.alias("tokens")).alias("piece")
    blocks = (
        pieces.select(block_key, piece)
        .groupBy("id")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
    )
    used_pieces = F.filter("pieces", lambda x: x["offset"] < col("length"))
    return blocks.join(plan.slots.select("*", block_key), "id").select(
        "shard",
        "slot",
        "source",
        "epoch",
        used_pieces["doc_id"].alias("doc_ids"),
        F.slice(flatten("pieces.tokens"), 1, col("length").cast("int")).alias("tokens"),
    )


def write_mix(docs: DataFrame, plan: MixPlan, path: str) -> None:
    """Write the mixed blocks to a new path as Parquet, partitioned by shard and sorted by slot."""
    blocks = (
        build_mixed_blocks(docs, plan)
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    blocks.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Implements the swap-or-not shuffle from Hoang, Morris and Rogaway, "An Enciphering Scheme Based
    on a Card Shuffle". Each round pairs up all positions and swaps about half of the pairs, so the
    mapping is a bijection for any size and needs no lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _tokenize_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``tokens`` and a ``content`` hash that randomizes order within a source."""
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    tokens = coalesce(col(config.tokens) if config.tokens else words, array())
    tokenized = docs.select(
        col("doc_id").cast("long"), "source", tokens.alias("tokens")
    )
    return tokenized.withColumn(
        "content", xxhash64(lit(config.seed), "doc_id", "tokens")
    )


def _split_by_block(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Explode documents into one row per ``block`` they overlap.

    ``offset`` is the piece's position in the block, and ``first`` is its position in the document.
    """
    block_size = config.block_tokens
    start = col("start")
    blocks = expr(
        f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
    )
    block_start = col("block") * block_size
    begin = greatest(start, block_start)
    end = least(start + col("size"), block_start + block_size)
    return (
        documents.where(col("size") > 0)
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "offset": begin - block_start,
                "first": begin - start,
                "piece_length": end - begin,
            }
        )
    )


def _compute_token_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute each source's token ``target`` without iterative redistribution.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all
    earlier ones are exhausted gives a candidate rate (tokens per unit weight) for the rest. The
    true rate is the maximum of these candidates.
    """
    weight = col("weight").cast("double")
    capacity = config.most_epochs * col("source_size")
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    sources = scratch.store(
        lookup(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            valid_weights.groupBy("source").agg(F.max(weight).alias("weight")),
            "source",
        )
    )
    token_budget = config.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_window_measures(
        sources.where(weight.isNotNull()).withColumn("lasts", capacity / weight),
        [],
        ["lasts", "source"],
        supplied=total(capacity),
        weight_left=total(weight, looks_ahead=True),
    )
    candidate_rates = (token_budget - (col("supplied") - capacity)) / col("weight_left")
    rate = running_totals.agg(F.max(candidate_rates)).first()[0] or 0.0
    return sources.withColumn("target", least(capacity, coalesce_zero(rate * weight)))


def _assign_slots(sources: DataFrame, config: MixConfig, scratch: Scratch) -> DataFrame:
    """Assign each slot a source, then map its rank within that source (``turn``) to a block."""
    block_size = config.block_tokens
    n_blocks = expr(f"(source_size + {block_size - 1}) div {block_size}")
    partial_epoch_blocks = expr(
        f"(goal % source_size + {block_size - 1}) div {block_size}"
    )
    quota = expr("goal div source_size * blocks") + partial_epoch_blocks
    quotas = (
        sources.withColumns(
            {"goal": F.round("target").cast("long"), "blocks": n_blocks}
        )
        .where(col("goal") > 0)
        .select("source", "source_size", "goal", "blocks", quota.alias("quota"))
    )
    sampled = scratch.store(_sample_sources(quotas, config))
    counts = scratch.store(sampled.groupBy("source", "shard").count())
    running_counts = with_window_measures(
        counts, ["source"], ["shard"], so_far=total("count")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("source", "shard").orderBy("slot")
    )
    ranked_slots = lookup(
        sampled.withColumn("nth", rank_in_shard), running_counts, ["source", "shard"]
    ).select("source", "shard", "slot", expr("so_far - count + nth - 1").alias("turn"))

    # A source's trailing partial block comes last in each epoch, so all earlier blocks are full.
    position = col("place")
    size = col("source_size")
    n_full_blocks = col("full_blocks")
    block = when(
        position < n_full_blocks, permute_index(position, n_full_blocks, col("key"))
    ).otherwise(position)
    remaining_tokens = (
        least(size, col("goal") - col("epoch") * size) - position * block_size
    )
    return (
        lookup(ranked_slots, quotas, "source", "inner")
        .withColumns({"epoch": expr("turn div blocks"), "place": expr("turn % blocks")})
        .withColumn("full_blocks", expr(f"source_size div {block_size}"))
        .withColumn("key", xxhash64(lit(config.seed), "source", "epoch"))
        .withColumns(
            {"block": block, "length": least(remaining_tokens, lit(block_size))}
        )
        .select("shard", "slot", "source", "epoch", "block", "length")
    )


def _sample_sources(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Sample a ``source`` for each ``shard`` and ``slot``, meeting every ``quota`` exactly.

    Each source gets a contiguous range of ``quota`` indices, which a permutation maps to slots.
    Per-shard counts are then multinomial, conditioned on the totals. Unconditioned sampling would
    miss small targets and exceed the epoch limit.
    """
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 1
    range_ends = with_window_measures(quotas, [], ["source"], end=total("quota"))
    # Generate indices in chunks spread across tasks to avoid skew, since one source may dominate.
    chunk_start = col("roll")
    chunk_size = isqrt(n_slots)
    last_index = col("end") - 1
    chunk_starts = sequence(
        col("end") - col("quota"), last_index, lit(chunk_size).cast("long")
    )
    indices = sequence(chunk_start, least(chunk_start + chunk_size - 1, last_index))
    global_slot = permute_index(col("ticket"), lit(n_slots), lit(config.seed))
    n_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        range_ends.select("source", "end", explode(chunk_starts).alias("roll"))
        .repartition(n_partitions, chunk_start)
        .select("source", explode(indices).alias("ticket"))
        .select("source", global_slot.alias("number"))
        .select(
            "source",
            expr(f"number div {config.shard_blocks}").alias("shard"),
            (col("number") % config.shard_blocks).alias("slot"),
        )
    )
