"""Test source mixing against an iterative reference allocation and per-block token counts."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr

from stayledger.llm.mixing import (
    MixConfig,
    build_mixed_blocks,
    permute_index,
    plan_mix,
    count_sampled_tokens,
    write_mix,
)
from stayledger.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import (
    collect_dicts,
    sort_rows,
    get_physical_plan,
    stored,
    collect_sorted_tuples,
)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def make_weights_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "source string, weight double")


def make_traceable_documents(**doc_counts: int) -> list[tuple]:
    """Generate the given number of documents per source, with each word as `doc_id/position`."""
    rng = random.Random(1)
    sources = [src for src, count in doc_counts.items() for _ in range(count)]
    return [
        (
            doc_id,
            source,
            " ".join(f"{doc_id}/{pos}" for pos in range(rng.randrange(30))),
        )
        for doc_id, source in enumerate(sources)
    ]


def expected_targets(
    sizes: dict, weights: dict, share: float = 1, epochs: int = 3
) -> dict:
    targets, budget = dict.fromkeys(sizes, 0), Fraction(share) * sum(sizes.values())
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while active_weights:
        rate = budget / sum(active_weights.values())
        targets |= {
            src: min(rate * weight, epochs * sizes[src])
            for src, weight in active_weights.items()
        }
        if not (
            capped := [
                src
                for src in active_weights
                if targets[src] < rate * active_weights[src]
            ]
        ):
            break
        budget -= sum(targets[src] for src in capped)
        active_weights = {
            src: weight for src, weight in active_weights.items() if src not in capped
        }
    return {source: float(target) for source, target in targets.items()}


def assert_meets_targets(result_df, rows, weights, share=1):
    sizes = Counter()
    sampled_counts = Counter()
    actual = collect_dicts(result_df)
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes, weights, share)
    assert sort_rows(
        (row["doc_id"], row["source"], row["size"]) for row in actual
    ) == sort_rows(
        (doc_id, source, len(split_words(text))) for doc_id, source, text in rows
    )
    for row in actual:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        epochs = targets[source] / max(sizes[source], 1)
        assert (
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
        )
        sampled_counts[source] += row["taken"]
    assert all(abs(sampled_counts[source] - targets[source]) <= 0.5 for source in sizes)
    return targets


def test_block_contents_match_sampled_token_counts(spark, like_a_cluster, tmp_path):
    rows = make_traceable_documents(hot=300, plain=60, scarce=12, rare=3, unwanted=9)
    weights = {"hot": 1.0, "plain": 1.0, "scarce": 0.4, "rare": 3.0}
    config = MixConfig(block_tokens=8, shard_blocks=50)
    docs_df = table(spark, rows)
    mix = plan_mix(docs_df, make_weights_df(spark, weights.items()), config)
    targets = assert_meets_targets(count_sampled_tokens(mix), rows, weights)

    blocks = collect_sorted_tuples(build_mixed_blocks(docs_df, mix))
    assert [block[:2] for block in blocks] == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert sum(len(block[-1]) < 8 for block in blocks) <= 3 * len(weights)
    tokens_by_source = defaultdict(list)
    for *_, source, _, doc_ids, tokens in blocks:
        assert doc_ids == list(
            dict.fromkeys(int(token.split("/")[0]) for token in tokens)
        )
        tokens_by_source[source] += tokens
    for source, tokens in tokens_by_source.items():
        vocab = {
            word for _, name, text in rows if name == source for word in text.split()
        }
        epochs = [
            tokens[start : start + len(vocab)]
            for start in range(0, len(tokens), len(vocab))
        ]
        assert all(len(set(epoch) & vocab) == len(epoch) for epoch in epochs)
        assert (len(epochs) == 3 == targets[source] / len(vocab)) == (
            source in ("scarce", "rare")
        )
    assert (
        tokens_by_source["plain"][:400]
        != tokens_by_source["plain"][len(set(tokens_by_source["plain"])) :][:400]
    )
    token_counts = Counter(
        int(token.split("/")[0])
        for tokens in tokens_by_source.values()
        for token in tokens
    )
    assert collect_sorted_tuples(count_sampled_tokens(mix), "doc_id", "taken") == [
        (doc_id, token_counts[doc_id]) for doc_id, *_ in rows
    ]

    write_mix(docs_df, mix, str(tmp_path / "mix"))
    second_shard = pq.read_table(tmp_path / "mix/shard=1")["tokens"].to_pylist()
    assert second_shard == [block[-1] for block in blocks[50:100]]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, configure):
    rows = make_traceable_documents(a=90, b=30)
    weights_df = make_weights_df(spark, [("a", 1.0), ("b", 1.0)])

    def collect_blocks(docs_df, seed):
        return collect_sorted_tuples(
            build_mixed_blocks(
                docs_df, plan_mix(docs_df, weights_df, MixConfig(0.5, 3, 4, 16, seed))
            )
        )

    baseline = collect_blocks(table(spark, rows), 1)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_blocks(table(spark, rows[::-1]).repartition(5), 1) == baseline
    assert collect_blocks(table(spark, rows), 2) != baseline


def test_source_counts_per_shard_follow_multinomial_distribution(spark):
    ids = array_repeat(col("id").cast("int"), 10_000).alias("ids")
    docs_df = spark.range(4).select(
        col("id").alias("doc_id"), expr("string(id % 2) source"), ids
    )
    config = MixConfig(block_tokens=1, shard_blocks=100, tokens="ids")
    slots_df = plan_mix(
        docs_df, make_weights_df(spark, [("0", 1.0), ("1", 3.0)]), config
    ).slots
    counts = [
        n
        for _, n in collect_sorted_tuples(
            slots_df.where("source = '0'").groupBy("shard").count()
        )
    ]
    assert len(counts) == 400 and np.mean(counts) == 25
    assert np.var(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.2)


@pytest.mark.parametrize("share", [0, 1, 10])
def test_edge_case_rows_and_weights(spark, share):
    rows = [(i, [None, "", "a"][i % 3], text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a", "no id"), (None, "a", "no id"), (3, "a", "long " * 300_000)]
    rows += [
        (20 + i, source, "a b c")
        for i, source in enumerate(["zero", "minus", "nan", "null"])
    ]
    rows += [(30, "wordless", None)]
    weights = {None: 1.0, "": 2.0, "a": 0.5, "wordless": 1.0, "absent": 5.0}
    ignored_weights = [
        ("a", 0.1),
        ("zero", 0.0),
        ("minus", -1.0),
        ("nan", float("nan")),
        ("null", None),
    ]
    docs_df = table(spark, rows).selectExpr(
        "*", "1 AS size", "2 AS tokens", "3 AS row", "4 AS weight"
    )
    mix = plan_mix(
        docs_df,
        make_weights_df(spark, [*weights.items(), *ignored_weights]),
        MixConfig(share),
    )
    assert_meets_targets(count_sampled_tokens(mix), rows, weights, share)
    total_block_tokens = (
        build_mixed_blocks(docs_df, mix).agg(F.sum(F.size("tokens"))).first()[0] or 0
    )
    assert (
        total_block_tokens == count_sampled_tokens(mix).agg(F.sum("taken")).first()[0]
    )


def test_empty_input_and_invalid_config(spark):
    mix = plan_mix(table(spark, []), make_weights_df(spark, []))
    assert (
        count_sampled_tokens(mix).count()
        == build_mixed_blocks(table(spark, []), mix).count()
        == 0
    )
    with pytest.raises(ValueError):
        MixConfig(block_tokens=0)


def test_permutations_are_bijective_and_differ_by_key(spark):
    sizes_df = spark.createDataFrame(
        [(n, key) for n in (1, 2, 3, 64, 1000) for key in (0, 1)]
    )
    indices_df = sizes_df.toDF("size", "key").selectExpr(
        "*", "explode(sequence(0, size - 1)) AS index"
    )
    permutations = defaultdict(list)
    permuted_df = indices_df.withColumn(
        "to", permute_index(col("index"), col("size"), col("key"))
    )
    for size, key, _, permuted_index in collect_sorted_tuples(permuted_df):
        permutations[size, key].append(permuted_index)
    assert all(
        sorted(indices) == list(range(size))
        for (size, _), indices in permutations.items()
    )
    correlation = np.corrcoef(
        [range(1000), permutations[1000, 0], permutations[1000, 1]]
    )
    assert np.abs(correlation - np.eye(3)).max() < 0.1


def test_sample_data_meets_targets_without_python_udfs(spark, data_dir):
    docs = stored(data_dir / "sf0.01", "documents")
    rows = [(doc["doc_id"], doc["source"], doc["text"]) for doc in docs]
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted({doc["source"] for doc in docs}))
    }
    result_df = source_mix(spark, data_dir / "sf0.01")
    assert not re.search(
        "Python|Arrow|RDD|NestedLoop|Cartesian", get_physical_plan(result_df)
    )
    assert_meets_targets(result_df, rows, weights)
