"""Test the sharded n-gram model against a dict-based reference, plus its compact encodings."""

import random
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stayledger.llm import parcels
from stayledger.llm.elias_fano import EliasFano, Trie
from stayledger.llm.language_model import (
    DISCOUNTS,
    LanguageModel,
    ShardSizes,
    score_texts,
    train_and_score,
    train_language_model,
)
from stayledger.llm.ngrams import LOG_QUANTIZATION_STEP, NgramOrder
from stayledger.llm.parcels import ShuffleExchange, decode_varints, encode_varints
from stayledger.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    split_words,
)
from tests.support import index_by_id, shuffle_writes, stored, collect_sorted_tuples

END = None


class ReferenceNgramModel:
    def __init__(self, texts, discounts):
        self.discounts = discounts
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for size in range(len(history) + 1):
                    self.after[history[len(history) - size :]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def steps(self, text):
        tokens = [END, *split_words(text, lower=True), END]
        context_size = len(self.discounts)
        return [
            (tuple(tokens[max(n - context_size, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, history, token, quantizer=float):
        unigram_counts = self.after[()]
        prob = (unigram_counts[token] + 1) / (
            self.totals.get((), 0) + len(unigram_counts) + 1
        )
        for size, discount in zip(range(1, len(history) + 1), self.discounts):
            if total := self.totals.get(history[-size:]):
                counts = self.after[history[-size:]]
                discounted_prob = quantizer(max(counts[token] - discount, 0) / total)
                prob = (
                    discounted_prob + quantizer(discount * len(counts) / total) * prob
                )
        return prob

    def scores(self, text) -> dict:
        def quantize(prob):
            return prob and 10 ** (
                LOG_QUANTIZATION_STEP * round(log10(prob) / LOG_QUANTIZATION_STEP)
            )

        steps = self.steps(text)
        return {
            "n_tokens": len(steps),
            "n_known": sum(token in self.after[()] for _, token in steps),
            "base_score": pytest.approx(
                sum(log10(self.probability((), t)) for _, t in steps)
            ),
            "score": pytest.approx(
                sum(log10(self.probability(*s, quantize)) for s in steps)
            ),
        }


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate Markov-chain text with a few likely successors per word and one hot bigram."""
    words = [rng.randrange(60)]
    while len(words) < num_words:
        words += (
            [0, 1] if rng.random() < 0.2 else [(words[-1] * 7 + rng.randrange(4)) % 60]
        )
    return " ".join(f"w{word}" for word in words)


@pytest.mark.parametrize(
    ("discounts", "sizes", "scheme"),
    [
        (DISCOUNTS, ShardSizes(400, fan_out=3), "file://"),
        ((0.99, 0.5, 0.7), ShardSizes(1000), ""),
    ],
)
def test_scores_match_reference(
    spark, like_a_cluster, tmp_path, discounts, sizes, scheme
):
    rng = random.Random(1)
    path = f"{scheme}{tmp_path}/model"
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, n) for n in range(100)),
    ]
    train_language_model(documents(spark, train_texts), path, discounts, sizes)
    model = LanguageModel.load(spark, path)
    reference = ReferenceNgramModel(train_texts, discounts)
    assert model.orders[0].shards > 1 and model.orders[0].wide
    assert any(tmp_path.glob("model/tries/*")) == bool(scheme)
    num_trigrams = sum(
        len(counts) for context, counts in reference.after.items() if len(context) == 2
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{path}/3-grams").agg(F.sum("n_grams"))
    ) == [(num_trigrams,)]

    markov_text = generate_markov_text(rng, 9000)
    shuffled_text = " ".join(rng.sample(markov_text.split(), 9000))
    rows = [
        (None, "W0 w1 unknown"),
        *enumerate([markov_text, shuffled_text, *train_texts]),
        *[(999, "w0")] * 2,
    ]
    scored = collect_sorted_by_doc_id(
        score_texts(documents(spark, rows, score="mine", block=1), model)
    )
    assert scored == [
        {"doc_id": doc_id, **reference.scores(text)} for doc_id, text in rows
    ]
    assert scored[1]["score"] > scored[1]["base_score"] > scored[2]["score"]
    for history in [(END,), ("w0", "w1"), ("unknown", "w1"), ("w5", "unknown")]:
        probs = [
            reference.probability(history, token)
            for token in [*reference.after[()], "unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_merges_in_lanes_when_block_count_exceeds_shard_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    texts = [generate_markov_text(random.Random(n), n % 9) for n in range(70)]
    model = train_language_model(
        documents(spark, texts), discounts=[0.9], sizes=ShardSizes(30, 5)
    )
    scored = collect_sorted_by_doc_id(score_texts(documents(spark, texts), model))
    reference = ReferenceNgramModel(texts, [0.9])
    assert scored == [
        {"doc_id": doc_id, **reference.scores(text)}
        for doc_id, text in enumerate(texts)
    ]


def test_train_and_score_matches_reference_on_edge_case_and_long_rows(spark):
    long_text = generate_markov_text(random.Random(2), 150_000)
    rows = [
        (None, "w0 no id"),
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        *[(11, "w0 w1 twice")] * 2,
    ]
    docs_df = documents(spark, rows, learned="mine", block=1)
    held_out = col("doc_id") % 2 == 0
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 2], DISCOUNTS
    )
    scored = collect_sorted_by_doc_id(train_and_score(docs_df, held_out)[1])
    assert scored == [
        {"doc_id": doc_id, **reference.scores(text)} for doc_id, text in rows
    ]
    assert train_and_score(documents(spark, []), held_out)[1].count() == 0


@pytest.mark.parametrize(
    ("sizes", "scheme"),
    [(ShardSizes(100, fan_out=4), "file://"), (ShardSizes(12), "")],
    ids=["relays", "lanes"],
)
def test_train_and_score_matches_reference_with_many_blocks(
    spark, configure, tmp_path, sizes, scheme
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [None, "", *(generate_markov_text(random.Random(n), n) for n in range(45))]
    rows = [(None, "w0 no id"), *enumerate(texts), *[(99, "w0 w1 twice")] * 2]
    docs_df = documents(spark, rows)
    held_out = col("doc_id") % 5 == 0
    model, scores_df = train_and_score(
        docs_df, held_out, f"{scheme}{tmp_path}/model", sizes=sizes
    )
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 5], DISCOUNTS
    )
    assert model.orders[-1].shards > 1 and model.orders[-1].wide
    assert collect_sorted_by_doc_id(scores_df) == [
        {"doc_id": doc_id, **reference.scores(text)} for doc_id, text in rows
    ]


def test_training_trigrams_are_not_reshuffled_for_scoring(spark, tmp_path):
    rng, n_tokens = random.Random(3), 200_000
    words = [f"w{n}" for n in range(3000)]
    docs_df = documents(spark, [" ".join(rng.choices(words, k=n_tokens))])
    with shuffle_writes(spark) as writes:
        train_and_score(docs_df, lit(False), f"file://{tmp_path}/model")
    # With 2-byte ids, the shuffle bytes per token are 5 + 7 for counting, 4 for bigram lookups,
    # 2 + 2 for the responses and 2 + 2 for the text itself. Trigram lookups would add 6 more.
    assert 0 < sum(write.size for write in writes) < 26 * n_tokens


def test_rows_per_shuffle_stage_scale_linearly_with_block_count(spark, monkeypatch):
    shuffle_row_counts = []
    original_map_groups = parcels.map_groups

    def spy_map_groups(df, *args):
        shuffle_row_counts.append(df.count())
        return original_map_groups(df, *args)

    def send_to_all_shards(block):
        return np.arange(500), encode_varints(np.ones((500, 1), int), np.arange(501))

    def sum_received(shard, payload):
        return {"received": [decode_varints(payload, 1)[0].sum()]}

    monkeypatch.setattr(parcels, "map_groups", spy_map_groups)
    exchange = ShuffleExchange(blocks=500, shards=500, lanes=1, fan_out=8)
    blocks_df = spark.range(500).toDF("block")
    assert (
        collect_sorted_tuples(
            exchange.gather(
                blocks_df, send_to_all_shards, None, sum_received, "received long"
            )
        )
        == [(500,)] * 500
    )
    assert len(shuffle_row_counts) == 3 and max(shuffle_row_counts) <= 1.1 * 500 * 8


def test_quantization_covers_rarest_ngram_probability():
    order = NgramOrder(3, 10**14, 0.9, 1, [], [], [])
    assert order.decode(order.encode(np.array([1, 1e-15]))) == pytest.approx(
        [1, 1e-15], 1e-6, 0
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []), discounts=[0.5])
    scored = collect_sorted_by_doc_id(
        score_texts(documents(spark, ["two words"]), model)
    )
    assert scored == [
        {"doc_id": 0, "n_tokens": 3, "n_known": 0, "base_score": 0, "score": 0}
    ]
    assert score_texts(documents(spark, []), model).count() == 0


def test_language_model_scores_match_reference_on_sample_data(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in stored(data_dir / "sf0.001", "documents")
    }
    held_out = {doc_id: crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    reference = ReferenceNgramModel(
        [texts[doc_id] for doc_id in texts if not held_out[doc_id]], DISCOUNTS
    )
    scored = index_by_id(
        language_model_scores(spark, data_dir / "sf0.001").drop("perplexity")
    )
    for doc_id, text in texts.items():
        expected_metadata = {
            "doc_id": doc_id,
            "held_out": held_out[doc_id],
            "train_tokens": reference.totals[()],
        }
        assert scored[doc_id] == expected_metadata | reference.scores(text)


@pytest.mark.parametrize("largest", [0, 3, 1000, 10**6, 2**62])
@pytest.mark.parametrize("count", [1, 2, 500])
def test_elias_fano_round_trips_values_and_finds_successors(largest, count):
    rng = np.random.default_rng(count)
    values = np.sort(
        rng.integers(0, largest, count, endpoint=True) >> rng.integers(0, 9, count)
    )
    encoded = EliasFano.encode(values)
    sequence = EliasFano(np.frombuffer(encoded, np.uint8))
    targets = np.concatenate([values, values + 1, rng.integers(0, largest + 9, 200)])
    indices, is_exact_match = sequence.successor(targets)
    assert sequence[np.arange(count)].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()
    assert len(encoded) <= 80 + count * (3 + np.log2(max(largest / count, 1))) / 8


def test_trie_finds_only_stored_rows_and_their_prefixes():
    rng = np.random.default_rng(2)
    queries = rng.choice([0, 1, 2, 3, 9, 500, 2**40], (2000, 3))
    rows = np.unique(queries[:60], axis=0)
    for depth, nodes in enumerate(
        Trie(np.frombuffer(Trie.encode(rows), np.uint8)).find(queries), 1
    ):
        node_by_prefix = {
            tuple(row): n for n, row in enumerate(np.unique(rows[:, :depth], axis=0))
        }
        assert nodes.tolist() == [
            node_by_prefix.get(tuple(row), -1) for row in queries[:, :depth]
        ]


@pytest.mark.parametrize("bits", [0, 7, 8, 15, 28, 29, 63])
def test_varints_round_trip_at_any_bit_width(bits):
    rows = (np.full((40, 2), 2**bits - 1) >> np.arange(80).reshape(40, 2) % 64)[::-1]
    decoded, offsets = decode_varints(encode_varints(rows, np.array([0, 0, 3, 40])), 2)
    assert decoded.tolist() == rows.tolist() and offsets.tolist() == [0, 0, 3, 40]
