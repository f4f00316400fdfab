"""Tests for the subword toxicity classifier on held-out labels, misspellings and edge cases."""

import random
from dataclasses import replace
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm.queries import toxicity_scores
from stayledger.llm.subword_training import HEADROOM, TrainingExamples, compute_gradient
from stayledger.llm.subwords import NGRAM_LENGTHS, SubwordBags, SubwordModel
from stayledger.llm.toxicity import filter_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    random_words,
)
from tests.support import index_by_id, stored, collect_sorted_tuples

# These toxic words, and their misspellings below, are synthetic.
TOXIC_WORDS = ["wretchwhack", "quaxjowl", "hoggwhyrm"]


def generate_comment(rng: random.Random, *extra_words: str) -> str:
    words = [*random_words(rng, 60), *extra_words]
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic = [n % 6 == 0 for n in range(600)]
    texts = [
        generate_comment(rng, *rng.choices(TOXIC_WORDS, k=2 * flag)) for flag in toxic
    ]
    label_rows = [
        *enumerate(map(int, toxic)),
        (0, 1),
        (None, 1),
        (1, None),
        (9999, 1),
        (600, 0),
    ]
    return fit_toxicity(
        documents(spark, [*texts, None], toxic=1, label=1), labels(spark, label_rows)
    )


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    rng = random.Random(2)
    misspellings = [
        ("wretchwack", "WRETCHWHACKS!"),
        ("quaxjowwl", "qquaxjowl"),
        ("hogwhyrm",) * 2,
    ]
    texts = [generate_comment(rng, *words) for words in misspellings] + [
        generate_comment(rng) for _ in range(50)
    ]
    texts.append(" ".join(random_words(rng, 150_000) + TOXIC_WORDS * 2000))
    scored = collect_sorted_by_doc_id(score_toxicity(documents(spark, texts), model))
    assert [row["predicted"] for row in scored] == [1] * 3 + [0] * 50 + [1]


def test_learns_hundreds_of_rare_toxic_words(spark):
    rng = random.Random(3)
    toxic_words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 9))) for _ in range(600)
    ]
    toxic = np.arange(17_000) % 4 == 0
    texts = [
        generate_comment(rng, *rng.choices(toxic_words, k=int(flag))) for flag in toxic
    ]
    labels_df = labels(spark, list(enumerate(map(int, toxic[:15_000]))))
    model = fit_toxicity(documents(spark, texts), labels_df)
    train_buckets = np.unique(SubwordBags(pa.array(texts[:15_000])).spellings.columns)
    assert (
        np.array_equal(np.sort(model.buckets), train_buckets)
        and model.embeddings.any(axis=1).all()
    )
    predicted = model.scorer().probabilities(pa.array(texts[15_000:])) >= 0.5
    assert (
        predicted[toxic[15_000:]].mean() >= 0.95
        and predicted[~toxic[15_000:]].mean() <= 0.002
    )


def get_subword_buckets(text: str) -> list[int]:
    word_buckets = (
        SubwordBags(pa.array([word])).spellings.columns for word in text.split()
    )
    return [bucket for buckets in word_buckets for bucket in buckets]


def reference_probabilities(
    model: SubwordModel, text: str, margin: float = 0
) -> np.ndarray:
    """Compute both class probabilities from the mean subword embedding in double precision."""
    bag = get_subword_buckets(text)
    vectors = dict(zip(model.buckets, model.embeddings.astype(float)))
    mean = sum(vectors.get(bucket, 0) for bucket in bag) / len(bag)
    exp_logits = np.exp(model.weights @ (100 * mean) + model.bias - [0, margin])
    return exp_logits / exp_logits.sum()


def test_scores_match_softmax_of_mean_embedding(model):
    text = "Quaxjowl, ÉCOLE école! " + "ba " * 150
    padded = [" quaxjowl ", " école ", " école ", *[" ba "] * 150]
    ngrams = [
        w[i : i + n]
        for w in padded
        for n in NGRAM_LENGTHS
        for i in range(len(w) - n + 1)
    ]
    assert (len(set(get_subword_buckets(text))), len(get_subword_buckets(text))) == (
        len(set(ngrams)),
        len(ngrams),
    )
    actual = model.scorer().probabilities(pa.array([text]))
    assert actual == pytest.approx(reference_probabilities(model, text)[1:], rel=1e-4)


def test_gradient_matches_finite_differences():
    texts = ["ab abc ab", "abc b", "école ab", "b b b b b b"]
    toxic = [1, 0, 1, 0]
    batch = pa.record_batch({"text": texts, "label": toxic})
    rng = np.random.default_rng(4)
    examples = TrainingExamples([batch[:1], batch[1:]])
    shapes = {"embeddings": (len(examples.buckets), 3), "weights": (2, 3), "bias": 2}
    model = SubwordModel(
        examples.buckets, *(rng.normal(0, 0.1, shape) for shape in shapes.values())
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = replace(model, **{name: getattr(model, name) + delta})
        likelihoods = [
            reference_probabilities(perturbed, text, HEADROOM * flag)[flag]
            for text, flag in zip(texts, toxic)
        ]
        return -np.log(likelihoods) @ examples.influence

    bucket_grads, *other_grads = compute_gradient(model, examples)
    for name, gradient in zip(
        shapes, [np.outer(bucket_grads, np.diff(model.weights, axis=0)), *other_grads]
    ):
        delta = rng.normal(0, 1e-5, shapes[name])
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(central_diff, rel=1e-3)


def test_score_at_threshold_is_classified_as_toxic(spark, model):
    zero_bias_model = replace(model, bias=np.zeros(2))
    docs = documents(spark, [""])
    assert collect_sorted_tuples(
        score_toxicity(docs, zero_bias_model), "score", "predicted"
    ) == [(0.5, 1)]
    assert filter_toxic(docs, zero_bias_model).isEmpty()


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, (None, "a"), (None, "a")],
        score="mine",
        predicted="mine",
    )
    scored = collect_sorted_tuples(score_toxicity(docs, model), "score", "predicted")
    assert len(scored) == docs.count() and all(
        0 <= s < 0.5 and not p for s, p in scored
    )
    assert collect_sorted_tuples(filter_toxic(docs, model)) == collect_sorted_tuples(
        docs
    )


@pytest.mark.parametrize(
    ("known", "verdict"), [([], 0), ([(0, 0), (1, 0)], 0), ([(1, 1)], 1)]
)
def test_single_class_or_empty_labels_give_constant_model(spark, known, verdict):
    docs = documents(spark, ["one text", "another"])
    constant_model = fit_toxicity(docs, labels(spark, known))
    assert (
        collect_sorted_tuples(score_toxicity(docs, constant_model), "predicted")
        == [(verdict,)] * 2
    )
    assert score_toxicity(documents(spark, []), constant_model).count() == 0


def test_held_out_accuracy_on_supplied_labels(spark, data_dir):
    scored = index_by_id(toxicity_scores(spark, data_dir / "sf0.1"))
    assert all(
        row["held_out"] == (crc32(b"%d" % key) % 5 == 0) for key, row in scored.items()
    )
    held_out = [
        row
        for row in stored(data_dir / "sf0.1", "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    is_toxic = np.array([row["toxic"] for row in held_out], bool)
    predicted = np.array([scored[row["doc_id"]]["predicted"] for row in held_out], bool)
    assert predicted[is_toxic].mean() >= 0.9 and predicted[~is_toxic].mean() <= 0.01
    # Some low-quality documents are labelled toxic even though no toxic words remain in them.
    is_high_quality = np.array([row["quality"] for row in held_out], bool)
    assert predicted[is_toxic & is_high_quality].mean() >= 0.99
