"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

import pickle
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from stayledger.llm.images import ImageStore
from stayledger.llm.scratch import Scratch
from stayledger.llm.subword_training import TrainingExamples, train
from stayledger.llm.subwords import SubwordModel
from stayledger.llm.tasks import Columns, map_text_partitions, map_column
from stayledger.plans.joins import lookup


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 4,
    epochs: int = 40,
) -> SubwordModel:
    """Train on the full text of up to ``max_examples`` documents with a non-null ``toxic`` label.

    Documents are sampled by a hash of ``doc_id``, and the text is the only feature. A single task
    fits an embedding for every subword in the sample. Texts are deduplicated and count as toxic if
    any of their labels is true. Null text is treated as empty. With no training examples, the model
    classifies every text as non-toxic.
    """

    def train_partition(
        model_store: ImageStore, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        model = train(TrainingExamples(chunks), dimensions, epochs)
        yield {"model": [model_store.put(pickle.dumps(model, pickle.HIGHEST_PROTOCOL))]}

    valid_labels = labels.where(col("toxic").isNotNull() & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels = lookup(doc_labels, docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.store(
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").cast("int").alias("label"))
        )
        sorted_texts = texts.coalesce(1).sortWithinPartitions(xxhash64("text"))
        model_store = ImageStore.at(scratch.path("model"))
        model_df = scratch.store(
            map_text_partitions(
                sorted_texts, partial(train_partition, model_store), "model binary"
            )
        )
        return pickle.loads(model_store.get(model_df.first()["model"]))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score`` >= 0.5).

    Each text is scored independently, without truncation or deduplication. Null texts and texts
    with no words are scored from the model's bias alone. Empty input returns an empty DataFrame.
    """
    score = _score_column(docs, model)
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def filter_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: SubwordModel) -> Column:
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(model.scorer())

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": broadcast_scorer.value.probabilities(texts)}

    return map_column(docs, "text", score_batch, "score double")["score"]
