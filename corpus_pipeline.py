"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Every stage processes
full texts of any length and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stayledger.llm.minhash import drop_near_duplicates
from stayledger.llm.packing import build_sequences
from stayledger.llm.quality import filter_low_quality
from stayledger.llm.queries import (
    NUM_SHARDS,
    pack_documents,
    read_table,
    train_toxicity_model,
)
from stayledger.llm.scratch import Scratch, write_table
from stayledger.llm.sharding import write_shards
from stayledger.llm.substrings import deduplicate_substrings
from stayledger.llm.toxicity import filter_toxic
from stayledger.plans.lineage import new_scratch_dir


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    A score of exactly 0.5 counts as toxic. Null texts are scored as empty strings, and duplicate
    rows get the same score.
    """
    return filter_toxic(docs, train_toxicity_model(docs, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or contain too many symbols.

    Null and empty texts count as too short. A text exactly at a threshold is kept, and duplicate
    rows get the same result.
    """
    return filter_low_quality(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Documents match when they share at least 80% of their five-word shingles. Duplicate rows
    collapse to one. Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50 words or more that appear in an earlier document.

    Documents are ordered by id, so rows with equal or null ids are not deduplicated against each
    other. ``n_chars`` is recomputed, and is null for a null text.
    """
    deduped_df = deduplicate_substrings(docs, least_words=50)
    return deduped_df.withColumn("n_chars", length("text").cast("long")).to(
        docs.schema.toNullable()
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, keep_ids: bool = False
) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence.

    Long texts are split into multiple chunks, and a null text yields only the end-of-text token.
    Duplicate rows are packed separately.
    """
    return pack_documents(docs, keep_ids)


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality_rules", filter_quality),
    ("minhash_dedup", dedup_documents),
    ("substring_dedup", dedup_substrings),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Returns the chunk positions. With a ``target``, each stage's output is kept in a new
    subdirectory named after the stage, and the packed token ids are written to ``sequences`` as
    training-ready shards. Otherwise only the positions are kept, under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (pack_name, pack_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in filter_stages:
            docs = write_table(
                stage(spark, docs, sf_dir), f"{target or scratch.location}/{name}"
            )
        packed_df = pack_stage(spark, docs, sf_dir, keep_ids=bool(target))
        packed_df = write_table(
            packed_df, f"{target or new_scratch_dir(spark)}/{pack_name}"
        )
    if target:
        write_shards(
            build_sequences(packed_df),
            f"{target}/sequences",
            NUM_SHARDS,
            key=["sequence_id"],
        )
    return packed_df.drop("ids")
