"""Queries that run each operator on a folder of input tables with production settings.

The folder contains ``documents.parquet`` (doc_id, text, source), ``embeddings.parquet`` (vec_id,
embedding, label) and ``labels.parquet`` (doc_id, toxic). Tokenizers are read from
``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from stayledger.llm import bpe, packing
from stayledger.llm.embeddings import cluster_embeddings
from stayledger.llm.infilling import apply_fill_in_middle, restore_original_text
from stayledger.llm.language_model import train_and_score
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.minhash import find_near_duplicates
from stayledger.llm.mixing import MixConfig, plan_mix, count_sampled_tokens
from stayledger.llm.quality import measure_quality
from stayledger.llm.scratch import Scratch
from stayledger.llm.segments import read_tokenizer
from stayledger.llm.sharding import assign_shards
from stayledger.llm.substrings import remove_duplicate_spans
from stayledger.llm.subwords import SubwordModel
from stayledger.llm.toxicity import fit_toxicity, score_toxicity
from stayledger.plans.ordered import row_position, with_window_measures

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
NUM_SHARDS = 64


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate content from earlier documents."""
    return remove_duplicate_spans(_texts(spark, folder))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), threshold=0.93)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each text, with the location and coverage of each match."""
    return scan_licenses(_texts(spark, folder)).drop("text")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _texts(spark, folder), read_tokenizer(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over three-word shingles."""
    return find_near_duplicates(_texts(spark, folder), width=3, threshold=0.85)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's repetition metrics and whether it passes the quality rules."""
    return measure_quality(_texts(spark, folder)).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's toxicity using a model trained with a 20% holdout."""
    docs = _texts(spark, folder)
    scored = score_toxicity(docs, train_toxicity_model(docs, folder))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(_texts(spark, folder))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log probability under a trigram model trained on six of seven folds."""
    docs = _texts(spark, folder)
    held_out = _is_in_fold(2, of=7)
    with Scratch(spark) as scratch:
        model, scores = train_and_score(docs, held_out, scratch.path("model"))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def infilling_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return line-level fill-in-the-middle splits, with digests of the output and restored text."""
    return restore_original_text(
        apply_fill_in_middle(_texts(spark, folder), unit="line", seed=7)
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2("restored", 256).alias("restored_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, assigning source weights 1, 2 and 3 round-robin."""
    docs = read_table(spark, folder, "documents")
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    ranked_sources = with_window_measures(
        sources, [], ["unnamed", "source"], turn=row_position()
    )
    weights = ranked_sources.select(
        "source", ((col("turn") - 1) % 3 + 1).alias("weight")
    )
    return count_sampled_tokens(
        plan_mix(docs, weights, MixConfig(share=1.0, most_epochs=3))
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, folder: str) -> SubwordModel:
    """Train a toxicity model on the labels in ``folder``, holding out 20% for evaluation."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def pack_documents(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Pack documents with a checksum of each piece's token ids, dropping the ids by default."""
    pieces = packing.split_into_pieces(
        docs, read_tokenizer(WORD_TOKENIZER), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids"))
    return packing.pack(
        checksummed if keep_ids else checksummed.drop("ids"), SEQUENCE_LENGTH
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return _is_in_fold(0, of=5)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
