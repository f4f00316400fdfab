"""Test end to end that each pipeline stage applies its filter and retains clean documents."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from stayledger.llm.queries import EOS_TOKEN_ID, WORD_TOKENIZER
from stayledger.llm.segments import read_tokenizer
from tests.llm.support import apply_random_edits, random_words
from tests.support import collect_sorted_tuples

PLACEMENT_COLUMNS = ("doc_id", "piece", "sequence_id", "offset", "length")


def write_corpus(dataset_dir, texts, toxic_texts):
    """Write documents and labels, with extra columns whose names collide with the operators'."""
    ids = pa.array(range(len(texts)), pa.int64())
    columns = {"doc_id": ids, "text": pa.array(texts, pa.string())}
    columns |= {name: pa.nulls(len(texts), pa.string()) for name in ("lang", "source")}
    columns["n_chars"] = pa.array(
        [text and len(text) or None for text in texts], pa.int64()
    )
    columns |= {name: ids for name in ("score", "kept", "version", "spans", "length")}
    docs = pa.table(columns)
    pq.write_table(
        pa.concat_tables([docs, docs[:1]]), dataset_dir / "documents.parquet"
    )
    labels = pa.array([int(text in toxic_texts) for text in texts], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": labels}), dataset_dir / "labels.parquet"
    )
    return docs.column_names


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(1)
    words = [random_words(rng, rng.randint(100, 200)) for _ in range(200)] + [
        random_words(rng, 60_000)
    ]
    clean = list(map(" ".join, words))
    # "quaxjowl" is a made-up toxic term for this test.
    toxic = [
        " ".join([*random_words(rng, 80), "quaxjowl", "quaxjowl"]) for _ in range(40)
    ]
    low_quality = [
        None,
        "",
        " \n",
        "Too short",
        clean[0].replace(" ", " | "),
        f"{clean[4]}\n" * 9,
    ]
    duplicates = [clean[1], " ".join(apply_random_edits(rng, words[2], 1))]
    prefix = " ".join(random_words(rng, 70))
    suffix = " ".join(random_words(rng, 70))
    partial_duplicate = f"{prefix} {' '.join(words[3][20:80])} {suffix}"
    texts = [*clean, *toxic, *low_quality, *duplicates, partial_duplicate]
    columns = write_corpus(tmp_path, texts, toxic)

    packed_df = run(spark, str(tmp_path), str(tmp_path / "out"))
    expected = {
        "toxicity": [clean[0], *clean, *low_quality, *duplicates, partial_duplicate],
        "quality_rules": [clean[0], *clean, *duplicates, partial_duplicate],
        "minhash_dedup": [*clean, partial_duplicate],
        "substring_dedup": [*clean, f"{prefix} {suffix}"],
    }
    for stage_name, _ in STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert (
            stage_df.columns == columns and stage_df.where("spans != doc_id").isEmpty()
        )
        assert [
            text for _, text in collect_sorted_tuples(stage_df, "doc_id", "text")
        ] == expected[stage_name]
        assert stage_df.where("n_chars != length(text)").isEmpty()
    assert collect_sorted_tuples(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(stage_df, "doc_id")

    sequences_df = spark.read.parquet(str(tmp_path / "out/sequences"))
    ids_by_sequence = dict(collect_sorted_tuples(sequences_df, "sequence_id", "ids"))
    ids_by_doc = {}
    for doc_id, _, sequence_id, offset, length in collect_sorted_tuples(
        packed_df, *PLACEMENT_COLUMNS
    ):
        ids = np.frombuffer(ids_by_sequence[sequence_id], "<u4")[
            offset : offset + length
        ]
        ids_by_doc.setdefault(doc_id, []).extend(ids.tolist())
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    assert ids_by_doc == {
        doc_id: [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for doc_id, text in collect_sorted_tuples(stage_df, "doc_id", "text")
    }


def test_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert run(spark, str(tmp_path)).count() == 0
