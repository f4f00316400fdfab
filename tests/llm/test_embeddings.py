"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm import embeddings
from stayledger.llm.embeddings import cluster_embeddings
from stayledger.llm.images import ImageStore
from stayledger.llm.queries import embedding_dedup
from stayledger.llm.vector_shards import INITIAL_BEAM_WIDTH, Shard
from tests.llm.support import reference_connected_components
from tests.support import stored, collect_sorted_tuples

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")
COLUMN_TYPES = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def table(spark, rows):
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(COLUMN_TYPES)
    }
    return spark.createDataFrame(pa.table(columns, pa.schema(COLUMN_TYPES)))


def unit(vectors) -> np.ndarray:
    vectors = np.array(vectors, np.float32).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    component_ids = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (key, n - 1, component_ids[key], key == component_ids[key])
        for key, n in zip(ids, adjacency.sum(1))
    )


@pytest.mark.parametrize("shard_size", [150, 16_384])
def test_clusters_match_brute_force(spark, like_a_cluster, shard_size):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(500, 24))
    clusters = [
        base[n] + rng.normal(0, noise, (90, 24))
        for n, noise in enumerate([0, 0.05, 0.3])
    ]
    near_duplicates = base[10:110] + rng.normal(size=(100, 24)) * 0.38
    chain = base[5] + np.cumsum(rng.normal(size=(60, 24)) * 0.3, axis=0)
    vectors = np.concatenate(
        [base, *clusters, near_duplicates, chain, base[:20] * 1e-20]
    )
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    rows = list(zip(rng.permutation(len(vectors)) - 99, vectors.tolist(), labels))
    result_df = cluster_embeddings(table(spark, rows), shard_size=shard_size)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_dedup(rows)
    assert result_df.where("recall < 0.99").isEmpty()


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    singletons = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1, 0], None),
        (31, [1, 0], None),
        (32, [1, 0], 1),
        (33, [1, 0, 0], 0),
    ]
    linked = [
        (2, [1, 0], 0),
        (2, [1, 0], 0),
        (1, [3e38, 1e37], 0),
        (40, [2], 0),
        (41, [5], 0),
    ]
    df = table(spark, [(None, [1, 0], 0), *linked, *singletons]).selectExpr(
        "*", "1 AS kept", "2 cell"
    )
    expected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert collect_sorted_tuples(cluster_embeddings(df), *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *expected,
    ]
    assert cluster_embeddings(table(spark, [])).count() == 0


def test_similarity_threshold_is_inclusive(spark):
    df = table(spark, [(1, [1, 0, 0, 0], 0), (2, [1, 1, 1, 1], 0)])
    assert collect_sorted_tuples(cluster_embeddings(df, 0.5), "n_links") == [(1,), (1,)]
    assert collect_sorted_tuples(
        cluster_embeddings(df, np.nextafter(0.5, 1)), "n_links"
    ) == [(0,), (0,)]


def test_shard_pairs_are_shuffled_without_vectors(spark, monkeypatch):
    shuffle_stats = []
    original_map_groups = embeddings.map_groups

    def spy_map_groups(df, *args):
        result_df = original_map_groups(df, *args)
        shuffle_stats.append((df.toArrow().nbytes, result_df.count()))
        return result_df

    monkeypatch.setattr(embeddings, "map_groups", spy_map_groups)
    vectors = np.random.default_rng(3).normal(size=(400, 64)).tolist()
    cluster_embeddings(
        table(spark, [(*row, 0) for row in enumerate(vectors)]), shard_size=50
    )
    (sharding_bytes, num_shards), (pairing_bytes, num_result_rows) = shuffle_stats
    assert (
        num_shards == 8
        and pairing_bytes < sharding_bytes / 10
        and num_result_rows == 400 + 8 * 7
    )


def test_image_store_falls_back_to_inline_bytes_for_unsupported_filesystem():
    store = ImageStore.at("unheard-of://host/folder")
    assert store.folder is None and bytes(store.get(store.put(b"image"))) == b"image"


def test_beam_width_grows_until_target_recall_is_met():
    rng = np.random.default_rng(2)
    index_vectors = unit(rng.normal(size=(5000, 256)))
    query_vectors = unit(index_vectors[:500] + 0.37 * unit(rng.normal(size=(500, 256))))
    index_shard, query_shard = (
        Shard(np.arange(len(v)), np.ones(len(v)), v, 0.93)
        for v in (index_vectors, query_vectors)
    )
    hits, beam_width, measured_recall = index_shard.search(
        query_shard, 0.93, recall=0.99
    )
    assert beam_width > INITIAL_BEAM_WIDTH and measured_recall >= 0.99
    assert np.unpackbits(hits, axis=1).diagonal().mean() >= 0.97


def test_embedding_dedup_matches_brute_force_on_sample_data(spark, data_dir):
    rows = [
        tuple(row[name] for name in COLUMN_TYPES)
        for row in stored(data_dir / "sf0.1", "embeddings")
    ]
    assert collect_sorted_tuples(
        embedding_dedup(spark, data_dir / "sf0.1"), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)
