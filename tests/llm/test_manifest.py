"""Test Merkle manifests, verification and diffs against a pure-Python reference."""

import random
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import pytest

from stayledger.llm.manifest import (
    DEFAULT_FIELDS,
    Manifest,
    build_manifest,
    diff_manifests,
    build_inclusion_proofs,
    verify,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import collect_dicts, sort_rows, stored, collect_sorted_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    nodes, proofs, span = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def expected_proofs(rows: list[tuple], arity: int) -> list[tuple]:
    sources = [source for (source,) in sort_rows({row[1:2] for row in rows})]
    source_leaves = [
        sort_rows((row[0], compute_leaf_hash(row)) for row in rows if row[1] == src)
        for src in sources
    ]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in leaves], arity)
        for leaves in source_leaves
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return sort_rows(
        (doc_id, source, leaf, subroot, root, proof + subroot_proof)
        for source, leaves, (subroot, proofs), subroot_proof in zip(
            sources, source_leaves, subtrees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(leaves, proofs)
    )


def collect_proofs(spark, manifest: Manifest) -> list[tuple]:
    rows = [
        list(row.values())
        for row in collect_dicts(build_inclusion_proofs(spark, manifest))
    ]
    return sort_rows(
        (*row[:-1], [tuple(step.values()) for step in row[-1]]) for row in rows
    )


def make_rows_by_source_size(*sizes: int) -> list[tuple]:
    names = [None, "", "Z", "a", "é", "\uffff", "😀"]
    sources = [name for name, size in zip(names, sizes) for _ in range(size)]
    ids = random.Random(1).sample(range(-50, 5000), len(sources))
    return [
        (doc_id, source, "en", 6, f"text {doc_id}")
        for doc_id, source in zip(ids, sources)
    ]


@pytest.mark.parametrize(("arity", "largest"), [(2, 9), (3, 28), (16, 257)])
def test_trees_and_proofs_match_reference(spark, like_a_cluster, arity, largest):
    rows = make_rows_by_source_size(2, 1, largest, arity, arity + 1, 1, 3)
    docs_df = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs_df, arity=arity)
    expected = expected_proofs(rows, arity)
    assert (
        collect_proofs(spark, manifest) == expected and manifest.root == expected[0][4]
    )


def test_edge_case_rows_are_hashed_and_verified(spark):
    rows = [
        (i, "a", None, None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 10**6, "-"])
    ]
    rows += [(3, "a", "en", 1, "same id"), rows[4], (None,) * 5, (None,) * 5]
    docs_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS index", "2 AS digest", "3 row"
    )
    manifest = build_manifest(docs_df, arity=4)
    assert collect_proofs(spark, manifest) == expected_proofs(rows, 4)
    assert collect_sorted_tuples(
        verify(docs_df.repartition(3), manifest), "status"
    ) == [("intact",)] * len(rows)


def test_verify_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(i, f"s{i % 2}", "en", 4, "Text") for i in range(40)]
    build_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    edited_rows = [
        (0, "s0", "en", 4, "text"),
        (1, "s0", "en", 4, "Text"),
        (2, "s0", None, 4, "Text"),
    ]
    current_rows = [*edited_rows, *rows[4:], rows[5], (99, "new", "en", 4, "Text")]
    result_df = verify(spark.createDataFrame(current_rows, SCHEMA), manifest)
    actual = collect_sorted_tuples(result_df, "doc_id", "source", "status", "verified")
    assert [row[:3] for row in actual if not row[3]] == [
        (0, "s0", "changed"),
        (1, "s1", "changed"),
        (2, "s0", "changed"),
        (3, "s1", "missing"),
        (5, "s1", "added"),
        (99, "new", "added"),
    ]
    assert [row[0] for row in actual if row[3]] == list(range(4, 40))
    root_after_first_edit = expected_proofs(
        [edited_rows[0], *rows[1:]], manifest.arity
    )[0][4]
    assert collect_sorted_tuples(result_df.where("doc_id = 0"), "folded_root") == [
        (root_after_first_edit,)
    ]


def test_diff_matches_multiset_difference(spark, like_a_cluster):
    rng = random.Random(3)
    ids = [None, *range(8)]
    sources = [None, "a"]
    texts = [None, "", "x"]
    unchanged_rows = [(i, "steady", "en", 1, "x") for i in range(5)]
    before, after = (
        unchanged_rows
        + [
            (*map(rng.choice, (ids, sources)), "en", 1, rng.choice(texts))
            for _ in range(30)
        ]
        for _ in range(2)
    )
    after.append((1, "new", "en", 1, "x"))
    removed, added = (
        Counter(row[:2] for row in (Counter(left) - Counter(right)).elements())
        for left, right in [(before, after), (after, before)]
    )
    status = {(True, False): "missing", (False, True): "added", (True, True): "changed"}
    expected = sort_rows(
        (*key, removed[key], added[key], status[key in removed, key in added])
        for key in removed | added
    )
    assert {row[-1] for row in expected} == set(status.values())

    old, new = (
        build_manifest(spark.createDataFrame(rows, SCHEMA)) for rows in (before, after)
    )
    assert collect_sorted_tuples(diff_manifests(spark, old, new)) == expected
    assert diff_manifests(spark, old, old).isEmpty()
    with pytest.raises(ValueError, match="fields"):
        diff_manifests(spark, old, replace(new, fields=("text",)))


def test_single_row_and_empty_manifests(spark):
    row = (1, "a", "en", 1, "x")
    single_df = spark.createDataFrame([row], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    single_manifest = build_manifest(single_df)
    empty_manifest = build_manifest(empty_df)
    assert collect_sorted_tuples(
        verify(single_df, single_manifest), "root", "proof", "verified"
    ) == [(compute_leaf_hash(row), [], True)]
    assert empty_manifest.root is None and verify(empty_df, empty_manifest).count() == 0
    assert collect_sorted_tuples(verify(single_df, empty_manifest), "status") == [
        ("added",)
    ]
    assert collect_sorted_tuples(
        diff_manifests(spark, single_manifest, empty_manifest)
    ) == [(1, "a", 1, 0, "missing")]
    with pytest.raises(ValueError, match="arity"):
        build_manifest(single_df, arity=1)


def test_sample_data_proofs_match_reference(spark, data_dir):
    rows = [
        tuple(map(doc.get, DEFAULT_FIELDS))
        for doc in stored(data_dir / "sf0.01", "documents")
    ]
    manifest = build_manifest(
        spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))
    )
    assert collect_proofs(spark, manifest) == expected_proofs(rows, manifest.arity)
