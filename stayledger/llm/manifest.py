"""Merkle manifest of a dataset: a root digest covering all rows, with an inclusion proof per row.

Every row is a leaf. The leaves of each source form a tree whose root is that source's *subroot*,
and the subroots form a second tree whose root is the dataset *root*. Changing one source therefore
leaves the other subroots unchanged. Digests are SHA-256 in lowercase hex, and a parent's digest is
the hash of its children's concatenated digests.

Each level is built with a self-join on computed sibling indices, so no group is ever larger than
one node's children, regardless of the size of the source.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    substr,
    when,
)

from stayledger.functions.columns import first_matching_condition, is_true
from stayledger.llm.scratch import Scratch, checkpoint_result, write_table
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import new_scratch_dir
from stayledger.plans.merges import union_all
from stayledger.plans.ordered import Ordered, row_position, with_window_measures
from stayledger.sources.folders import Folder

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_ARITY = 16
MAX_ARITY = 1024

_DIGEST_LENGTH = 64
_NODE_SCHEMA = "source string, index long, digest string"
_PROOF_TYPE = "array<struct<before string, after string>>"


@dataclass(frozen=True)
class Manifest:
    """Metadata for the Merkle trees stored under ``path``. ``root`` is None for an empty dataset.

    The directory contains the ``leaves`` and ``subroots`` tables, plus one table per tree level.
    ``levels`` is the number of levels above the leaves in the largest source's tree.
    """

    path: str
    fields: tuple[str, ...]
    arity: int
    levels: int
    root: str | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        metadata = json.loads(Folder(spark, path).read_text("manifest.json"))
        return cls(**{**metadata, "path": path, "fields": tuple(metadata["fields"])})


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash a row's fields, serializing each as ``<byte length>:<text>``, or as ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and its proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
    arity: int = DEFAULT_ARITY,
) -> Manifest:
    """Hash the ``fields`` of every row and write the Merkle trees to a new directory.

    Within a ``source``, leaves are sorted by ``doc_id`` and then by digest. Subroots are sorted by
    source. Both sorts are ascending with nulls first. At each level, every ``arity`` consecutive
    nodes share a parent, as does any smaller final group, until only the tree's root remains.

    Texts are hashed in full, and empty values hash differently from nulls. Duplicate rows each get
    their own leaf. Other columns are ignored. ``path`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    if not 2 <= arity <= MAX_ARITY:
        raise ValueError(f"need 2 <= arity <= {MAX_ARITY}")
    spark = docs.sparkSession
    path = path or new_scratch_dir(spark)
    with Scratch(spark) as scratch:
        hashed = scratch.store(_hash_rows(docs, fields))
        ordered = Ordered.of(
            hashed, ["source"], ["doc_id", "digest", "row"], least_rows=1
        )
        leaves = write_table(_add_node_index(ordered).drop("row"), f"{path}/leaves")
        subroots, source_levels = _build_tree_levels(leaves, arity, f"{path}/sources")

        # The subroots are the leaves of the top-level tree, which uses an empty source name.
        subroots = _add_node_index(Ordered.of(subroots, [], ["source"]))
        subroots = scratch.store(
            subroots.withColumns({"of": col("source"), "source": lit("")})
        )
        root_df, root_levels = _build_tree_levels(subroots, arity, f"{path}/root")
        root = root_df.agg(F.min("digest")).first()[0]
        root_df = root_df.withColumn("proof", array().cast(_PROOF_TYPE))
        with_proofs = _descend(subroots, root_df, arity, f"{path}/root", root_levels)
        output_cols = col("of").alias("source"), "digest", "level", "proof"
        write_table(with_proofs.select(*output_cols), f"{path}/subroots")
    manifest = Manifest(path, tuple(fields), arity, source_levels, root)
    Folder(spark, path).create_text("manifest.json", json.dumps(asdict(manifest)))
    return manifest


def build_inclusion_proofs(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    A proof has one step per level from the leaf to the root. Each step holds the concatenated
    digests of the siblings ``before`` and ``after`` the node.
    """
    return _attach_proofs(_read_leaves(spark, manifest), manifest)


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify rows against a manifest; return proofs with ``folded_root``, ``verified``, ``status``.

    Each row is rehashed and combined with the proof for its ``doc_id``. It is ``verified`` if the
    result matches the root. The status is ``intact``, ``changed``, ``missing`` (a leaf with no row)
    or ``added`` (a row with no leaf). Rows that share an id, including null, are matched to that
    id's leaves in digest order, so a change to one of them may be reported on another.
    """
    key_cols = ["doc_id", "copy"]

    def add_join_key(df: DataFrame, *tiebreakers: str) -> DataFrame:
        numbered = with_window_measures(
            df, ["doc_id"], ["digest", *tiebreakers], copy=row_position()
        )
        return numbered.withColumn("pair", struct(*key_cols)).drop(*key_cols)

    expected = add_join_key(
        _read_leaves(docs.sparkSession, manifest), "source", "index"
    )
    actual = add_join_key(checkpoint_result(_hash_rows(docs, manifest.fields)), "row")
    actual = actual.select("pair", struct("source", "digest").alias("found"))
    source = when(col("index").isNull(), col("found.source")).otherwise(col("source"))
    joined = expected.join(actual, "pair", "full").withColumns(
        {"doc_id": col("pair.doc_id"), "source": source}
    )
    status = first_matching_condition(
        {
            "added": col("leaf").isNull(),
            "missing": col("found").isNull(),
            "intact": col("verified"),
            "changed": lit(True),
        }
    )
    return (
        _attach_proofs(joined, manifest, "found")
        .withColumn("folded_root", compute_root_from_proof("found.digest", "proof"))
        .withColumn("verified", is_true(col("folded_root") == col("root")))
        .withColumn("status", status)
        .drop("found")
    )


def diff_manifests(spark: SparkSession, old: Manifest, new: Manifest) -> DataFrame:
    """Compare two versions of a dataset using only their manifests, without reading any text.

    Returns one row per ``doc_id`` and ``source`` that differs, with the number of leaves ``lost``
    and ``gained``. The ``status`` is ``missing`` if leaves were only lost, ``added`` if they were
    only gained, and ``changed`` otherwise. A row that moves between sources is therefore missing
    from one and added to the other. Null ids and sources are treated as ordinary values, and
    duplicate rows are counted individually.

    Sources with the same subroot in both manifests are skipped.
    """
    if old.fields != new.fields:
        raise ValueError("the manifests hash different fields")
    subroots = [
        _read_subroots(spark, manifest).select("source", "digest")
        for manifest in (old, new)
    ]
    unchanged_sources = subroots[0].intersect(subroots[1]).select("source")
    leaves = union_all(
        _read_leaves(spark, old).withColumn("net", lit(-1)),
        _read_leaves(spark, new).withColumn("net", lit(1)),
    )
    lost, gained = (F.sum(greatest(sign * col("net"), lit(0))) for sign in (-1, 1))
    status = first_matching_condition(
        {"missing": col("gained") == 0, "added": col("lost") == 0, "changed": lit(True)}
    )
    return (
        lookup(leaves, unchanged_sources, "source", "left_anti")
        .groupBy("doc_id", "source", "digest")
        .agg(F.sum("net").alias("net"))
        .where(col("net") != 0)
        .groupBy("doc_id", "source")
        .agg(lost.alias("lost"), gained.alias("gained"))
        .withColumn("status", status)
    )


def _hash_rows(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Hash each row. ``row`` distinguishes duplicates; materialize the result to keep it stable."""
    return docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        leaf_digest(fields).alias("digest"),
        monotonically_increasing_id().alias("row"),
    )


def _add_node_index(nodes: Ordered) -> DataFrame:
    return nodes.scan(index=row_position()).rows.withColumn("index", col("index") - 1)


def _build_tree_levels(
    leaves: DataFrame, arity: int, path: str
) -> tuple[DataFrame, int]:
    """Write one table per level. Return each tree's root with its ``level``, and the max level."""
    nodes = leaves.select("source", "index", "digest")
    roots = []
    level = 0
    max_index = nodes.agg(F.max("index")).first()[0] or 0
    while arity**level <= max_index:
        parents = write_table(
            _build_parent_level(nodes, arity), f"{path}/level-{level + 1}"
        )
        level_roots = parents.where(_is_root_level()).withColumn(
            "digest", col("children")
        )
        roots.append(level_roots.withColumn("level", lit(level)))
        nodes = parents.where(~_is_root_level()).drop("children")
        level = level + 1
    roots.append(nodes.withColumn("level", lit(level)))
    return union_all(*roots).select("source", "digest", "level"), level


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Join nodes to their siblings and emit one parent for each node in slot zero.

    Spark pushes the slot filter below the join, so the join has about as many rows as the level.
    """
    index = col("index")
    slot = index % arity
    if arity == 2:
        sibling = index.bitwiseXOR(1)
    else:
        sibling = explode(
            array(*(index - slot + (slot + n) % arity for n in range(1, arity)))
        )
    sibling_df = nodes.toDF("source", "sibling", "sibling_digest")
    siblings = sort_array(collect_list(struct("sibling", "sibling_digest")))
    return (
        lookup(nodes.withColumn("sibling", sibling), sibling_df, ["source", "sibling"])
        .where(slot == 0)
        .groupBy("source", "index", "digest")
        .agg(
            concat("digest", array_join(siblings["sibling_digest"], "")).alias(
                "children"
            )
        )
        .withColumns(
            {"index": expr(f"index div {arity}"), "digest": sha2("children", 256)}
        )
    )


def _is_root_level() -> Column:
    """Check whether a stored row's only child is the sole node on its level, i.e. a tree root."""
    return (col("index") == 0) & (octet_length("children") == _DIGEST_LENGTH)


def _read_leaves(spark: SparkSession, manifest: Manifest) -> DataFrame:
    return spark.read.schema(f"{_NODE_SCHEMA}, doc_id long").parquet(
        f"{manifest.path}/leaves"
    )


def _read_subroots(spark: SparkSession, manifest: Manifest) -> DataFrame:
    reader = spark.read.schema(f"{_NODE_SCHEMA}, level int, proof {_PROOF_TYPE}")
    return reader.parquet(f"{manifest.path}/subroots")


def _attach_proofs(
    leaves: DataFrame, manifest: Manifest, *extra_cols: str
) -> DataFrame:
    subroots = _read_subroots(leaves.sparkSession, manifest)
    with_proofs = _descend(
        leaves, subroots, manifest.arity, f"{manifest.path}/sources", manifest.levels
    )
    return with_proofs.select(
        "doc_id",
        "source",
        col("digest").alias("leaf"),
        col("top").alias("subroot"),
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        *extra_cols,
    )


def _descend(
    leaves: DataFrame, roots: DataFrame, arity: int, path: str, levels: int
) -> DataFrame:
    """Add each leaf's tree root as ``top``, and a ``proof`` that ends with that root's own proof.

    Proofs propagate top-down, so the per-leaf proofs are only built after the last shuffle.
    """
    reader = leaves.sparkSession.read.schema(f"{_NODE_SCHEMA}, children string")
    parents = []
    virtual_parents = roots.withColumns({"index": lit(0), "top": col("digest")})
    virtual_parents = virtual_parents.withColumn("children", lit(None).cast("string"))
    for level in reversed(range(levels + 1)):
        nodes = leaves
        if level:
            nodes = reader.parquet(f"{path}/level-{level}").where(~_is_root_level())
        parents.append(virtual_parents.where(col("level") == level))
        parents = [_propagate_proofs(nodes, union_all(*parents), arity)]
    return parents[0]


def _propagate_proofs(nodes: DataFrame, parents: DataFrame, arity: int) -> DataFrame:
    """Copy each parent's ``top`` and ``proof`` to its children, prepending one step to the proof.

    A parent with null ``children`` is the virtual parent of a root, and adds no step.
    """
    children = col("above.children")
    start = (col("index") % arity * _DIGEST_LENGTH).cast("int")
    before = left(children, start)
    after = substr(children, start + _DIGEST_LENGTH + 1)
    step = struct(before.alias("before"), after.alias("after"))
    extended_proof = when(children.isNotNull(), concat(array(step), "above.proof"))
    parent_struct = struct("children", "proof", "top").alias("above")
    parents = parents.select("source", col("index").alias("parent"), parent_struct)
    return (
        nodes.withColumn("parent", expr(f"index div {arity}"))
        .transform(lookup, parents, ["source", "parent"])
        .withColumns(
            {"proof": coalesce(extended_proof, "above.proof"), "top": col("above.top")}
        )
        .drop("parent", "above")
    )
