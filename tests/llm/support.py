"""Synthetic texts, edge-case rows and reference implementations for the operator tests."""

import random
import re

import pyarrow as pa

from tests.support import collect_dicts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two",
    "one  TWO\n",
    "Ünï cödé É 漢字 😀\x00 end",
    "x" * 5000,
    "la " * 700,
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return WORD_PATTERN.findall(
        (text or "").encode().lower().decode() if lower else text or ""
    )


def word_shingles(words: list[str], shingle_size: int) -> set[tuple]:
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words with few duplicates."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def documents(spark, rows, **extra):
    """Build a DataFrame from texts (ids from 0) or (doc_id, text) pairs, plus constant columns."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{name: pa.repeat(value, len(pairs)) for name, value in extra.items()},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_sorted_by_doc_id(df) -> list[dict]:
    return sorted(
        collect_dicts(df), key=lambda row: (row["doc_id"] is not None, row["doc_id"])
    )


def reference_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
