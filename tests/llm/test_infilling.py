"""Test fill-in-the-middle (FIM) against list slicing, and skip lists against prefix sums."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from stayledger.llm.infilling import (
    FimSentinels,
    apply_fill_in_middle,
    restore_original_text,
)
from stayledger.llm.queries import infilling_round_trip
from stayledger.llm.skip_list import SkipLists
from stayledger.registry import load_reference_sql
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_tuples,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[\x20\x09-\x0D]+",
    "character": r"(?s).",
}
RESULT_COLUMNS = (
    "doc_id",
    "n",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "restored",
)


def expected_infilling_row(doc_id, text, unit: str, seed: int, percent: int) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if draws[3] % 100 < 50 else "psm"
    parts = {"p": f"<P>{prefix}", "s": f"<S>{suffix}", "m": f"<M>{middle}"}
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(parts.get, form)),
        text,
    )


@pytest.mark.parametrize(
    ("unit", "percent"), [("line", 100), ("word", 70), ("character", 100)]
)
def test_fim_splits_match_reference_and_round_trip(spark, unit, percent):
    rng = random.Random(1)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        " ",
        "word",
        "é",
        "漢",
        "😀",
        "\u2028",
        "<",
        ">",
        "P>",
        "<M",
        "S",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "\n", "a<S>b\n", "lïne\n" * 400_000]
    rows = [
        *enumerate(texts),
        (None, "a\nb\nc"),
        (None, "a\nb\nc"),
        (-(2**63), "a\nb"),
        (7, "a\n"),
    ]
    docs_df = documents(
        spark, rows, n="mine", form="mine", output=1, restored=2, other="kept"
    )
    result_df = restore_original_text(
        apply_fill_in_middle(docs_df, unit, seed=3, percent=percent)
    )
    expected = sort_rows(expected_infilling_row(*row, unit, 3, percent) for row in rows)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)
    assert sorted(result_df.columns) == sorted([*RESULT_COLUMNS, "text", "other"])


def test_supports_custom_sentinels_and_empty_input(spark):
    sentinels = FimSentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs_df = documents(spark, ["<P>\nis text here\n", "<|fim_middle|>\nis not"])
    result_df = restore_original_text(
        apply_fill_in_middle(docs_df, suffix_first_percent=0, markers=sentinels),
        sentinels,
    )
    assert collect_sorted_tuples(
        result_df.where("restored = text"), "doc_id", "form"
    ) == [(0, "psm"), (1, "plain")]
    assert (
        restore_original_text(apply_fill_in_middle(documents(spark, []))).count() == 0
    )


@pytest.mark.parametrize(
    "markers", [("", "b", "c"), ("a", "a", "c"), ("ab", "bc", "d"), ("||",)]
)
def test_rejects_ambiguous_sentinels(spark, markers):
    with pytest.raises(ValueError, match="no marker may"):
        apply_fill_in_middle(documents(spark, []), markers=FimSentinels(*markers))


def test_skip_list_returns_prefix_sum_at_every_rank():
    rng = np.random.default_rng(2)
    counts = np.array([0, 1, 700, 0, 5, 64, 0])
    widths_per_text = [rng.integers(1, 90, count) for count in counts]
    skip_lists = SkipLists(np.concatenate(widths_per_text), counts)
    assert len(skip_lists.lanes) == 5 and len(skip_lists.lanes[-1].units) < 3 * len(
        counts
    )
    for rank in range(701):
        actual = skip_lists.points_before(np.minimum(rank, counts))
        assert actual.tolist() == [widths[:rank].sum() for widths in widths_per_text]


def test_infilling_round_trip_is_single_pass_and_matches_sql_on_sample_data(
    spark, data_dir
):
    result_df = infilling_round_trip(spark, data_dir / "sf0.01")
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("run(") == 1
    )
    assert_matches_sql(
        result_df, data_dir / "sf0.01", load_reference_sql(infilling_round_trip)
    )
