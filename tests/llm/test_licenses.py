"""Test license scanning on synthetic text and against a brute-force alignment of every template."""

import random
import re
import textwrap
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm.license_templates import LicenseTemplate, standard_templates
from stayledger.llm.licenses import TemplateIndex, banded_alignment, scan_licenses
from stayledger.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_doc_id,
    random_words,
)
from tests.support import stored, collect_sorted_tuples

STANDARD_TEMPLATES = standard_templates()
LICENSE_TEXTS = {t.license: t.text for t in STANDARD_TEMPLATES if t.form == "text"}
LICENSE_NOTICES = {t.license: t.text for t in STANDARD_TEMPLATES if t.form == "notice"}


def collect_license_matches(spark, texts, **options) -> list[list[dict]]:
    scanned_df = scan_licenses(documents(spark, texts), **options)
    return [row["matches"] for row in collect_sorted_by_doc_id(scanned_df)]


def test_identifies_and_locates_every_template(spark):
    rng = random.Random(1)
    padding = [
        (" ".join(random_words(rng, 30)), " ".join(random_words(rng, 9)))
        for _ in STANDARD_TEMPLATES
    ]
    texts = [
        f"{prefix} {t.text}\n{suffix}"
        for t, (prefix, suffix) in zip(STANDARD_TEMPLATES, padding)
    ]
    for template, text, (match,) in zip(
        STANDARD_TEMPLATES, texts, collect_license_matches(spark, texts)
    ):
        assert (match["license"], match["form"], match["coverage"]) == (
            *template[:2],
            1,
        )
        assert (
            text[match["start"] : match["end"]]
            == re.search(r"(?s)\w.*\w", template.text)[0]
        )


def test_edited_partial_and_repeated_notices(spark):
    rng = random.Random(2)
    words = LICENSE_NOTICES["MIT"].split()
    commented = textwrap.indent(
        textwrap.fill(LICENSE_NOTICES["MIT"].upper().replace('"', "”"), 40), " * "
    )
    edited_words = apply_random_edits(
        rng, words[:30] + random_words(rng, 6) + words[33:], 5
    )
    texts = [
        commented,
        " ".join(edited_words),
        " ".join(words[:40]),
        "Released under the Example License.",
        "All rights reserved. " * 3 + "Released under the MIT license",
        " ".join(random_words(rng, 250_000)) + " All rights reserved",
    ]
    complete, edited, partial, unknown, repeated, long = collect_license_matches(
        spark, texts
    )
    assert [(m["license"], m["coverage"]) for m in complete] == [("MIT", 1)]
    assert [m["coverage"] for m in edited] == [pytest.approx(0.91, abs=0.03)]
    assert partial == unknown == []
    assert [m["start"] for m in repeated] == [0, 21, 42, 63]
    assert [m["end"] for m in long] == [len(texts[-1])]
    assert (
        collect_license_matches(spark, texts[2:3], coverage=0.4)[0][0]["coverage"]
        == 40 / 87
    )


def test_real_world_license_file_variants(spark):
    terms = {
        name: text.partition("END OF TERMS")[0] for name, text in LICENSE_TEXTS.items()
    }
    gpl = LICENSE_TEXTS["GPL-3.0"]
    gpl_missing_section = (
        gpl[: gpl.index("10. Automatic")] + gpl[gpl.index("11. Patents") :]
    )
    agpl_like_terms = re.sub(
        r"(?s)13\. Use with.*?14\. Revised", "14. Revised", terms["GPL-3.0"]
    )
    expected = {
        terms["Apache-2.0"]: ["Apache-2.0 text"],
        terms["LGPL-2.0"]: ["LGPL-2.0 text"],
        gpl_missing_section: ["GPL-3.0 text"],
        agpl_like_terms + LICENSE_NOTICES["AGPL-3.0"]: ["AGPL-3.0 notice"],
        LICENSE_TEXTS["LGPL-3.0"] + gpl: ["LGPL-3.0 text", "GPL-3.0 text"],
        f"{LICENSE_TEXTS['MIT']}\n" * 3: ["MIT text"] * 3,
        LICENSE_TEXTS["BSD-3-Clause"].replace("COPYRIGHT HOLDER", "ACME"): [
            "BSD-3-Clause text"
        ],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0 tag"],
        "It is not compatible with the GNU General Public License, version 2.": [],
    }
    actual = collect_license_matches(spark, expected)
    names = [[f"{m['license']} {m['form']}" for m in matches] for matches in actual]
    assert names == list(expected.values())
    for text, (match,) in zip(expected, actual[:3]):
        assert (
            match["end"] - match["start"] > 0.99 * len(text)
            and 0.8 < match["coverage"] < 1
        )


def reference_local_alignment(
    template: list[str], text: list[str]
) -> tuple[int, tuple]:
    """Return the best full-matrix Smith-Waterman score and the matched word positions in `text`."""
    best = (0, ())
    prev_row = [(0, ())] * (len(text) + 1)
    for template_word in template:
        curr_row = [(0, ())]
        for pos, text_word in enumerate(text):
            (score, matched), up, left = prev_row[pos], prev_row[pos + 1], curr_row[-1]
            diagonal = (
                (score + 2, (*matched, pos))
                if template_word == text_word
                else (score - 1, matched)
            )
            candidates = (0, ()), diagonal, (up[0] - 1, up[1]), (left[0] - 1, left[1])
            curr_row.append(max(candidates, key=lambda cell: cell[0]))
        prev_row = curr_row
        best = max([best, *curr_row], key=lambda cell: cell[0])
    return best


def test_edited_notices_match_brute_force_alignment():
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    rng = random.Random(4)
    index = TemplateIndex(STANDARD_TEMPLATES, 0.7)
    match_count = 0
    patterns = [(t, tokenize(t.text)) for t in STANDARD_TEMPLATES]
    for original in [words for _, words in patterns if 30 <= len(words) <= 200] * 4:
        words = apply_random_edits(rng, original, rng.randrange(len(original) // 4))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(4)] = random_words(
                rng, rng.randrange(len(words) // 8)
            )
        words, expected = [*random_words(rng, 9), *words, *random_words(rng, 9)], []
        for template, template_words in (
            p for p in patterns if 0.7 * len(p[1]) <= len(words)
        ):
            score, matched = reference_local_alignment(template_words, words)
            coverage = len(matched) / len(template_words)
            if coverage >= 0.7 and set(tokenize(template.required)) <= {
                words[i] for i in matched
            }:
                span = " ".join(words[matched[0] : matched[-1] + 1])
                expected.append(
                    (-score, -coverage, len(expected), *template[:2], coverage, span)
                )
        text = " ".join(words)
        actual = index.scan(pa.array([text]))["matches"][0].as_py()
        actual = [(*list(m.values())[:3], text[m["start"] : m["end"]]) for m in actual]
        assert actual == [match[3:] for match in sorted(expected)[:1]]
        match_count += len(actual)
    assert match_count > 45


def test_peak_memory_stays_bounded_with_many_index_hits():
    index = TemplateIndex(STANDARD_TEMPLATES, 0.7)
    peak_bytes = []
    phrases = [
        LICENSE_NOTICES["MIT"].split()[:10],
        "the terms of this License".split() * 2,
    ]
    for words in [random_words(random.Random(5), 10), *phrases]:
        text = pa.array(
            [
                f"{' '.join(words * 20_000)} {LICENSE_TEXTS['MIT']} {LICENSE_TEXTS['GPL-3.0']}"
            ]
        )
        tracemalloc.start()
        matches = index.scan(text)["matches"][0].as_py()
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert [(m["license"], m["coverage"]) for m in matches] == [
            ("MIT", 1),
            ("GPL-3.0", 1),
        ]
    assert max(peak_bytes) < 1.5 * peak_bytes[0] < 120e6


def test_ties_resolve_to_first_template(spark):
    tied_templates = [
        LicenseTemplate(name, "statement", "for the house only") for name in ("B", "A")
    ]
    assert (
        collect_license_matches(
            spark, ["For the house only"], templates=tied_templates
        )[0][0]["license"]
        == "B"
    )


def test_edge_case_rows_and_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "statement", "for the eyes of the house only")
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        (None, custom_templates[0].text),
        (None, custom_templates[0].text),
    ]
    result_df = scan_licenses(
        documents(spark, rows, matches="mine", licenses="mine"), custom_templates
    )
    assert (
        collect_sorted_tuples(result_df, "licenses")
        == [([],)] * len(EDGE_CASE_TEXTS) + [(["House"],)] * 2
    )
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Short", "statement", "too short")]
        )


def test_wide_band_alignment_matches_full_matrix_score():
    rng = np.random.default_rng(3)
    for _ in range(100):
        template, text = rng.integers(4, size=12), rng.integers(4, size=20)
        scores = np.zeros((13, 21), int)
        for row, column in np.ndindex(12, 20):
            diagonal = scores[row, column] + (
                2 if template[row] == text[column] else -1
            )
            gap = max(scores[row, column + 1], scores[row + 1, column]) - 1
            scores[row + 1, column + 1] = max(0, diagonal, gap)
        score, matched = banded_alignment(template, text, -12, 20)
        remaining = iter(template)
        assert score == scores.max() and all(
            word in remaining for word in text[matched]
        )


def test_detects_licenses_in_sample_data(spark, data_dir):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    licenses_by_id = dict(
        collect_sorted_tuples(
            license_scan(spark, data_dir / "sf0.01"), "doc_id", "licenses"
        )
    )
    assert any(licenses_by_id.values())
    for doc in stored(data_dir / "sf0.01", "documents"):
        expected = [name for name, phrase in phrases.items() if phrase in doc["text"]]
        assert licenses_by_id[doc["doc_id"]] == expected
