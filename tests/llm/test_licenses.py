from __future__ import annotations

import random
import re

import pytest

from gridloom.llm.license_templates import TEMPLATES, LicenseTemplate
from gridloom.llm.licenses import LicenseIndex, choose_band_settings, scan_licenses
from gridloom.llm.queries import license_matches, read_corpus_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize("similarity", [0.01, 0.0625, 0.3, 0.7])
def test_band_settings_meet_target_collision_probability(similarity):
    bands, rows_per_band = choose_band_settings(similarity, 0.9999, 256)
    assert 1 - (1 - similarity**rows_per_band) ** bands >= 0.9999


def test_each_template_matches_only_itself_at_any_offset():
    cases = [
        (template, generate_text(n_prefix_words, n_prefix_words))
        for template in TEMPLATES
        for n_prefix_words in (0, 5, 15, 131)
    ]
    texts = [
        f"{prefix}\n{template.text.upper()} {generate_text(9)}"
        for template, prefix in cases
    ]
    for (template, _), text, matches in zip(cases, texts, LicenseIndex().scan(texts)):
        [(license, name, containment, start, end)] = matches
        assert (license, name, containment) == (template.license, template.name, 1)
        assert text[start:end] == template.text.upper().strip("\n.:")


def test_edited_passages_match_iff_containment_meets_threshold():
    templates = [
        LicenseTemplate(f"L{n}", "text", " ".join(f"t{n}w{i}" for i in range(n)))
        for n in (12, 40, 100, 400)
    ]
    rng, texts, expected = random.Random(0), [], []
    for seed in range(200):
        template = rng.choice(templates)
        passage = apply_random_edits(
            template.text, rng.randint(0, 1 + len(template.text.split()) // 8), seed
        )
        template_shingles, passage_shingles = (
            {*zip(words, words[1:], words[2:])}
            for words in (template.text.split(), passage.split())
        )
        texts.append(
            f"{generate_text(rng.randrange(700), seed)} {passage} {generate_text(rng.randrange(50), seed)}"
        )
        containment = len(template_shingles & passage_shingles) / len(template_shingles)
        expected.append(
            [(template.license, "text", containment)] if containment >= 0.8 else []
        )
    assert [
        [match[:3] for match in matches]
        for matches in LicenseIndex(templates).scan(texts)
    ] == expected
    assert 40 < sum(map(len, expected)) < 160


def test_scattered_template_shingles_do_not_match():
    words = "licensed under the Apache License Version 2 0".split()
    assert LicenseIndex().scan(
        [f" {generate_text(30)} ".join(" ".join(words[n : n + 3]) for n in range(6))]
    ) == [[]]


def test_handles_edge_case_rows_and_long_texts(spark):
    notice = "All rights reserved"
    long_text = generate_text(300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, notice),
        (4, notice),
        (None, f"😀 {notice}"),
    ]
    rows.append((5, f"{notice}. {long_text} Released under the MIT License."))
    matches_df = scan_licenses(
        with_conflicting_columns(table(spark, rows), "license template start end")
    )
    assert collect_sorted_rows(matches_df, "doc_id", "license", "start", "end") == [
        (None, "LicenseRef-All-Rights-Reserved", 2, 21),
        *[(4, "LicenseRef-All-Rights-Reserved", 0, 19)] * 2,
        (5, "LicenseRef-All-Rights-Reserved", 0, 19),
        (5, "MIT", len(long_text) + 22, len(long_text) + 52),
    ]
    assert scan_licenses(table(spark, [])).isEmpty()


def test_detects_all_license_notices_in_sample_documents(spark, medium_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    notice_pattern = re.compile("(?i)(licensed|released) under|all rights reserved")
    expected = [
        (doc_id, match.start())
        for doc_id, text in rows
        for match in notice_pattern.finditer(text)
    ]
    assert (
        collect_sorted_rows(license_matches(spark, medium_dir), "doc_id", "start")
        == expected
    )
