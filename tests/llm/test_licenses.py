"""Tests for license scanning. The long license text used here is synthetic."""

import random
import textwrap

import pytest

from ledgersieve.llm import licenses, queries
from ledgersieve.llm.license_notices import TEMPLATES, Template
from ledgersieve.llm.license_texts import FULL_LICENSE_TEXTS
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def collect_license_results(spark, texts, *args):
    return (
        licenses.scan_licenses(documents(spark, texts), *args)
        .orderBy("doc_id")
        .collect()
    )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(n, n)}\n{template.text}\n{generate_text(-n, n % 3)}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert [row.licenses for row in collect_license_results(spark, texts)] == [
        [template.license] for template in TEMPLATES
    ]


def test_match_offsets_are_correct_regardless_of_case_and_layout(spark):
    mit_notice = "UNDER THE\n * MIT LICENCE"
    apache_notice = "Apache License, Version 2.0"
    text = f"İ𝔸 {generate_text(0, 30_000)} /* {mit_notice} */ or “{apache_notice}”"
    (row,) = collect_license_results(spark, [text])
    matches = [
        (match.license, text[match.start : match.end]) for match in row.license_matches
    ]
    assert matches == [("MIT", mit_notice), ("Apache-2.0", apache_notice)]


def test_lsh_retrieves_exactly_the_passages_meeting_containment_threshold(spark):
    rng = random.Random(0)
    template_words = [f"term{n}" for n in range(100)]
    texts, expected = [], []
    for n in range(300):
        changed_positions = set(rng.sample(range(100), rng.randint(0, 12)))
        passage = " ".join(
            "other" if i in changed_positions else word
            for i, word in enumerate(template_words)
        )
        texts.append(f"{generate_text(n, n)} {passage} {generate_text(-n, 200)}")
        containment = (
            sum(changed_positions.isdisjoint(range(i, i + 3)) for i in range(98)) / 98
        )
        expected.append([containment] if containment >= 0.8 else [])
    rows = collect_license_results(
        spark, texts, [Template("Invented-1.0", " ".join(template_words))]
    )
    assert [
        [match.containment for match in row.license_matches] for row in rows
    ] == expected
    assert 50 < expected.count([]) < 250


def test_identifies_full_license_texts_in_comments_with_custom_owner(spark):
    def format_as_comment(text):
        # The copyright holder is fictional.
        customized = text.replace("THE COPYRIGHT HOLDER", "EXAMPLE LTD").replace(
            "AUTHOR", "OWNER"
        )
        reflowed = textwrap.fill(
            customized.replace("1. ", "* ").replace("2. ", "* "), 60
        )
        return f"{generate_text(0)}\n{textwrap.indent(reflowed, '// ')}\n{generate_text(1)}"

    rows = collect_license_results(
        spark, map(format_as_comment, FULL_LICENSE_TEXTS.values())
    )
    assert [row.licenses for row in rows] == [[name] for name in FULL_LICENSE_TEXTS]


def test_reads_templates_from_directory_and_enforces_size_limit(
    spark, tmp_path, monkeypatch
):
    long_license = generate_text("terms", 5000)
    (tmp_path / "Invented-1.0.txt").write_text(long_license)
    (tmp_path / "README.md").write_text("not a license text")
    templates = licenses.read_templates(spark, str(tmp_path))
    assert templates == [Template("Invented-1.0", long_license)]
    texts = [
        f"{generate_text(0, 9000)} {long_license}",
        long_license[: len(long_license) // 2],
    ]
    assert [
        row.licenses for row in collect_license_results(spark, texts, templates)
    ] == [["Invented-1.0"], []]
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 1000)
    with pytest.raises(ValueError, match="more than 1000"):
        licenses.read_templates(spark, str(tmp_path))
    with pytest.raises(ValueError, match="more than 1000"):
        collect_license_results(spark, texts, templates)


def test_scattered_shingles_do_not_match(spark):
    parts = ["Apache License, Version", "License, Version 2", "Version 2.0"]
    assert (
        collect_license_results(spark, [f" {generate_text(0, 40)} ".join(parts)])[
            0
        ].licenses
        == []
    )


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.6])
def test_lsh_band_count_is_minimal_for_false_negative_rate(similarity):
    num_bands = licenses.min_lsh_bands(similarity, 1e-6)
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-6
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_handles_edge_case_rows_and_ties(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert values(licenses.scan_licenses(docs), "licenses") == [[]] * len(
        make_edge_case_rows()
    )
    assert collect_license_results(spark, []) == []
    duplicate_templates = [Template(name, "free for all") for name in "BA"]
    assert collect_license_results(spark, ["Free for all!"], duplicate_templates)[
        0
    ].licenses == ["A"]
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.scan_licenses(docs, [Template("Short", "too short")])


def test_report_matches_substring_search(spark, sample_source):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs = queries.read_table(spark, sample_source, "documents")
    report = (
        queries.document_licenses(spark, sample_source).join(docs, "doc_id").collect()
    )
    assert any(row.licenses for row in report)
    for row in report:
        assert row.licenses == [
            name for name, phrase in phrases.items() if phrase in row.text
        ]
