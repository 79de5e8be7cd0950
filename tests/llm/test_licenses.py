"""Tests for license scanning against brute-force containment of every template in every text."""

from random import Random

import pytest
import regex

from tallyfold.llm import licenses, queries
from tallyfold.llm.license_templates import Template, standard_templates
from tallyfold.llm.licenses import choose_banding, jaccard_lower_bound, scan_licenses
from tallyfold.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, replace_words
from tests.support import assert_rows_equal


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def expected_scan(rows, templates):
    shingled_templates = [
        (template, set(shingles(template.text))) for template in templates
    ]
    for doc_id, text, *_ in rows:
        doc_shingles, scored_matches = shingles(text), []
        distinct_shingles = set(doc_shingles)
        for template_index, (template, template_shingles) in enumerate(
            shingled_templates
        ):
            if (
                containment := len(template_shingles & distinct_shingles)
                / len(template_shingles)
            ) >= 0.8:
                positions = [
                    i
                    for i, shingle in enumerate(doc_shingles)
                    if shingle in template_shingles
                ]
                match = (*template[:2], containment, positions[0], positions[-1] + 3)
                scored_matches.append(
                    (-containment, -len(template_shingles), template_index, match)
                )
        matches = [match for *_, match in sorted(scored_matches)]
        yield doc_id, *(
            (matches[0][0], matches[0][2]) if matches else (None, None)
        ), matches


def test_scan_matches_reference_on_sample_tables(spark, medium_tables):
    rows = read_table(spark, medium_tables, "documents").collect()
    expected = list(expected_scan(rows, standard_templates()))
    assert {"MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC-4.0"} < {
        row[1] for row in expected
    }
    assert_rows_equal(queries.document_licenses(spark, medium_tables), expected)


def test_detects_intact_and_modified_templates(spark):
    rng, templates = Random(0), standard_templates()

    def embed_in_random_text(text):
        return f"{generate_text(text, rng.randrange(40))}\n{text}\n{generate_text(text, 9)}"

    intact_texts = [
        embed_in_random_text(template.text.upper()) for template in templates
    ]
    modified_texts = [
        embed_in_random_text(
            replace_words(text, rng.sample(range(len(text.split())), num_edits))
        )
        for _, form, text in templates
        for num_edits in (1, 2, 4, 12)
        if form == "terms"
    ]
    combined_text = " ".join(template.text for template in templates)
    long_text = f"{generate_text('long', 200_000)} All rights reserved"
    rows = list(
        enumerate(
            [*intact_texts, *modified_texts, combined_text, long_text, *EDGE_CASE_TEXTS]
        )
    )
    expected = list(expected_scan(rows, templates))
    assert [row[1] for row in expected[: len(intact_texts)]] == [
        t.license for t in templates
    ]
    assert_rows_equal(scan_licenses(documents(spark, rows)), expected)


def test_handles_duplicate_rows_and_templates_over_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_SHINGLES", 0)
    templates = [Template(name, "notice", "free for all to use") for name in ("Z", "A")]
    rows = [
        (1, "Free for all to use!"),
        (None, "free for all to use"),
        (2, "free for all"),
    ]
    actual_df = scan_licenses(documents(spark, rows * 2), templates)
    assert_rows_equal(actual_df, expected_scan(rows, templates))


def test_banding_meets_target_collision_probability_at_every_size():
    for size in range(1, 2000):
        banding = choose_banding(size, 0.8, 0.999)
        assert banding.collision_probability(jaccard_lower_bound(size, 0.8)) >= 0.999
    assert choose_banding(1, 0.8, 0.999).rows < choose_banding(2000, 0.8, 0.999).rows
    with pytest.raises(ValueError, match="No bands"):
        choose_banding(1, 0.8, 0.999999)


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    docs_df = documents(spark, [(1, "All rights reserved")])
    assert_rows_equal(scan_licenses(docs_df, []), [(1, None, None, [])])
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(docs_df, [Template("MIT", "notice", "MIT License")])
