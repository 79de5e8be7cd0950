"""Tests for ProbMinHash and near-duplicate classes against an exact all-pairs reference."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.llm import near_duplicates, queries
from tallyfold.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyfold.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tallyfold.operators import joins
from tallyfold.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_words,
    tokenize_words,
)
from tests.support import assert_rows_equal


def weights(text):
    words = tokenize_words((text or "").lower()) or [text or ""]
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(a / xi, b / yi) for (a, b), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_classes(rows):
    doc_weights = {doc_id: weights(text) for doc_id, text, *_ in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in doc_weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {pair for ids in posting_lists for pair in combinations(ids, 2)}

    def is_near_duplicate(x, y):
        # Similarity is bounded above by the fraction of either set's weight on shared shingles.
        passes_prefilter = 2 * sum(x[shingle] for shingle in x.keys() & y.keys()) > sum(
            x.values()
        )
        return passes_prefilter and similarity(x, y) >= 0.8 - 1e-9

    edges = [
        (a, b)
        for a, b in candidate_pairs
        if is_near_duplicate(doc_weights[a], doc_weights[b])
    ]
    return [
        (node, min(component))
        for node, component in find_connected_components(doc_weights, edges).items()
    ]


def test_probability_jaccard_matches_reference():
    rng = Random(0)
    for _ in range(200):
        x, y = (
            {k: rng.choice([1, 2, 7.5]) for k in rng.sample(range(9), 6)} for _ in "xy"
        )
        shared_weights = [
            np.array([side[key] for key in x if key in y], float) for side in (x, y)
        ]
        actual = probability_jaccard(*shared_weights, sum(x.values()), sum(y.values()))
        assert actual == pytest.approx(similarity(x, y))


@pytest.mark.parametrize("words", [12, 60, 3000])
def test_signature_match_rate_approximates_weighted_similarity(words):
    text = generate_text("base", words)
    texts = [text, " ".join([text, *text.split()[: words // 2] * 30]), "short", "short"]
    signatures = compute_signatures(weighted_shingles(pa.array(texts), 5), 4096)
    x, y = weights(texts[0]), weights(texts[1])
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity(x, y), abs=0.025
    )
    assert abs(similarity(x, y) - len(x) / len(y)) > 0.1
    assert np.array_equal(signatures[2], signatures[3])
    assert np.array_equal(
        compute_signatures(weighted_shingles(pa.array(texts[1:2]), 5), 4096)[0],
        signatures[1],
    )


def test_default_banding_has_low_false_negative_rate():
    assert MatchConfig().miss_probability() < 1e-4


def test_classes_match_reference_on_sample_tables(spark, medium_tables):
    expected = expected_classes(read_table(spark, medium_tables, "documents").collect())
    assert max(Counter(class_id for _, class_id in expected).values()) > 2
    assert_rows_equal(queries.near_duplicates(spark, medium_tables), expected)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the document count per tile for each call to ``verified_links``."""
    sizes = []
    original_verified_links = near_duplicates.verified_links

    def record_tile_sizes(tiles_df, *args):
        sizes.append(
            [row["count"] for row in tiles_df.groupBy("tile").count().collect()]
        )
        return original_verified_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "verified_links", record_tile_sizes)
    return sizes


def test_splitting_group_into_tiles_preserves_all_matches(
    spark, as_if_large, monkeypatch, tile_sizes
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 0)
    rng = Random(0)
    base_text = generate_text("base", 150)
    texts = []
    for i in range(60):
        variant = replace_words(base_text, rng.sample(range(150), i % 6), i)
        texts += [variant, replace_words(variant, rng.sample(range(150), 2), -i)]
    chain_text = generate_text("chain", 150)
    texts += [replace_words(chain_text, range(0, 12 * step, 6)) for step in range(12)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    classes_df = near_duplicate_classes(
        documents(spark, rows), MatchConfig(block_bytes=12_000)
    )
    assert_rows_equal(classes_df.drop("n_rows"), expected_classes(rows))
    assert len(tile_sizes) == 2 and max(map(max, tile_sizes)) < 30


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, tile_sizes):
    pages = [
        f"{generate_text('boilerplate', 170)} {generate_text(seed, 30)}"
        for seed in range(300)
    ]
    rows = list(enumerate(pages + [f"{page} again" for page in pages]))
    classes_df = near_duplicate_classes(
        documents(spark, rows), MatchConfig(block_bytes=100_000)
    )
    assert_rows_equal(classes_df, [(doc_id, doc_id % 300, 1) for doc_id, _ in rows])
    assert sum(tile_sizes[1]) <= 2 * len(rows)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text("long", 100_000)
    words = generate_text("edge", 14).split()
    at_threshold = [" ".join(words), " ".join(words[:12])]
    below_threshold = [
        generate_text("below", 14),
        " ".join(generate_text("below", 14).split()[:11]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE, two!",
        long_text,
        f"{long_text} more",
        *at_threshold,
        *below_threshold,
    ]
    rows = list(enumerate(texts))
    docs_df = documents(spark, [*rows, *rows[:9], *[(None, "no id")] * 2])
    expected = expected_classes(rows)
    assert sum(doc_id != class_id for doc_id, class_id in expected) == 4
    assert_rows_equal(near_duplicate_classes(docs_df).drop("n_rows"), expected)

    deduplicated_rows = [
        rows[doc_id] for doc_id, class_id in expected if doc_id == class_id
    ]
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        documents(spark, [*deduplicated_rows, *[(None, "no id")] * 2]),
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
