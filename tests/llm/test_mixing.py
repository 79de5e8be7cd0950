"""Tests for raking (iterative proportional fitting) to multiple marginals and mixture sampling."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfold.llm import mixing, queries
from tallyfold.llm.mixing import fit_mixture, sample_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows_equal, get_physical_plan, table

TARGETS = {
    "source": {"hot": 2, "1": 3, "2": 3, None: 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture
def profiles(spark):
    """Build profiles where one source has half the rows and is skewed toward one language."""
    return with_conflicting_columns(
        spark.range(60_000).selectExpr(
            "id AS doc_id",
            "if(id % 2 = 0, 'hot', string(nullif(id % 5, 0))) AS source",
            "if(pmod(hash(id), 10) < if(id % 2 = 0, 9, 5), 'en', 'de') AS lang",
            "pmod(hash(id, 1), 3) AS topic",
            "1 + pmod(hash(id, 2), 200) AS n_tokens",
        )
    )


def compute_shares(rows, dimension, weight_column):
    totals = Counter()
    for row in rows:
        value = str(row[dimension])
        totals[value if value in TARGETS[dimension] else None] += (
            row.n_tokens * row[weight_column]
        )
    return {value: total / totals.total() for value, total in totals.items()}


def test_mixture_meets_target_marginals_and_token_budget(profiles):
    mixture = fit_mixture(profiles, TARGETS, keep_share=0.25)
    sample_df = sample_mixture(profiles, mixture)
    assert mixture.gap < 1e-6
    assert "Exchange hashpartitioning" not in get_physical_plan(sample_df)
    rows = sample_df.collect()
    for dimension, weights in TARGETS.items():
        target_shares = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_shares(rows, dimension, "probability") == pytest.approx(
            target_shares, abs=1e-6
        )
        assert compute_shares(rows, dimension, "selected") == pytest.approx(
            target_shares, abs=0.015
        )
    weighted_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert weighted_tokens == pytest.approx(0.25 * sum(row.n_tokens for row in rows))


def test_sample_depends_on_seed_but_not_partitioning(profiles):
    def get_selected_ids(df, seed):
        sample_df = sample_mixture(df, fit_mixture(df, TARGETS, 0.01), seed)
        return {row.doc_id for row in sample_df.filter("selected").collect()}

    assert (
        get_selected_ids(profiles, 0)
        == get_selected_ids(profiles.repartition(13), 0)
        != get_selected_ids(profiles, 1)
    )


def test_fully_samples_underrepresented_values_and_excludes_unlisted_values(profiles):
    mixture = fit_mixture(
        profiles, {"source": {"hot": 1, "1": 1, "absent": 1}}, keep_share=0.4
    )
    probability_by_source = dict(zip(*mixture.cells.to_pydict().values()))
    assert probability_by_source == pytest.approx(
        {"1": 1, "hot": 0.6, None: 0}, abs=0.01
    )
    assert mixture.gap > 0.3


def test_first_dimension_takes_precedence_when_targets_conflict(profiles):
    correlated_df = profiles.withColumn("topic", col("lang"))
    mixture = fit_mixture(
        correlated_df, {"lang": {"en": 1, "de": 1}, "topic": {"en": 9, "de": 1}}, 0.2
    )
    rows = sample_mixture(correlated_df, mixture).collect()
    assert compute_shares(rows, "lang", "probability") == pytest.approx(
        {"en": 0.5, "de": 0.5}
    )
    assert mixture.gap == pytest.approx(0.4)


def test_each_long_tail_source_gets_its_own_target(spark):
    token_counts = {
        "hot": 100_000,
        None: 400,
        **{f"small{n}": 100 for n in range(2000)},
    }
    rows = [(n, *item) for n, item in enumerate(token_counts.items())]
    profiles_df = table(spark, "doc_id long, source string, n_tokens long", rows)
    mixture = fit_mixture(profiles_df, mixing.smoothed_targets(profiles_df, ["source"]))
    weighted_tokens = {
        r.source: r.n_tokens * r.probability
        for r in sample_mixture(profiles_df, mixture).collect()
    }
    scale = sum(token_counts.values()) / 2 / sum(n**0.5 for n in token_counts.values())
    assert weighted_tokens == pytest.approx(
        {source: scale * n**0.5 for source, n in token_counts.items()}
    )


def test_distributed_fit_matches_driver_fit(spark, as_if_large, monkeypatch):
    token_counts = {"hot": 9000, "a": 4000, None: 3000, "empty": 0}
    cells = [
        (source, lang, n)
        for source, n in token_counts.items()
        for lang in ("en", None, "unwanted")
    ]
    cells += [("a", "en", 500), ("scarce", "en", 2)]
    rows = [(n, *cell) for n, cell in enumerate(cells)]
    profiles_df = table(
        spark, "doc_id long, source string, lang string, n_tokens long", rows
    )
    language_weights = {"en": 3, None: 2, "unwanted": 0}
    targets = {
        **mixing.smoothed_targets(profiles_df, ["source"]),
        "lang": language_weights,
    }
    driver_fit = fit_mixture(profiles_df, targets, 0.2)
    monkeypatch.setattr(mixing, "MAX_COLLECTED_CELLS", 5)
    distributed_fit = fit_mixture(profiles_df, targets, 0.2)

    def get_probabilities(mixture):
        return dict(
            sample_mixture(profiles_df, mixture)["doc_id", "probability"].collect()
        )

    assert isinstance(distributed_fit.cells, DataFrame)
    assert {0, 1} < set(get_probabilities(driver_fit).values())
    assert get_probabilities(distributed_fit) == pytest.approx(
        get_probabilities(driver_fit), abs=1e-8
    )
    assert distributed_fit.gap == pytest.approx(driver_fit.gap, abs=1e-8)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 200_000)]
    rows = [
        (n, text, [None, "en"][n % 2], [None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    rows += [(50, "twice over", "en", "a")] * 2 + [(None, "no id", "en", "a")]
    sample_df = mixing.balanced_sample(documents(spark, rows), keep_share=1)
    assert_rows_equal(
        sample_df.select("doc_id", "n_tokens"),
        [(r[0], len(tokenize_words(r[1]))) for r in rows],
    )
    assert all(row.selected for row in sample_df.collect() if row.n_tokens)


def test_filter_keeps_selected_rows_without_shuffle(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(n, 40) for n in range(200)]]
    rows = [
        (n, text, [None, "en"][n % 2], [None, "a", "a"][n % 3])
        for n, text in enumerate(texts)
    ]
    docs_df = documents(spark, [*rows, *rows[:50], (None, "no id", "en", "a")])
    selected_ids = {
        row.doc_id
        for row in mixing.balanced_sample(docs_df).filter("selected").collect()
    }
    filtered_df = mixing.filter_to_balanced_sample(docs_df)
    plan = get_physical_plan(filtered_df)
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert 70 < len(selected_ids) < 140
    assert_rows_equal(
        filtered_df, [row for row in docs_df.collect() if row.doc_id in selected_ids]
    )


def test_filter_respects_custom_targets(spark):
    sources = ["web", "web", "books", "spam"]
    docs_df = documents(
        spark, [(n, generate_text(n, 20), "en", sources[n % 4]) for n in range(2000)]
    )
    filtered_df = mixing.filter_to_balanced_sample(
        docs_df, keep_share=0.2, targets={"source": {"web": 1, "books": 3}}
    )
    counts = dict(filtered_df.groupBy("source").count().collect())
    assert counts == pytest.approx({"web": 100, "books": 300}, abs=30)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_selects_nothing_when_corpus_has_no_tokens(spark, rows):
    sample_df = mixing.balanced_sample(documents(spark, rows))
    assert_rows_equal(
        sample_df.select("probability", "selected"), [(0, False)] * len(rows)
    )


def test_texts_with_similar_vocabulary_share_a_topic(spark):
    rows = [
        (n, f"{generate_text(n // 2, 400)} {generate_text(-n - 1, 3)}")
        for n in range(40)
    ]
    topics = dict(
        mixing.profile_documents(documents(spark, rows))["doc_id", "topic"].collect()
    )
    assert len(set(topics.values())) > 3
    assert sum(topics[n] == topics[n + 1] for n in range(0, 40, 2)) >= 15


def test_mixture_meets_smoothed_targets_on_sample_tables(spark, medium_tables):
    rows = queries.source_mixture(spark, medium_tables).collect()
    for dimension in mixing.DIMENSIONS:
        input_tokens, weighted_tokens = Counter(), Counter()
        for row in rows:
            input_tokens[row[dimension]] += row.n_tokens
            weighted_tokens[row[dimension]] += row.n_tokens * row.probability
        scale = (
            input_tokens.total()
            / 2
            / sum(tokens**0.5 for tokens in input_tokens.values())
        )
        assert weighted_tokens == pytest.approx(
            {v: scale * n**0.5 for v, n in input_tokens.items()}, rel=1e-4
        )
