"""Tests for predictions on held-out rows and anomaly detection on injected errors."""

import logging
from collections import Counter, defaultdict
from decimal import Decimal
from hashlib import md5
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql.functions import expr

from tallyfold.plans import anomalies, predictions
from tallyfold.schemas import INVOICES_SCHEMA, TIERS_SCHEMA
from tallyfold.sources.tables import read_table, read_tables
from tests.support import assert_rows_equal, table
from tests.worked_example import INVOICE_ROWS


def test_tier_model_beats_majority_class_baseline(spark, large_tables, caplog):
    with caplog.at_level(logging.INFO, "tallyfold"):
        rows = predictions.predict_missing_tiers(spark, large_tables).collect()
    ((majority_tier, _),) = Counter(
        r.known_tier for r in rows if r.split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = mean(row.predicted_tier == row.known_tier for row in test_rows)
    baseline_accuracy = mean(majority_tier == row.known_tier for row in test_rows)
    assert accuracy >= baseline_accuracy + 0.3
    metrics = predictions.tier_model_quality(spark, large_tables).first()
    assert tuple(metrics) == pytest.approx(
        (len(test_rows), accuracy, baseline_accuracy)
    )
    assert "baseline_accuracy" in caplog.text


def test_known_tiers_and_splits(spark, awkward_tables):
    invoices, tiers = read_tables(spark, awkward_tables, "invoices", "tiers")
    tiers_by_party = defaultdict(set)
    for party, tier in tiers.dropna().collect():
        tiers_by_party[party].add(tier)
    expected = []
    for (party,) in invoices.select("counter_party").dropna().distinct().collect():
        known_tier = (
            min(tiers_by_party[party]) if len(tiers_by_party[party]) == 1 else None
        )
        labelled_split = (
            "test" if md5(party.encode()).hexdigest()[0] in "012" else "train"
        )
        expected.append(
            (party, known_tier, "unlabelled" if known_tier is None else labelled_split)
        )

    predicted_df = predictions.predict_tiers(invoices, tiers)
    assert_rows_equal(predicted_df.drop("predicted_tier"), expected)
    train_labels = {known_tier for _, known_tier, split in expected if split == "train"}
    assert {row.predicted_tier for row in predicted_df.collect()} <= train_labels


@pytest.mark.parametrize(("tiers", "guess"), [([], None), ([("C2", "4")], "4")])
def test_predict_tiers_with_zero_or_one_label(spark, tiers, guess):
    invoices = table(spark, INVOICES_SCHEMA, INVOICE_ROWS)
    predicted_df = predictions.predict_tiers(
        invoices, table(spark, TIERS_SCHEMA, tiers)
    )
    assert_rows_equal(predicted_df.select("predicted_tier"), [(guess,)] * 6)


def test_held_out_labels_do_not_leak_into_training(spark, small_tables):
    invoices, tiers = read_tables(spark, small_tables, "invoices", "tiers")
    relabelled_tiers = tiers.withColumn(
        "tier", expr("if(md5(counter_party) < '3', 'other', tier)")
    )
    tier_columns = ["counter_party", "predicted_tier"]
    assert_rows_equal(
        predictions.predict_tiers(invoices, relabelled_tiers).select(tier_columns),
        predictions.predict_tiers(invoices, tiers).select(tier_columns),
    )
    relabelled_invoices = invoices.withColumn(
        "rating", expr("if(invoice_id % 10 = 0, 9, rating)")
    )
    rating_columns = ["invoice_id", "predicted_rating"]
    assert_rows_equal(
        predictions.predict_ratings(relabelled_invoices).select(rating_columns),
        predictions.predict_ratings(invoices).select(rating_columns),
    )


def test_rating_model_beats_median_baseline(spark, medium_tables, caplog):
    with caplog.at_level(logging.INFO, "tallyfold"):
        rows = predictions.predict_missing_ratings(spark, medium_tables).collect()
    median_rating = median(row.rating for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    mae = mean(abs(row.predicted_rating - row.rating) for row in test_rows)
    baseline_mae = mean(abs(median_rating - row.rating) for row in test_rows)
    assert mae <= 0.5 * baseline_mae
    metrics = predictions.rating_model_quality(spark, medium_tables).first()
    assert tuple(metrics) == pytest.approx((len(test_rows), mae, baseline_mae))
    assert "baseline_error" in caplog.text


@pytest.mark.parametrize("kept", ["true", "rating IS NULL", "value IS NULL", "false"])
def test_predicted_rating_is_in_range_for_every_invoice(spark, awkward_tables, kept):
    invoices = read_table(spark, awkward_tables, "invoices").filter(kept)
    rows = predictions.predict_ratings(invoices).collect()
    assert_rows_equal(invoices, [row[:6] for row in rows])
    assert len(set(rows)) == len({row[:6] for row in rows})
    for row in rows:
        labelled_split = "train" if row.invoice_id % 10 else "test"
        assert row.split == (
            labelled_split if row.rating in range(1, 10) else "unlabelled"
        )
        assert 1 <= row.predicted_rating <= 9


def test_rank_anomalies_flags_injected_errors(spark):
    # Synthetic data: counterparties with stable invoice patterns, plus four outlier invoices.
    rng, rows = Random(0), []
    for party in range(40):
        for _ in range(5000 if party == 0 else 12):
            value = Decimal(round(100 * (1 + party) ** 2 * rng.uniform(0.5, 2)))
            rating = 2 + party % 5 + rng.choice([0, 1])
            rows.append((len(rows), "L1", f"C{party}", rating, "ARAP", value))
    outliers = [
        ((-1, "L1", "C1", 3, "ARAP", Decimal(150_000)), "value"),
        ((-2, "L1", "C5", 9, "ARAP", Decimal(3600)), "rating"),
        ((-3, "L1", "C6", 99, "ARAP", Decimal(4900)), "rating"),
        ((-4, "L2", "C0", 2, "ARAP", Decimal(100)), "legal_entity"),
    ]
    invoices = table(spark, INVOICES_SCHEMA, rows + [row for row, _ in outliers])
    tiers = table(
        spark, TIERS_SCHEMA, [(f"C{party}", str(party // 10)) for party in range(35)]
    )
    ranked_df = anomalies.rank_anomalies(invoices, tiers)
    assert_rows_equal(
        ranked_df.select("invoice_id", "reason"),
        [(row[0], reason) for row, reason in outliers],
    )


def test_wrong_entity_or_sign_is_flagged_regardless_of_counterparty_size(spark):
    # Synthetic data: each counterparty uses one legal entity, except every tenth, which uses two.
    rng, rows = Random(0), []
    invoice_counts = [25, 25, 100, 100, 500, 500, *[25] * 300]
    for party, invoice_count in enumerate(invoice_counts):
        for _ in range(invoice_count):
            entity = f"L{party % 3 + (party % 10 == 9) * rng.randrange(2)}"
            value = Decimal(round(rng.lognormvariate(6, 0.5)))
            rows.append(
                (len(rows), entity, f"C{party}", rng.choice([3, 4]), "ARAP", value)
            )
    outliers = {
        (-n, f"L{(n + 1) % 3}", f"C{n}", 3, "ARAP", 400): "legal_entity"
        for n in (0, 2, 4)
    }
    outliers |= {(-n, f"L{n % 3}", f"C{n}", 3, "ARAP", -400): "sign" for n in (1, 3, 5)}
    outliers |= {(-6, "L1", None, 3, "ARAP", 10**12): "value"}
    outliers |= {(-7, "L1", None, 99, "", 400): "rating"}
    invoices = table(
        spark, INVOICES_SCHEMA, [*rows, *outliers, (-8, "L1", None, 3, "ARAP", 400)]
    )
    ranked_rows = anomalies.rank_anomalies(
        invoices, table(spark, TIERS_SCHEMA, [])
    ).collect()
    flagged = {row[1:7]: row.reason for row in ranked_rows}
    assert outliers.items() <= flagged.items()
    assert len(flagged) - len(outliers) <= len(rows) / 1000
    assert all(row.invoice_id != -8 for row in ranked_rows)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables", "empty_tables"])
def test_all_invoices_meeting_review_threshold_are_ranked_by_score(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    scores = [row.score for row in anomalies.score_invoices(invoices, tiers).collect()]
    assert len(scores) == invoices.count()
    assert all(0 <= score < 10**6 for score in scores)
    high_scores = sorted(
        (score for score in scores if score >= anomalies.REVIEW_SCORE_THRESHOLD),
        reverse=True,
    )
    ranked_df = anomalies.unusual_invoices(spark, data_dir)
    assert_rows_equal(ranked_df.select("place", "score"), enumerate(high_scores, 1))
