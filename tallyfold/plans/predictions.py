"""Predict missing tiers and ratings from labelled invoices.

Both models are fitted in one pass, hold out some labelled rows as a test set, and log their test
metric alongside that of a constant baseline.
"""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    log1p,
    md5,
    mode,
    regr_slope,
    rint,
    substring,
    var_pop,
    when,
)

from tallyfold.operators.joins import join
from tallyfold.sources.scratch import materialize
from tallyfold.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

LOWEST_RATING, HIGHEST_RATING = 1, 9

# Weight of the value-based prior, as a pseudo-count of observed ratings. It is below one because
# ratings vary far less within a counterparty than between counterparties.
VALUE_PRIOR_WEIGHT = 0.3


def valid_rating() -> Column:
    """Return the invoice's rating, or null if it is out of range."""
    return when(col("rating").between(LOWEST_RATING, HIGHEST_RATING), col("rating"))


def log_abs_value() -> Column:
    """Log-transform the invoice's absolute value to compress the long tail."""
    return log1p(F.abs("value"))


def _assign_split(label: Column, is_held_out: Column) -> Column:
    return (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )


def predict_tiers(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each invoiced counterparty with its ``known_tier``, ``split`` and ``predicted_tier``.

    A tier is known if the counterparty has exactly one distinct tier. The model is Gaussian naive
    Bayes on the mean rating and mean log absolute value of the counterparty's invoices. The
    train/test split hashes the counterparty name, so it is stable across runs.
    """
    feature_cols = ["mean_rating", "mean_size"]
    features = (
        invoices.dropna(subset="counter_party")
        .groupBy("counter_party")
        .agg(
            avg(valid_rating()).alias("mean_rating"),
            avg(log_abs_value()).alias("mean_size"),
        )
    )
    labels = tiers.groupBy("counter_party").agg(
        when(F.min("tier") == F.max("tier"), F.min("tier")).alias("known_tier")
    )
    is_held_out = substring(md5("counter_party"), 1, 1).isin("0", "1", "2")
    examples = materialize(
        features.join(labels, "counter_party", "left").withColumn(
            "split", _assign_split(col("known_tier"), is_held_out)
        ),
        "tier-examples",
    )

    is_training = col("split") == "train"
    mean_exprs = [coalesce(avg(name), lit(0.0)).alias(name) for name in feature_cols]
    has_variance = greatest(*[var_pop(name) for name in feature_cols]) > 0
    mode_expr = mode("known_tier", deterministic=True)
    *means, can_fit, majority_tier = (
        examples.filter(is_training).agg(*mean_exprs, has_variance, mode_expr).first()
    )
    prediction = lit(majority_tier).cast("string")
    if can_fit:
        examples = examples.fillna(dict(zip(feature_cols, means)))
        model = Pipeline(
            stages=[
                StringIndexer(
                    inputCol="known_tier", outputCol="label", handleInvalid="keep"
                ),
                VectorAssembler(inputCols=feature_cols, outputCol="features"),
                NaiveBayes(modelType="gaussian"),
            ]
        ).fit(examples.filter(is_training))
        examples = model.transform(examples)
        prediction = get(lit(model.stages[0].labels), col("prediction").cast("int"))
    return examples.select(
        "counter_party", "known_tier", "split", prediction.alias("predicted_tier")
    )


def evaluate_tier_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    train_df = predictions.filter(col("split") == "train")
    (majority_tier,) = train_df.agg(mode("known_tier", deterministic=True)).first()

    def compute_accuracy(prediction: Column) -> Column:
        return avg(prediction.eqNullSafe(col("known_tier")).cast("int"))

    return predictions.filter(col("split") == "test").agg(
        count("*").alias("test_rows"),
        compute_accuracy(col("predicted_tier")).alias("accuracy"),
        compute_accuracy(lit(majority_tier)).alias("baseline_accuracy"),
    )


def predict_ratings(invoices: DataFrame) -> DataFrame:
    """Return each invoice with its ``split`` and ``predicted_rating``.

    The prediction is the counterparty's mean training rating, shrunk towards a prior from a linear
    regression on the invoice's log absolute value. Counterparties with no training ratings use the
    prior alone. The result is rounded to a whole rating, which lowers the absolute error. Invoice
    IDs divisible by 10 are held out.
    """
    examples = invoices.withColumn(
        "split", _assign_split(valid_rating(), col("invoice_id") % 10 == 0)
    )
    train_df = examples.filter(col("split") == "train")
    mean_rating, mean_log_value, slope = train_df.agg(
        coalesce(avg("rating"), lit((LOWEST_RATING + HIGHEST_RATING) / 2)),
        avg(log_abs_value()),
        regr_slope("rating", log_abs_value()),
    ).first()
    prior = mean_rating + coalesce((log_abs_value() - mean_log_value) * slope, lit(0.0))

    rating_stats = (
        train_df.dropna(subset="counter_party")
        .groupBy("counter_party")
        .agg(count("*").alias("_rated"), F.sum("rating").alias("_rating_sum"))
    )
    smoothed = (coalesce("_rating_sum", lit(0)) + VALUE_PRIOR_WEIGHT * prior) / (
        coalesce("_rated", lit(0)) + VALUE_PRIOR_WEIGHT
    )
    clipped = least(greatest(rint(smoothed), lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    rating_stats = materialize(rating_stats, "rating-history")
    return join(
        examples, rating_stats, ["counter_party"], how="left", hot="left"
    ).select(*examples.columns, clipped.alias("predicted_rating"))


def evaluate_rating_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test MAE of the model and of a training-median baseline."""
    train_df = predictions.filter(col("split") == "train")
    median = train_df.agg(F.median("rating")).scalar()
    return (
        predictions.filter(col("split") == "test")
        .withColumn("baseline", median)
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(col("predicted_rating") - col("rating"))).alias("error"),
            avg(F.abs(col("baseline") - col("rating"))).alias("baseline_error"),
        )
    )


def predict_missing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every counterparty's tier, including those the report drops for a missing tier."""
    predictions = predict_tiers(*read_tables(spark, data_dir, "invoices", "tiers"))
    log.info("Tier model: %s", evaluate_tier_predictions(predictions).first().asDict())
    return predictions


def tier_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tier model's test accuracy with the baseline."""
    return evaluate_tier_predictions(
        predict_tiers(*read_tables(spark, data_dir, "invoices", "tiers"))
    )


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every invoice, including those with a missing or out-of-range rating."""
    predictions = predict_ratings(read_table(spark, data_dir, "invoices"))
    log.info(
        "Rating model: %s", evaluate_rating_predictions(predictions).first().asDict()
    )
    return predictions


def rating_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating model's mean absolute error on the test set with the baseline."""
    return evaluate_rating_predictions(
        predict_ratings(read_table(spark, data_dir, "invoices"))
    )
