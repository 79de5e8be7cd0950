"""Detect invoices that deviate from their counterparty's baseline, for review before reporting.

Scoring is leave-one-out: each invoice is compared with its counterparty's other invoices, so an
outlier cannot mask itself by shifting the mean. Small samples are smoothed with priors: tier-level
for values and ratings, and global for legal entities and signs. Each deviation is scored as a
negative log-likelihood ratio against the baseline, so all four components share a scale and can be
summed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expm1,
    greatest,
    lit,
    log,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

from tallyfold.functions.columns import evaluate_once, alias_columns
from tallyfold.operators.joins import join
from tallyfold.operators.ordering import number_rows
from tallyfold.plans.predictions import log_abs_value, valid_rating
from tallyfold.plans.report import PAIR_KEYS, get_min_tiers
from tallyfold.sources.scratch import materialize
from tallyfold.sources.tables import read_tables

# The score of a single value or rating four standard deviations from its expected value.
REVIEW_SCORE_THRESHOLD = 8.0

# Prior weights of the tier mean and tier variance, as pseudo-counts of invoices.
TIER_MEAN_WEIGHT = 1
TIER_VARIANCE_WEIGHT = 10

# Variance floor, so that a counterparty with identical invoices is still allowed some deviation.
MIN_VARIANCE = 0.1

# Candidate pseudo-counts for the global category prior. The one with the highest leave-one-out
# likelihood is selected, which is a low one if counterparties stick to the same categories.
CATEGORY_PRIOR_WEIGHTS = [4.0**power for power in range(-4, 2)]

_FEATURES = ("size", "grade")


def score_invoices(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return every invoice with its expected values, an anomaly ``score`` and a ``reason``.

    The reason is ``value``, ``rating``, ``legal_entity`` or ``sign``. An out-of-range rating always
    reaches the review threshold. Invoices with a null counterparty use the global baseline.
    """
    features_df = invoices.withColumns(
        {
            "size": log_abs_value(),
            "grade": valid_rating().cast("double"),
            "is_credit": (col("value") < 0).eqNullSafe(True),
        }
    )
    moments = {}
    for feature in _FEATURES:
        moments[f"{feature}_count"] = F.count(feature)
        moments[f"{feature}_sum"] = F.sum(feature)
        moments[f"{feature}_squares"] = F.sum(col(feature) * col(feature))
    # At most two rows per counterparty and legal entity, regardless of the number of invoices.
    group_stats = features_df.groupBy(*PAIR_KEYS, "is_credit").agg(
        F.count("*").alias("rows"), *alias_columns(moments)
    )
    group_stats = materialize(group_stats, "kinds")
    baselines = materialize(
        _with_category_odds(
            _with_category_odds(group_stats, group_stats, "legal_entity"),
            group_stats,
            "is_credit",
        )
        .withColumns({name: F.sum(name).over(_by_counterparty()) for name in moments})
        .withColumn("share", col("rows") / F.sum("rows").over(_by_counterparty()))
        .join(get_min_tiers(tiers), "counter_party", "left"),
        "habits",
    )
    tier_priors = materialize(_compute_tier_priors(baselines), "tier-habits")

    expected_log_value, value_score = _score_leave_one_out("size")
    expected_rating, rating_score = _score_leave_one_out("grade")
    is_invalid_rating = col("rating").isNotNull() & col("grade").isNull()
    score_exprs = {
        "value": value_score,
        "rating": when(is_invalid_rating, REVIEW_SCORE_THRESHOLD).otherwise(
            rating_score
        ),
        "legal_entity": log(1 / col("legal_entity_odds")),
        "sign": log(1 / col("is_credit_odds")),
    }
    with_baselines = join(features_df, baselines, [*PAIR_KEYS, "is_credit"], hot="left")
    scored = join(with_baselines, tier_priors, ["tier"], hot="left").withColumn(
        "surprises", evaluate_once(struct(*alias_columns(score_exprs)))
    )
    scores = {reason: col("surprises")[reason] for reason in score_exprs}
    reasons = [
        when(score == greatest(*scores.values()), name)
        for name, score in scores.items()
    ]
    # Round away floating-point noise, which depends on the summation order.
    return scored.select(
        *invoices.columns,
        "tier",
        F.round(expm1(expected_log_value), 2).alias("usual_value"),
        F.round(expected_rating, 2).alias("usual_rating"),
        col("legal_entity_odds").alias("entity_odds"),
        (rint(sum(scores.values()) * 1e4) / 1e4).alias("score"),
        coalesce(*reasons).alias("reason"),
    )


def rank_anomalies(
    invoices: DataFrame, tiers: DataFrame, min_score: float = REVIEW_SCORE_THRESHOLD
) -> DataFrame:
    """Return invoices scoring at least ``min_score``, ranked in ``place`` by descending score."""
    flagged = score_invoices(invoices, tiers).filter(col("score") >= min_score)
    sort_order = [desc("score"), *invoices.columns]
    return number_rows(materialize(flagged, "flagged"), sort_order, "place")


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices flagged for review, ranked by descending anomaly score."""
    return rank_anomalies(*read_tables(spark, data_dir, "invoices", "tiers"))


def _by_counterparty(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("counter_party", *extra_keys)


def _counterparty_stat(stat: Column) -> Column:
    """Return ``stat``, or 0 for a null counterparty, whose invoices are unrelated to each other."""
    return when(col("counter_party").isNotNull(), stat).otherwise(0)


def _with_category_odds(
    baselines: DataFrame, group_stats: DataFrame, category_col: str
) -> DataFrame:
    """Add ``<category_col>_odds``: the likelihood relative to the counterparty's top category."""
    total_rows = group_stats.agg(F.sum("rows")).first()[0] or 1
    # A category seen only once would have a leave-one-out count of zero, so it counts as 0.5.
    global_freqs = group_stats.groupBy(category_col).agg(
        ((F.sum("rows") - 0.5) / total_rows).alias("overall")
    )
    global_freqs = materialize(global_freqs, "choices")

    def with_counts(df: DataFrame) -> DataFrame:
        return join(df, global_freqs, [category_col], hot="left").withColumns(
            {
                "alike": _counterparty_stat(
                    F.sum("rows").over(_by_counterparty(category_col)) - 1
                ),
                "others": _counterparty_stat(
                    F.sum("rows").over(_by_counterparty()) - 1
                ),
            }
        )

    def smoothed_prob(weight: float) -> Column:
        return (col("alike") + weight * col("overall")) / (col("others") + weight)

    log_likelihoods = [
        F.sum(col("rows") * log(smoothed_prob(weight)))
        for weight in CATEGORY_PRIOR_WEIGHTS
    ]
    _, best_weight = max(
        zip(
            (ll or 0 for ll in with_counts(group_stats).agg(*log_likelihoods).first()),
            CATEGORY_PRIOR_WEIGHTS,
        )
    )
    odds = smoothed_prob(best_weight) / F.max(smoothed_prob(best_weight)).over(
        _by_counterparty()
    )
    return (
        with_counts(baselines)
        .withColumn(f"{category_col}_odds", odds)
        .drop("overall", "alike", "others")
    )


def _compute_tier_priors(baselines: DataFrame) -> DataFrame:
    """Compute the mean of counterparty means and the pooled variance per tier and feature.

    The null tier holds the global prior across all counterparties.
    """

    def weighted_ratio(numerator: Column, denominator: Column) -> Column:
        # A counterparty's shares sum to 1, so weighting by share counts each counterparty once.
        share = col("share")
        return try_divide(F.sum(numerator * share), F.sum(denominator * share))

    agg_exprs = {}
    for feature in _FEATURES:
        count, total, sum_squares = _moments(feature)
        mean = try_divide(total, count)
        has_mean = signum(count)
        agg_exprs[f"{feature}_tier_mean"] = weighted_ratio(mean, has_mean)
        agg_exprs[f"{feature}_tier_variance"] = weighted_ratio(
            sum_squares - total * mean, count - has_mean
        )
    tier_groups = explode(array_distinct(array("tier", lit(None))))
    counterparty_baselines = baselines.dropna(subset="counter_party")
    return (
        counterparty_baselines.withColumn("tier", tier_groups)
        .groupBy("tier")
        .agg(*alias_columns(agg_exprs))
    )


def _score_leave_one_out(feature: str) -> tuple[Column, Column]:
    """Return the feature's leave-one-out expected value and the invoice's anomaly score for it."""
    count, total, sum_squares = _moments(feature)
    value = coalesce(feature, lit(0.0))
    count = _counterparty_stat(count - col(feature).isNotNull().cast("int"))
    total = _counterparty_stat(coalesce(total - value, lit(0.0)))
    sum_squares = _counterparty_stat(sum_squares - value * value)

    expected = (total + TIER_MEAN_WEIGHT * col(f"{feature}_tier_mean")) / (
        count + TIER_MEAN_WEIGHT
    )
    centered_sum_squares = coalesce(
        sum_squares - try_divide(total * total, count), lit(0.0)
    )
    variance = (
        centered_sum_squares + TIER_VARIANCE_WEIGHT * col(f"{feature}_tier_variance")
    ) / (greatest(count - 1, lit(0)) + TIER_VARIANCE_WEIGHT)
    # Inflate the variance to account for the uncertainty of the estimated mean.
    predictive_variance = greatest(variance, lit(MIN_VARIANCE)) * (
        1 + 1 / (count + TIER_MEAN_WEIGHT)
    )
    residual = col(feature) - expected
    return expected, coalesce(residual * residual / (2 * predictive_variance), lit(0.0))


def _moments(feature: str) -> tuple[Column, Column, Column]:
    return col(f"{feature}_count"), col(f"{feature}_sum"), col(f"{feature}_squares")
