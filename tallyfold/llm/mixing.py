"""Corpus sampling that matches target weights across several dimensions at once.

Iterative proportional fitting (raking) finds one sampling probability per cell (e.g. a combination
of source, language and topic) so that expected token counts meet the targets of every dimension.
The cell table is collected to the driver if its row count is small. Otherwise the same fit runs on
Spark.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyfold.functions.columns import column, columns, evaluate_once, row_struct
from tallyfold.llm.batches import MIB, rebatch_by_size, sum_runs, split_words
from tallyfold.llm.corpus import doc_id, limit_arrow_batch_size, sanitized_text
from tallyfold.operators.joins import join
from tallyfold.operators.skew import broadcast_left_join
from tallyfold.sources.scratch import materialize, scratch_path, scratch_scope
from tallyfold.sources.tables import read_parquet

DIMENSIONS = ("source", "lang", "topic")
MAX_COLLECTED_CELLS = 1_000_000
TOPIC_BITS = 3

_MAX_SWEEPS = 5000
_RELATIVE_TOLERANCE = 1e-10
_ABSOLUTE_TOLERANCE = 1e-12

# This cap only exists to keep the scaling factors finite when targets conflict.
_MAX_FACTOR = 1e6

# Relative weights, keyed by each value cast to string. In a mapping, the key None covers null and
# all unlisted values as one group. Without that key, they get weight 0. In a DataFrame of distinct
# ``value`` and ``weight``, null is an ordinary value, and unlisted values get weight 0.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]


class Mixture(NamedTuple):
    """Sampling probabilities fitted to a set of targets.

    ``cells`` has one column per dimension, then ``probability``. It is an Arrow table if small.
    ``gap`` is the largest absolute difference between a target share and its expected share. It is
    near 0 unless the targets are infeasible for the corpus.
    """

    targets: Targets
    cells: pa.Table | DataFrame
    gap: float


def balanced_sample(
    docs: DataFrame,
    keep_share: float = 0.5,
    seed: int = 0,
    targets: Targets | None = None,
) -> DataFrame:
    """Fit a mixture to ``targets`` for any subset of ``DIMENSIONS`` and run ``sample_mixture``.

    The remaining dimensions default to ``smoothed_targets`` and have lower priority in a conflict.
    """
    profiles = profile_documents(docs)
    mixture = fit_mixture(
        profiles, _fill_missing_targets(targets or {}, profiles), keep_share
    )
    return sample_mixture(profiles, mixture, seed)


def filter_to_balanced_sample(
    docs: DataFrame,
    keep_share: float = 0.5,
    seed: int = 0,
    targets: Targets | None = None,
) -> DataFrame:
    """Return the input rows that ``balanced_sample`` selects, unchanged.

    Selection depends only on the row and the cell table, so profiles are recomputed inline to avoid
    shuffling or broadcasting texts or ids. Rows may be shuffled for the join with the cell table
    only if it has more than ``MAX_COLLECTED_CELLS`` cells.
    """
    profiles = profile_documents(docs)
    mixture = fit_mixture(
        profiles, _fill_missing_targets(targets or {}, profiles), keep_share
    )
    rows = _with_profile_columns(
        docs, TOPIC_BITS, row_struct(docs.columns).alias("row")
    )
    return (
        _draw_sample(rows, col("row"), mixture, seed).filter("selected").select("row.*")
    )


def profile_documents(docs: DataFrame, topic_bits: int = TOPIC_BITS) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens``.

    Intended for corpora without topics or token counts. Tokens are words. The topic is an
    unlabelled SimHash of the words of at least seven bytes, so texts with similar vocabulary tend
    to share a topic. Null and empty texts have 0 tokens and topic 0.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        return materialize(_with_profile_columns(docs, topic_bits), "profiles")


def smoothed_targets(
    profiles: DataFrame, dimensions: Sequence[str] = DIMENSIONS, exponent: float = 0.5
) -> Targets:
    """Return target tables that weight each value by its token count raised to ``exponent``.

    An exponent of 1 preserves the corpus distribution and 0 makes it uniform. Every value with
    tokens gets its own target, including null.
    """

    def compute_weights(dimension: str) -> DataFrame:
        return (
            profiles.groupBy(column(dimension).cast("string").alias("value"))
            .agg(F.sum(_token_count()).alias("tokens"))
            .filter("tokens > 0")
            .select("value", F.pow("tokens", lit(exponent)).alias("weight"))
        )

    return {name: materialize(compute_weights(name), "targets") for name in dimensions}


def fit_mixture(
    profiles: DataFrame, targets: Targets, keep_share: float = 0.5
) -> Mixture:
    """Fit sampling probabilities that keep ``keep_share`` of all ``n_tokens`` in the target mix.

    Documents are never oversampled. A value with too few tokens is kept in full, and its shortfall
    is redistributed proportionally within its dimension. If dimensions conflict, the first takes
    precedence. Null token counts are treated as 0, and cells with no tokens get probability 0.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("The share to keep must be above 0 and at most 1")
    cells = profiles.groupBy(*_cell_columns(targets)).agg(
        F.sum(_token_count()).alias("tokens")
    )
    keys = cells.columns[:-1]
    for key, weights in zip(keys, targets.values()):
        cells = _with_target_share(cells, key, weights)
    cells = materialize(cells, "cells")
    fit = _fit_on_driver if cells.count() <= MAX_COLLECTED_CELLS else _fit_on_spark
    return Mixture(targets, *fit(cells, keys, keep_share))


def sample_mixture(profiles: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row's id, dimensions, token count, ``probability`` and ``selected`` flag.

    The random draw is a hash of the seed and id, so it is deterministic across runs. Rows with the
    same id, including a null id, get the same draw.
    """
    profile = struct("doc_id", *columns(mixture.targets), "n_tokens")
    return _draw_sample(profiles, profile, mixture, seed).select(
        "row.*", "probability", "selected"
    )


def _fill_missing_targets(targets: Targets, profiles: DataFrame) -> Targets:
    return {
        **targets,
        **smoothed_targets(profiles, [d for d in DIMENSIONS if d not in targets]),
    }


def _with_profile_columns(
    docs: DataFrame, topic_bits: int, *passthrough_cols: Column
) -> DataFrame:
    @arrow_udf("topic long, n_tokens long")
    def profile_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], 4 * MIB)
        return pa.concat_arrays(
            [_topic_and_length(batch["text"], topic_bits) for batch in batches]
        )

    label_cols = [col(name).cast("string") for name in ("source", "lang")]
    text_profile = evaluate_once(profile_texts(sanitized_text())).alias("of_text")
    profiles = docs.select(doc_id(), *label_cols, *passthrough_cols, text_profile)
    return profiles.select("*", "of_text.*").drop("of_text")


def _topic_and_length(texts: pa.Array, topic_bits: int) -> pa.StructArray:
    words = split_words(texts)
    is_long_word = (pc.binary_length(words.vocabulary).to_numpy() >= 7)[words.codes]
    hashes = words.hashes().view(np.int64)
    n_long_words = sum_runs(is_long_word, words.offsets)
    topic = np.zeros(len(texts), np.int64)
    for bit in range(topic_bits):
        topic |= (
            2 * sum_runs(hashes >> bit & is_long_word, words.offsets) > n_long_words
        ) << bit
    return pa.StructArray.from_arrays(
        [topic, np.diff(words.offsets)], ["topic", "n_tokens"]
    )


def _draw_sample(
    profiles: DataFrame, row: Column, mixture: Mixture, seed: int
) -> DataFrame:
    """Return each profile's ``row`` with its sampling ``probability`` and ``selected`` flag."""
    draw = shiftrightunsigned(xxhash64(lit(f"mix {seed}"), "doc_id"), 11) / 2.0**53
    keyed_df = profiles.select(
        row.alias("row"), draw.alias("draw"), *_cell_columns(mixture.targets)
    )
    if isinstance(mixture.cells, DataFrame):
        keyed_df = join(
            keyed_df, mixture.cells, mixture.cells.columns[:-1], how="left", hot="left"
        )
    else:
        cells = profiles.sparkSession.createDataFrame(mixture.cells)
        keyed_df = broadcast_left_join(keyed_df, cells.columns[:-1], cells)
    probability = coalesce("probability", lit(0.0))
    return keyed_df.select(
        "row",
        probability.alias("probability"),
        (col("draw") < probability).alias("selected"),
    )


def _token_count() -> Column:
    return greatest(col("n_tokens").cast("long"), lit(0))


def _cell_columns(targets: Targets) -> list[Column]:
    def build_cell_key(dimension: str) -> Column:
        value = column(dimension).cast("string")
        if isinstance(targets[dimension], DataFrame):
            return value
        return when(
            value.isin([key for key in targets[dimension] if key is not None]), value
        )

    return [build_cell_key(name).alias(f"cell_{name}") for name in targets]


def _with_target_share(cells: DataFrame, key: str, weights: Weights) -> DataFrame:
    """Add ``share_KEY``, the target share of each cell's value in one dimension."""
    if not isinstance(weights, DataFrame):
        value_array = pa.array(list(weights), pa.string())
        weight_array = pa.array(
            [float(weight) for weight in weights.values()], pa.float64()
        )
        weights = cells.sparkSession.createDataFrame(
            pa.table({"value": value_array, "weight": weight_array})
        )
    weight = col("weight").cast("double")
    min_weight, total = weights.agg(F.min(weight), F.sum(weight)).first()
    if (min_weight or 0) < 0:
        raise ValueError("A target weight is negative")
    share_col = f"share_{key}"
    shares = weights.select(col("value").cast("string"), weight / (total or 1)).toDF(
        key, share_col
    )
    joined = join(cells, shares, [key], how="left", hot="left")
    return joined.withColumn(share_col, coalesce(column(share_col), lit(0.0)))


def _fit_on_driver(
    stored: DataFrame, keys: list[str], keep_share: float
) -> tuple[pa.Table, float]:
    cells = stored.orderBy(*columns([*keys, "tokens"])).toArrow()
    marginals = []
    for key in keys:
        encoded = cells[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes, shares = encoded.indices.to_numpy(), np.zeros(len(encoded.dictionary))
        shares[codes] = cells[f"share_{key}"].to_numpy()
        marginals.append((codes, shares))
    tokens = cells["tokens"].to_numpy().astype(float)
    probability = _rake(tokens, marginals, keep_share * tokens.sum())

    expected_shares = tokens * probability / (tokens @ probability or 1)
    gaps = [
        abs(np.bincount(codes, expected_shares) - shares).max(initial=0)
        for codes, shares in marginals
    ]
    fitted = cells.select(keys).append_column("probability", pa.array(probability))
    return fitted, float(max(gaps, default=0))


def _rake(
    tokens: np.ndarray, marginals: list[tuple[np.ndarray, np.ndarray]], budget: float
) -> np.ndarray:
    """Scale the cells to each marginal in turn until the probabilities converge.

    A marginal holds each cell's encoded value in one dimension and each value's target share.
    """
    factor = (tokens > 0).astype(float)
    for codes, shares in marginals:
        factor *= shares[codes] > 0
    allocations = [
        (codes, _allocate_budget(shares, np.bincount(codes, tokens * factor), budget))
        for codes, shares in marginals
    ]
    for _ in range(_MAX_SWEEPS):
        prev_factor = factor
        for codes, allocation in reversed(allocations):
            expected = np.bincount(codes, tokens * np.minimum(factor, 1))
            factor = np.minimum(
                factor * (allocation / np.maximum(expected, 1e-12))[codes], _MAX_FACTOR
            )
        if np.allclose(
            factor, prev_factor, rtol=_RELATIVE_TOLERANCE, atol=_ABSOLUTE_TOLERANCE
        ):
            break
    return np.minimum(factor, 1).round(9)


def _allocate_budget(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to ``shares``, capped at each value's available tokens."""
    allocation = np.zeros(len(shares))
    nonzero_indices = np.flatnonzero(shares)
    order = nonzero_indices[
        np.argsort(available[nonzero_indices] / shares[nonzero_indices])
    ]
    remaining_shares = np.cumsum(shares[order][::-1])[::-1]
    for i, remaining_share in zip(order, remaining_shares):
        allocation[i] = min(available[i], budget * shares[i] / remaining_share)
        budget -= allocation[i]
    return allocation


def _fit_on_spark(
    cells: DataFrame, keys: list[str], keep_share: float
) -> tuple[DataFrame, float]:
    """Run the distributed equivalent of ``_fit_on_driver``, collecting only aggregates."""
    budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    is_eligible = least("tokens", *[column(f"share_{key}") for key in keys]) > 0
    cells = cells.withColumn("factor", is_eligible.cast("double"))
    for key in keys:
        cells = materialize(
            join(
                cells, _allocate_budget_on_spark(cells, key, budget), [key], hot="left"
            ),
            "cells",
        )
    probability = F.round(least("factor", lit(1.0)), 9)
    cells = _rake_on_spark(cells, keys).withColumn("probability", probability)

    expected_tokens = F.sum(col("tokens") * col("probability"))
    expected_total = cells.agg(expected_tokens).first()[0] or 1

    def compute_max_gap(key: str) -> float:
        gap = F.abs(
            expected_tokens / expected_total - F.max(column(f"share_{key}"))
        ).alias("gap")
        return cells.groupBy(column(key)).agg(gap).agg(F.max("gap")).first()[0] or 0.0

    return cells.select(*columns(keys), "probability"), max(map(compute_max_gap, keys))


def _allocate_budget_on_spark(cells: DataFrame, key: str, budget: float) -> DataFrame:
    """Compute each value's ``goal_KEY``, equivalent to ``_allocate_budget`` but without a sort.

    Uses water-filling: budget left unused by values capped at their available tokens raises the
    tokens per unit of share, until no more values are capped.
    """
    marginal = cells.groupBy(column(key)).agg(
        F.sum(col("tokens") * col("factor")).alias("available"),
        F.max(column(f"share_{key}")).alias("share"),
    )
    marginal = materialize(marginal, "values")
    available = col("available")
    share = col("share")
    tokens_per_share, prev_n_capped = 0.0, -1
    while True:
        is_capped = available <= share * tokens_per_share
        n_capped, capped_tokens, remaining_share = marginal.agg(
            count_if(is_capped),
            F.sum(when(is_capped, available)),
            F.sum(when(~is_capped, share)),
        ).first()
        if n_capped <= prev_n_capped or not remaining_share:
            allocation = least(available, share * tokens_per_share)
            return marginal.select(column(key), allocation.alias(f"goal_{key}"))
        tokens_per_share = (budget - (capped_tokens or 0)) / remaining_share
        prev_n_capped = n_capped


def _rake_on_spark(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Scale each cell's ``factor`` to each dimension's allocation in turn until convergence."""
    spark = cells.sparkSession
    factor = col("factor")
    prev_factor = col("before")
    expected = greatest(F.sum(col("tokens") * least(factor, lit(1.0))), lit(1e-12))
    new_factor = least(factor * col("scale"), lit(_MAX_FACTOR))
    has_changed = (
        F.abs(factor - prev_factor)
        > _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * prev_factor
    )
    # Alternate reads and writes between two directories so disk usage does not grow per iteration.
    paths = cycle([scratch_path(spark, "factors"), scratch_path(spark, "factors")])
    for _ in range(_MAX_SWEEPS):
        cells = cells.withColumn("before", factor)
        for key, path in zip(reversed(keys), paths):
            scale = F.max(column(f"goal_{key}")) / expected
            with scratch_scope(spark):
                scales = materialize(
                    cells.groupBy(column(key)).agg(scale.alias("scale")), "scales"
                )
                rescaled = join(cells, scales, [key], hot="left").withColumn(
                    "factor", new_factor
                )
                rescaled.drop("scale").write.parquet(path, mode="overwrite")
            cells = read_parquet(spark, cells.schema, path)
        if cells.filter(has_changed).isEmpty():
            break
    return cells
