"""Null-safe equi-joins that resolve column name conflicts and salt hot keys.

To prevent null keys from matching, filter them out of the right side first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyfold.functions.columns import column, columns
from tallyfold.operators.columns import require_columns
from tallyfold.operators.skew import HotSides, is_broadcastable, salted_join

# Key hashes are 8 bytes each, so this caps the broadcast at 80 MB.
MAX_BROADCAST_KEYS = 10_000_000

# Broadcast threshold for ``join_lookup``, including per-row hash table overhead.
MAX_LOOKUP_BYTES = 100_000_000
_BYTES_PER_ROW, _BYTES_PER_FIELD = 48, 16


def join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str] | None = None,
    how: str = "inner",
    *,
    right_wins: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
    hot: HotSides = "both",
) -> DataFrame:
    """Perform a many-to-many ``inner``, ``left`` or ``full`` join, with the left columns first.

    A join key with the same name on both sides appears once. Any other shared column appears twice,
    with the ``suffixes``. With ``right_wins`` it appears once instead, and takes the right row's
    value, even if null, whenever a right row is present.

    Skew detection scans the keys of each large side included in ``hot``. Pass "left" if the right
    side has few rows per key, as an aggregate does, and "neither" if both sides do.
    """
    right_on = on if right_on is None else right_on
    if how not in ("inner", "left", "full"):
        raise ValueError(f"Unknown kind of join: {how!r}")
    _require_keys(left, right, on, right_on)

    left_aliases = {name: f"_l{index}" for index, name in enumerate(left.columns)}
    right_aliases = {name: f"_r{index}" for index, name in enumerate(right.columns)}
    left_keys = [left_aliases[k] for k in on]
    right_keys = [right_aliases[k] for k in right_on]
    left = left.toDF(*left_aliases.values())
    right = right.toDF(*right_aliases.values()).withColumn("_right_present", lit(True))
    joined_df = salted_join(left, right, left_keys, right_keys, how, hot)

    shared_keys = {a for a, b in zip(on, right_on) if a == b}
    conflicting_cols = (left_aliases.keys() & right_aliases.keys()) - shared_keys
    output_cols = []
    for name, alias in left_aliases.items():
        value = col(alias)
        if name in shared_keys and how == "full":
            value = coalesce(value, right_aliases[name])
        elif name in conflicting_cols and right_wins:
            value = when(col("_right_present"), col(right_aliases[name])).otherwise(
                value
            )
        elif name in conflicting_cols:
            name += suffixes[0]
        output_cols.append(value.alias(name))
    for name, alias in right_aliases.items():
        if name not in left_aliases:
            output_cols.append(col(alias).alias(name))
        elif name in conflicting_cols and not right_wins:
            output_cols.append(col(alias).alias(name + suffixes[1]))
    return joined_df.select(*output_cols)


def join_lookup(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a materialized lookup table of numbers and strings on its first column.

    The table should have few rows per key. It is broadcast if small; otherwise this is ``join``.
    """
    byte_lengths = [
        octet_length(column(name))
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    ]
    row_overhead = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(lookup_df.columns))
    sizes = lookup_df.agg(*map(F.sum, [row_overhead, *byte_lengths])).first()
    if sum(size or 0 for size in sizes) <= MAX_LOOKUP_BYTES:
        return join(
            df, broadcast(lookup_df), lookup_df.columns[:1], how=how, hot="neither"
        )
    return join(df, lookup_df, lookup_df.columns[:1], how=how, hot="left")


def semi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, without fan-out."""
    return _filter_by_keys(left, right, on, right_on or on, "semi")


def anti_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return _filter_by_keys(left, right, on, right_on or on, "anti")


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join a table that is expensive to shuffle on all columns of ``keys``.

    If the key count is small enough, the key hashes are broadcast to prefilter the table during
    the scan. Integer keys are no larger than their hashes, so they are broadcast directly and
    nothing is shuffled. With more keys, this falls back to a regular semi join.
    """
    if is_broadcastable(keys) or is_broadcastable(df):
        return semi_join(df, keys, keys.columns)
    first_field, *other_fields = keys.schema
    key_count, non_null_count = keys.agg(
        count("*"), count(column(first_field.name))
    ).first()
    if key_count <= MAX_BROADCAST_KEYS:
        if (
            not other_fields
            and isinstance(first_field.dataType, IntegralType)
            and non_null_count == key_count
        ):
            broadcast_keys = broadcast(keys.toDF("_wanted"))
            return df.join(
                broadcast_keys, column(first_field.name) == col("_wanted"), "semi"
            )
        key_hash = xxhash64(*columns(keys.columns))
        cast_keys = keys.to(df.select(*columns(keys.columns)).schema.toNullable())
        hashes_df = cast_keys.select(key_hash.alias("_key_hash")).distinct()
        df = df.join(broadcast(hashes_df), key_hash == col("_key_hash"), "semi")
    return semi_join(df, keys, keys.columns)


def _filter_by_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str],
    how: str,
) -> DataFrame:
    _require_keys(left, right, on, right_on)
    aliases = [f"_r{index}" for index in range(len(right_on))]
    keys = right.select(*columns(right_on)).toDF(*aliases).distinct()
    return salted_join(left, keys, on, aliases, how, hot="left")


def _require_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], right_on: Sequence[str]
) -> None:
    if not on or len(on) != len(right_on):
        raise ValueError(f"The keys do not pair up: {list(on)} and {list(right_on)}")
    require_columns(left, on, "The left table")
    require_columns(right, right_on, "The right table")
