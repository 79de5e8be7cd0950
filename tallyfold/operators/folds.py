"""Reduce values by key with user-defined binary reducers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.functions.columns import columns
from tallyfold.operators.columns import grouping_keys


class Pairwise(NamedTuple):
    """A wrapper that distinguishes a binary reducer from an aggregate function."""

    combine: Callable[[Any, Any], Any]

    def __call__(self, left: Any, right: Any) -> Any:
        return self.combine(left, right)


class Vectorized(NamedTuple):
    """A reducer that combines two Arrow arrays element-wise, much faster than a scalar reducer."""

    combine: Callable[[pa.Array, pa.Array], pa.Array]


Reducer = Vectorized | Callable[[Any, Any], Any]


def fold_by_key(
    rows: DataFrame, keys: Sequence[str], reducers: Mapping[str, Reducer]
) -> DataFrame:
    """Return one row per key, combining each measure's non-null values pairwise with its reducer.

    A reducer is a plain function such as ``lambda a, b: a + b``, or is ``Vectorized``. It must be
    associative and commutative, and its results must fit the column's type. There is no initial
    value: a single value is returned unchanged, and a group with no values produces null.

    Each partition is reduced before the shuffle, so even the largest group shuffles only one row
    per partition, and a task holds only one Arrow batch at a time.
    """
    keys = grouping_keys(rows, keys, list(reducers))
    if not keys:
        raise ValueError("Expected one or more keys")
    projected_df = rows.select(*columns([*keys, *reducers]))
    reduce_batches = partial(
        _reduce_sorted_partition, key_count=len(keys), reducers=list(reducers.values())
    )

    def reduce_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*columns(keys)).mapInArrow(
            reduce_batches, projected_df.schema
        )

    return reduce_partitions(
        reduce_partitions(projected_df).repartition(*columns(keys))
    )


def _reduce_sorted_partition(
    batches: Iterator[pa.RecordBatch], key_count: int, reducers: Sequence[Reducer]
) -> Iterator[pa.RecordBatch]:
    """Reduce a key-sorted partition. Groups can span batches, so each batch's last is carried over."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        keys, measures = batch.columns[:key_count], batch.columns[key_count:]
        is_group_start = np.logical_or.reduce(
            [_group_start_mask(_encode_key(key)) for key in keys]
        )
        group_ids = np.cumsum(is_group_start) - 1
        reduced_batch = pa.RecordBatch.from_arrays(
            [key.filter(is_group_start) for key in keys]
            + [
                _reduce_groups(values, group_ids, reducer)
                for values, reducer in zip(measures, reducers)
            ],
            schema=batch.schema,
        )
        pending_group = reduced_batch[-1:]
        yield reduced_batch[:-1]
    if pending_group is not None:
        yield pending_group


def _reduce_groups(
    values: pa.Array, group_ids: np.ndarray, reducer: Reducer
) -> pa.Array:
    """Reduce each group to one value. Each pass halves all groups by combining adjacent pairs."""
    result_indices = np.full(group_ids[-1] + 1, -1)
    group_ids = group_ids[values.is_valid().to_numpy(zero_copy_only=False)]
    values = values.drop_null()
    while not (is_group_start := _group_start_mask(group_ids)).all():
        indices = np.arange(len(group_ids))
        is_right_operand = (
            indices - np.maximum.accumulate(indices * is_group_start)
        ) % 2 == 1
        right_indices = indices[is_right_operand]
        combined = _combine(
            reducer, values.take(right_indices - 1), values.take(right_indices)
        )
        indices[right_indices - 1] = len(values) + np.arange(len(right_indices))
        values = pa.concat_arrays([values, combined]).take(indices[~is_right_operand])
        group_ids = group_ids[~is_right_operand]
    result_indices[group_ids] = np.arange(len(group_ids))
    return values.take(pa.array(result_indices, mask=result_indices < 0))


def _combine(reducer: Reducer, left: pa.Array, right: pa.Array) -> pa.Array:
    if isinstance(reducer, Vectorized):
        return reducer.combine(left, right).cast(left.type)
    return pa.array(map(reducer, left.to_pylist(), right.to_pylist()), left.type)


def _encode_key(key: pa.Array) -> np.ndarray:
    """Dictionary-encode a key column as integers, with all nulls sharing one code."""
    return key.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _group_start_mask(codes: np.ndarray) -> np.ndarray:
    return np.diff(codes, prepend=-1) != 0
