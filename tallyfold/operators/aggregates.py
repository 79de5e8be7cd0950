"""Grouped aggregations with map-side combining. Null keys are grouped like any other value."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyfold.functions.columns import column, columns, alias_columns
from tallyfold.functions.money import sum_where
from tallyfold.operators.columns import grouping_keys
from tallyfold.operators.folds import Pairwise, Vectorized, fold_by_key
from tallyfold.operators.joins import join


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Callable[[Column], Column] | Pairwise | Vectorized],
) -> DataFrame:
    """Group by ``keys`` and aggregate each measure with its own reducer.

    A reducer is an aggregate function such as ``F.sum``, or a binary function wrapped in
    ``Pairwise`` or ``Vectorized``. Only columns with wrapped reducers are processed in Python, via
    ``fold_by_key``. Measures keep their names, other columns are dropped, and duplicate key names
    are ignored.
    """
    keys = grouping_keys(rows, keys, list(reducers))
    python_reducers = {
        name: r for name, r in reducers.items() if isinstance(r, Pairwise | Vectorized)
    }
    native_aggs = {
        name: r(column(name))
        for name, r in reducers.items()
        if name not in python_reducers
    }
    if not native_aggs:
        return fold_by_key(rows, keys, python_reducers)
    aggregated = rows.groupBy(*columns(keys)).agg(*alias_columns(native_aggs))
    if python_reducers:
        aggregated = join(
            aggregated, fold_by_key(rows, keys, python_reducers), keys, hot="neither"
        )
    return aggregated.select(*columns([*keys, *reducers]))


def conditional_sums(
    rows: DataFrame,
    keys: Sequence[str],
    category_col: str,
    categories: Sequence[str],
    value_col: str,
    other_label: str | None = "other",
) -> DataFrame:
    """Pivot in a single pass to one ``sum_<category>`` column per listed category, 0 if absent.

    Unless ``other_label`` is None, an extra column sums all other rows, including null categories.
    """
    keys = grouping_keys(rows, keys, [category_col, value_col])
    conditions = [
        (category, column(category_col) == category) for category in categories
    ]
    if other_label is not None:
        is_listed = coalesce(column(category_col).isin(list(categories)), lit(False))
        conditions.append((other_label, ~is_listed))
    sums = {
        f"sum_{label.lower()}": sum_where(cond, column(value_col))
        for label, cond in conditions
    }
    if len(sums) < len(conditions):
        raise ValueError(
            f"The categories {list(categories)} do not give different column names"
        )
    return rows.groupBy(*columns(keys)).agg(*alias_columns(sums))
