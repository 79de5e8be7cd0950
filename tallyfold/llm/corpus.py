"""Helpers for selecting document text and filtering documents by id."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from tallyfold.functions.columns import row_struct
from tallyfold.operators.joins import anti_join, join_lookup, semi_join
from tallyfold.settings import unless_set
from tallyfold.sources.scratch import materialize

# At this limit, the broadcast hash table is about 100 MB.
MAX_BROADCAST_IDS = 1_500_000


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitized_text())


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Default Arrow batches to 6 MB in this context. The JVM and Python each buffer one off-heap."""
    return unless_set(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "6m")


def join_aggregate(df: DataFrame, agg_df: DataFrame) -> DataFrame:
    """Join ``df`` to its aggregate on the aggregate's first column, tolerating key skew."""
    return join_lookup(df, materialize(agg_df, "summary"))


def semi_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the materialized ``ids_df``. The join is null-safe."""
    return _filter_by_id(docs, ids_df, "semi")


def anti_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the materialized ``ids_df``."""
    return _filter_by_id(docs, ids_df, "anti")


def _filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, broadcasting the ids if their count is within the limit.

    Otherwise the documents are shuffled, with rows for hot or null ids spread over many tasks.
    """
    ids = ids_df.select("doc_id").alias("chosen")
    if ids.count() > MAX_BROADCAST_IDS:
        packed = docs.select(doc_id(), row_struct(docs.columns).alias("row"))
        return (semi_join if how == "semi" else anti_join)(
            packed, ids, ["doc_id"]
        ).select("row.*")
    join_condition = col("docs.doc_id").eqNullSafe(col("chosen.doc_id"))
    return docs.alias("docs").join(broadcast(ids), join_condition, how)
