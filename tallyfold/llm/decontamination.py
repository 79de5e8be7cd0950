"""Detect and remove documents that share n-grams with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from tallyfold.llm.corpus import anti_join_ids
from tallyfold.llm.postings import build_index, find_phrases, indexed_documents
from tallyfold.sources.scratch import materialize_result, scratch_path

WINDOW_WORDS = 10


def contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Index the documents and return their ``contamination_report`` for one benchmark."""
    spark = docs.sparkSession

    def build_report() -> DataFrame:
        index = build_index(docs, scratch_path(spark, "index"))
        return contamination_report(
            index, find_phrases(index, benchmark, ngram_size, slop)
        )

    return materialize_result(spark, "contamination", build_report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents with an exact benchmark n-gram match, leaving the rest unchanged.

    Rows that share an id, including a null id, are all dropped if any of them is contaminated.
    """
    spark = docs.sparkSession

    def find_contaminated_ids() -> DataFrame:
        index = build_index(docs, scratch_path(spark, "index"))
        return find_phrases(index, benchmark, ngram_size).select("doc_id").distinct()

    return anti_join_ids(
        docs, materialize_result(spark, "contaminated", find_contaminated_ids)
    )


def contamination_report(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize the ``find_phrases`` matches for each indexed row, including duplicate rows.

    Of a row's ``n_words``, ``n_hit`` are covered by an exact match and ``n_near`` by an exact or
    proximity match. Any exact match sets ``contaminated``. ``item_ids`` lists the ``n_items``
    benchmark items that match exactly, sorted as strings, and ``items_sha256`` is the digest of
    that list joined with commas. Items with a null id count toward coverage but are not listed.
    Null and empty texts have zero words.
    """
    span = struct("start", "end")
    is_exact = col("exact")
    matched_ids = array_compact(flatten(collect_set(when(is_exact, col("item_ids")))))
    match_stats = matches.groupBy("segment", "slot").agg(
        _count_covered_words(collect_list(when(is_exact, span))).alias("n_hit"),
        _count_covered_words(collect_list(span)).alias("n_near"),
        sort_array(array_distinct(matched_ids)).alias("item_ids"),
    )
    item_ids = coalesce("item_ids", array())
    return (
        indexed_documents(index)
        .join(match_stats, ["segment", "slot"], "left")
        .fillna(0, ["n_hit", "n_near"])
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size(item_ids).cast("long").alias("n_items"),
            sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
            "n_near",
            item_ids.alias("item_ids"),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span)[
        "covered"
    ]
