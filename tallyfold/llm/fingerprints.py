"""Merkle trees over paragraphs and sections, as column expressions.

A paragraph is a line including its line feed. Sections use content-defined chunking: each ends
after a blank line or a paragraph whose hex digest starts with 0 or 1, so inserting a paragraph
changes its own section but no later ones. The root hashes the section digests, and each section
hashes its paragraph digests. Equal roots mean equal texts, and an edit is located by descending
only into the subtrees that differ.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_join,
    array_position,
    array_union,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallyfold.llm.corpus import select_texts
from tallyfold.llm.expressions import array_sum, let, array_cumsum

# A leaf is encoded as this many hex digits of its paragraph's SHA-256, followed by the paragraph
# length. Encoding leaves as strings lets Spark's array set functions run in linear time.
_LEAF_DIGITS = 32


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and full-text Merkle ``tree`` of each row, including duplicates."""
    return select_texts(docs).select("doc_id", merkle_tree(col("text")).alias("tree"))


def merkle_tree(text: Column) -> Column:
    """Build a struct of ``root`` and ``sections``, each section with a ``digest`` and ``leaves``.

    Null is treated as empty text, which has a root but no sections.
    """

    def encode_leaf(paragraph: Column) -> Column:
        def format_with_separator(digest: Column) -> Column:
            ends_section = (digest < "2") | (btrim(paragraph, lit(" \t\r\n")) == "")
            separator = when(ends_section, ";").otherwise(",")
            return concat(digest, length(paragraph).cast("string"), separator)

        return let(
            F.left(_digest("paragraph", paragraph), lit(_LEAF_DIGITS)),
            format_with_separator,
        )

    def build_section(leaves: Column) -> Column:
        return struct(
            _digest("section", leaves).alias("digest"),
            split(leaves, ",").alias("leaves"),
        )

    def build_tree(sections: Column) -> Column:
        root = _digest("document", array_join(sections["digest"], ","))
        return struct(root.alias("root"), sections.alias("sections"))

    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(r"[^\n]++\n?|\n"), 0)
    encoded = btrim(array_join(transform(paragraphs, encode_leaf), ""), lit(","))
    return let(
        transform(regexp_extract_all(encoded, lit("[^;]+"), 0), build_section),
        build_tree,
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two trees' distinct paragraphs, weighted by length.

    Differing roots add one character to the denominator, so only identical texts score 1.
    """
    left_leaves = _leaves(left["sections"])
    right_leaves = _leaves(right["sections"])
    common = array_intersect(left_leaves, right_leaves)
    union = array_union(left_leaves, right_leaves)
    return when(left["root"] == right["root"], 1.0).otherwise(
        _total_leaf_length(common) / (_total_leaf_length(union) + 1)
    )


def edited_range(left_tree: Column, right_tree: Column) -> Column:
    """Return the ``start`` and ``end`` in the left text of the paragraphs spanning all differences.

    Offsets are 0-based code points, end-exclusive, and are equal if the right text only inserts
    paragraphs. Matching sections are skipped from each end, and only the first differing one is
    compared leaf by leaf. Identical texts return null.
    """
    left = left_tree["sections"]
    right = right_tree["sections"]
    left_length = _total_leaf_length(_leaves(left))
    right_length = _total_leaf_length(_leaves(right))

    def build_range(start: Column) -> Column:
        max_suffix_length = least(left_length, right_length) - start
        suffix_length = least(
            _common_prefix_length(left, right, reverse), max_suffix_length
        )
        return struct(start.alias("start"), (left_length - suffix_length).alias("end"))

    prefix_length = _common_prefix_length(left, right, lambda nodes: nodes)
    return when(
        left_tree["root"] != right_tree["root"], let(prefix_length, build_range)
    )


def changed_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of each paragraph added to a document.

    Both inputs come from ``fingerprint_documents``; swap them to get the removed paragraphs. Only
    the new sections of documents with a changed root are compared. Moving a paragraph does not
    count as a change. Rows with the same id are versions of one document, and rows with a null id
    are ignored.
    """
    old, new = (
        df.filter("doc_id IS NOT NULL").select("doc_id", "tree.*") for df in (old, new)
    )
    changed_docs = new.join(
        old.select("doc_id", "root").distinct(), ["doc_id", "root"], "anti"
    )
    old_sections = old.join(
        changed_docs.select("doc_id").distinct(), "doc_id", "semi"
    ).select("doc_id", inline("sections"))
    section_lengths = transform(
        "sections", lambda section: _total_leaf_length(section["leaves"])
    )
    new_sections = (
        changed_docs.withColumn("end", array_cumsum(section_lengths))
        .select("doc_id", inline(arrays_zip("sections", "end")))
        .select("doc_id", "sections.*", "end")
        .join(
            old_sections.select("doc_id", "digest").distinct(),
            ["doc_id", "digest"],
            "anti",
        )
        .select(
            "doc_id",
            (col("end") - _total_leaf_length(col("leaves"))).alias("base"),
            col("leaves").alias("leaf"),
            array_cumsum(transform("leaves", _leaf_length)).alias("reach"),
        )
    )
    old_leaves = old_sections.select(
        "doc_id", explode("leaves").alias("leaf")
    ).distinct()
    end = col("base") + col("reach")
    return (
        new_sections.select("doc_id", "base", inline(arrays_zip("leaf", "reach")))
        .join(old_leaves, ["doc_id", "leaf"], "anti")
        .select(
            "doc_id", (end - _leaf_length(col("leaf"))).alias("start"), end.alias("end")
        )
    )


def _digest(level: str, content: Column) -> Column:
    """Hash content with its level as a domain separator, so no text collides with an inner node."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _leaves(sections: Column) -> Column:
    return flatten(sections["leaves"])


def _leaf_length(leaf: Column) -> Column:
    return substr(leaf, lit(_LEAF_DIGITS + 1)).cast("long")


def _total_leaf_length(leaves: Column) -> Column:
    return array_sum(transform(leaves, _leaf_length))


def _common_prefix_length(
    left: Column, right: Column, reorder: Callable[[Column], Column]
) -> Column:
    """Count the characters in the leading paragraphs two section arrays share after ``reorder``."""

    def count_leading_matches(a: Column, b: Column) -> Column:
        is_equal = zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    def compute_length(num_matched: Column) -> Column:
        a, b = (
            reorder(get(reorder(side["leaves"]), num_matched)) for side in (left, right)
        )
        sections_length = _total_leaf_length(
            _leaves(F.slice(reorder(left), 1, num_matched))
        )
        return sections_length + coalesce(
            _total_leaf_length(F.slice(a, 1, count_leading_matches(a, b))), lit(0)
        )

    return let(
        count_leading_matches(reorder(left["digest"]), reorder(right["digest"])),
        compute_length,
    )
