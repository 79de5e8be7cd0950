"""URL classification using site rules and association rules mined from labelled URLs.

Only DataFrame operations are used. Each distinct URL is classified once.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)
from pyspark.sql.types import StructType

from tallyfold.functions.columns import evaluate_once
from tallyfold.operators.joins import join
from tallyfold.sources.scratch import materialize, materialize_result
from tallyfold.sources.tables import create_literal_table

ALLOW, BLOCK = "allow", "block"

_MINED_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, rarest string"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. The result is empty if the URL is null or has no ``://``.
    """
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``.

    The result is empty if the URL is null or has no ``://``.
    """
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct lowercase tokens, each prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host:"),
            tokenize_part(2, "path:"),
            tokenize_part(3, "query:"),
        )
    )


def classify_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Return ``host``, ``path`` and ``verdict`` for every (page_id, url) row, including duplicates.

    A matching site ``rule`` takes precedence, then the ``mined_rule``, then the default. The mined
    rule, its verdict and its confidence are included even when a site rule overrides it.
    """
    pages = pages.select("page_id", col("url").cast("string"))
    for matches in (
        match_site_rules(pages, site_rules),
        match_mined_rules(pages, mined_rules),
    ):
        pages = join(pages, matches, ["url"], how="left", hot="left")
    return pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", "mined_verdict", lit(default)).alias("verdict"),
        "mined_rule",
        "mined_verdict",
        "confidence",
    )


def match_site_rules(pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each distinct ``url`` that matches a site rule.

    A (host, path, verdict) rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule wins; ties go to the blocking rule, then the longer host. Rules
    containing nulls are ignored.
    """
    rules = site_rules.select("host", "path", "verdict").dropna()
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = array(
        *[substring_index("full_host", ".", -n) for n in range(1, max_depth + 1)]
    )
    url_domains = (
        pages.select("url")
        .distinct()
        .select("url", evaluate_once(url_host(col("url"))).alias("full_host"))
        .select("url", explode(array_distinct(domains)).alias("host"))
    )
    rule = concat("host", "path")
    priority = struct(length(rule), col("verdict") == BLOCK, length("host"))
    return (
        join(url_domains, rules, ["host"])
        .filter(url_path(col("url")).startswith(col("path")))
        .groupBy("url")
        .agg(max_by(struct(rule.alias("rule"), "verdict"), priority).alias("best"))
        .select("url", "best.*")
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_urls: int = 20,
) -> DataFrame:
    """Mine association rules (``tokens`` -> ``verdict``) from all distinct (url, verdict) rows.

    A rule must meet ``min_support`` (a fraction of the rows), ``min_urls`` and ``min_confidence``.
    It is pruned if removing one of its tokens gives equal or higher confidence. Rows containing
    nulls are ignored. Support and confidence use all of a URL's tokens; rule length is unlimited.
    """
    spark = labelled_urls.sparkSession

    def build_rules() -> DataFrame:
        examples = materialize(
            labelled_urls.select("url", "verdict").dropna().distinct(), "examples"
        )
        total = examples.count()
        min_count = max(min_support * total, min_urls - 0.5)
        if total == 0 or min_count > total:
            return create_literal_table(
                spark, [], StructType.fromDDL(_MINED_RULES_SCHEMA)
            )

        items = materialize(_find_frequent_items(examples, min_count), "items")
        levels = _mine_itemsets(
            materialize(_build_baskets(examples, items), "baskets"), min_count
        )
        confidence = col("confidence")
        rules = (
            reduce(DataFrame.unionByName, levels)
            .filter((confidence >= min_confidence) & (confidence > col("rival")))
            .select(
                "items", "verdict", "confidence", (col("hits") / total).alias("support")
            )
        )
        return _expand_rules(rules, items, len(levels)).to(
            StructType.fromDDL(_MINED_RULES_SCHEMA)
        )

    return materialize_result(spark, "url-rules", build_rules)


def match_mined_rules(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """For each distinct ``url``, return the highest-confidence rule whose tokens it all contains.

    URLs without a match are omitted. Ties go to the rule with higher support, then the blocking
    rule. Joining on each rule's rarest token acts as an inverted index, so a URL is only checked
    against rules it is likely to match.
    """
    probes = (
        pages.select("url")
        .distinct()
        .select("url", evaluate_once(url_tokens(col("url"))).alias("present"))
        .withColumn("rarest", explode("present"))
    )
    priority = struct("confidence", "support", "verdict", "tokens")
    return (
        join(probes, mined_rules, ["rarest"])
        .filter(size(array_except("tokens", "present")) == 0)
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select(
            "url",
            array_join("best.tokens", " ").alias("mined_rule"),
            col("best.verdict").alias("mined_verdict"),
            "best.confidence",
        )
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url, lit("")), r"(?s)://([^/?#]*)([^?#]*)(.*)", group
    )


def _token_occurrences(examples: DataFrame) -> DataFrame:
    return examples.select(
        unhex(md5(concat(md5("url"), "verdict"))).alias("example"),
        "verdict",
        url_tokens(col("url")).alias("tokens"),
    ).select("example", "verdict", explode_outer("tokens").alias("token"))


def _find_frequent_items(examples: DataFrame, min_count: float) -> DataFrame:
    """Find frequent ``tokens``, grouping those in exactly the same examples into one ``item``."""
    hash_parts = [
        conv(substring(F.hex("example"), pos, 15), 16, 10).cast("long")
        for pos in (1, 17)
    ]
    return (
        _token_occurrences(examples)
        .groupBy("token")
        .agg(
            count("token").alias("uses"),
            array(*map(bit_xor, hash_parts)).alias("digest"),
        )
        .filter(col("uses") >= greatest(lit(min_count), lit(1)))
        .groupBy("uses", "digest")
        .agg(F.min("token").alias("item"), collect_list("token").alias("tokens"))
        .drop("digest")
    )


def _build_baskets(examples: DataFrame, items: DataFrame) -> DataFrame:
    """Count ``urls`` per distinct ``basket`` and verdict. Basket items are sorted rarest first."""
    return (
        join(
            _token_occurrences(examples),
            items.select("item", "uses"),
            ["token"],
            ["item"],
            hot="left",
        )
        .groupBy("example", "verdict")
        .agg(sort_array(collect_list(struct("uses", "item")))["item"].alias("basket"))
        .groupBy("basket", "verdict")
        .agg(count("*").alias("urls"))
    )


def _mine_itemsets(baskets: DataFrame, min_count: float) -> list[DataFrame]:
    """Mine the itemsets that could form all or part of a rule, returning one DataFrame per length.

    An item only raises a rule's confidence by excluding ``misses``, the URLs with another verdict.
    If it excludes none from an itemset, it excludes none from any superset either, so redundant and
    infrequent itemsets can be pruned without losing rules. ``rival`` is the highest confidence
    among an itemset's subsets with one item removed.
    """
    occurrences = baskets.withColumns(
        {"items": array().cast("array<string>"), "last": lit(-1)}
    )
    levels, frontier = [], None
    while True:
        occurrences = (
            occurrences.select("*", posexplode("basket").alias("place", "item"))
            .filter("place > last")
            .withColumns(
                {"items": array_append("items", col("item")), "last": col("place")}
            )
            .drop("place", "item")
        )
        itemsets = _count_frequent_itemsets(occurrences, min_count)
        if frontier is None:
            itemsets = itemsets.withColumn("rival", lit(0.0))
        else:
            itemsets = _prune_redundant_itemsets(itemsets, frontier)
        levels.append(materialize(itemsets, "item-sets"))
        frontier = levels[-1].filter("misses > 0")
        if frontier.isEmpty():
            return levels
        occurrences = join(
            occurrences, frontier.select("items").distinct(), ["items"], hot="left"
        )


def _count_frequent_itemsets(occurrences: DataFrame, min_count: float) -> DataFrame:
    """Compute counts and confidence for (itemset, verdict) pairs that reach ``min_count``."""
    return (
        occurrences.groupBy("items", "verdict")
        .agg(F.sum("urls").alias("hits"))
        .groupBy("items")
        .agg(
            F.sum("hits").alias("seen"),
            collect_list(struct("verdict", "hits")).alias("each"),
        )
        .select("items", "seen", inline("each"))
        .filter(col("hits") >= min_count)
        .withColumns({"misses": expr("seen - hits"), "confidence": expr("hits / seen")})
        .drop("seen")
    )


def _prune_redundant_itemsets(itemsets: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets all appear in ``prev_level`` with more misses."""
    subsets = transform("items", lambda item: array_except("items", array(item)))
    exploded = itemsets.withColumn("fewer", explode(subsets))
    subset_stats = prev_level.selectExpr(
        "items AS fewer", "verdict", "misses AS rival_misses", "confidence AS rival"
    )
    return (
        join(exploded, subset_stats, ["fewer", "verdict"], hot="neither")
        .filter("misses < rival_misses")
        .groupBy(*itemsets.columns)
        .agg(F.max("rival").alias("rival"), count("*").alias("needed"))
        .filter(col("needed") == size("items"))
        .drop("needed")
    )


def _expand_rules(rules: DataFrame, items: DataFrame, max_length: int) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' tokens."""
    rule_items = rules.select("*", posexplode("items").alias("place", "item"))
    choices = sort_array(collect_list(struct("place", "tokens")))["tokens"]
    expanded = (
        join(rule_items, items, ["item"], hot="left")
        .groupBy(*rules.columns)
        .agg(choices.alias("choices"))
    )
    token_cols = [f"token{pos}" for pos in range(max_length)]
    for pos, name in enumerate(token_cols):
        expanded = expanded.withColumn(name, explode_outer(get("choices", pos)))
    tokens = sort_array(array_compact(array(*token_cols))).cast("array<string>")
    return expanded.withColumns({"tokens": tokens, "rarest": col(token_cols[0])})
