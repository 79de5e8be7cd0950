"""Predefined queries over a directory of ``documents``, ``benchmark``, ``pages`` and ``labels``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyfold.llm import mixing, url_filter
from tallyfold.llm.decontamination import contamination
from tallyfold.llm.language import identify_languages, train_language_model
from tallyfold.llm.licenses import scan_licenses
from tallyfold.llm.near_duplicates import near_duplicate_classes
from tallyfold.llm.personal_data import BASE_DETECTORS, find_personal_data
from tallyfold.llm.shards import write_training_shards
from tallyfold.llm.token_counts import count_tokens
from tallyfold.llm.url_filter import ALLOW, BLOCK
from tallyfold.llm.vocabularies import read_unigram_scores, tokenizer_file
from tallyfold.operators.columns import union_by_name
from tallyfold.operators.joins import join
from tallyfold.sources.scratch import scratch_path
from tallyfold.sources.tables import create_literal_table, read_table, read_tables

TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Site rules for the crawl: (host, path prefix, verdict).
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination: how many words are covered by benchmark 10-grams."""
    return contamination(*read_tables(spark, data_dir, "documents", "benchmark")).drop(
        "item_ids"
    )


def training_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to shared scratch storage as shuffled token shards; return the index."""
    return write_training_shards(
        read_table(spark, data_dir, "documents"),
        scratch_path(spark, "shards"),
        tokenizer_file(TRAINING_VOCABULARY, tokenizer_dir),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus, rebalanced across sources, languages and topics."""
    return mixing.balanced_sample(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site rule, falling back to rules mined from ``labelled_urls``."""
    pages, labels = read_tables(spark, data_dir, "pages", "labels")
    schema = StructType.fromDDL("host string, path string, verdict string")
    site_rules = create_literal_table(spark, SITE_RULES, schema)
    mined_rules = url_filter.mine_url_rules(labelled_urls(pages, labels, site_rules))
    return url_filter.classify_urls(pages, site_rules, mined_rules)


def labelled_urls(
    pages: DataFrame, labels: DataFrame, site_rules: DataFrame
) -> DataFrame:
    """Return the ``verdict`` for each distinct ``url`` that has a site rule or a review.

    Pages are joined to ``labels`` on the document id at the end of the URL path, and blocked for
    low quality or toxicity. Site rules override reviews, and conflicting reviews resolve to block.
    """
    doc_id = regexp_extract(
        url_filter.url_path(col("url")), r"/([0-9]+)(/|\.\w+)?\z", 1
    )
    urls = pages.select("url").distinct().withColumn("doc_id", doc_id.try_cast("long"))
    should_block = (col("quality") == 0) | (col("toxic") == 1)
    reviews = labels.select(
        "doc_id", when(should_block, BLOCK).when(~should_block, ALLOW).alias("review")
    )
    reviewed_urls = join(
        urls.filter("doc_id IS NOT NULL"), reviews, ["doc_id"], hot="left"
    )
    verdicts = union_by_name(
        [url_filter.match_site_rules(pages, site_rules), reviewed_urls]
    )
    return verdicts.groupBy("url").agg(
        coalesce(F.max("verdict"), F.max("review")).alias("verdict")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a 32,000-piece unigram model."""
    scores = read_unigram_scores(tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), scores)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of the four base kinds."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )
