"""Pipeline that turns raw documents into token shards for training.

Each stage reads the full output of the previous one. Results are checkpointed as Parquet on the
cluster's shared storage, so losing an executor recomputes at most part of one stage. Extra columns
pass through all stages but the last, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--stage-folder FOLDER]
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.corpus import limit_arrow_batch_size
from tallyfold.llm.decontamination import drop_contaminated
from tallyfold.llm.language import filter_by_language_score, train_language_model
from tallyfold.llm.mixing import filter_to_balanced_sample
from tallyfold.llm.near_duplicates import drop_near_duplicates
from tallyfold.llm.queries import TRAINING_VOCABULARY
from tallyfold.llm.shards import write_training_shards
from tallyfold.llm.vocabularies import tokenizer_file
from tallyfold.sources.locations import Location, literal_pattern
from tallyfold.sources.publish import publish_table, require_disjoint_paths
from tallyfold.sources.scratch import scratch_path, scratch_scope
from tallyfold.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents without a confident prediction.

    Null and empty texts are dropped. Rows with a null ``lang`` are labeled but not trained on.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, and all rows with a null id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half of the tokens, rebalancing sources, languages and topics.

    Null counts as a separate source or language. Duplicate rows are kept or dropped together.
    """
    return filter_to_balanced_sample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shards in training order and return their index. Empty texts add no tokens."""
    output_path = output or scratch_path(spark, "shards")
    return write_training_shards(docs, output_path, tokenizer_file(TRAINING_VOCABULARY))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stage_folder: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the shard index.

    Shards are published to ``output``, or to a scratch path that lasts until the application ends.
    If ``stage_folder`` is set, each stage is checkpointed there under its name, and an interrupted
    run resumes after the last completed stage. Use a new folder whenever the input changes.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    output = output or scratch_path(spark, "shards")
    stage_folder = stage_folder or scratch_path(spark, "stages")
    require_disjoint_paths(spark, [stage_folder], input_paths)
    require_disjoint_paths(spark, [output], [*input_paths, stage_folder])

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        checkpoint = Location(spark, stage_folder) / name
        if not checkpoint.exists():
            with scratch_scope(spark), limit_arrow_batch_size(spark):
                publish_table(stage(spark, docs, sf_dir), str(checkpoint))
        docs = spark.read.parquet(literal_pattern(str(checkpoint)))
        log.info("%d documents are left after %s", docs.count(), name)
    return write_tokens(spark, docs, sf_dir, output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to token shards for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to publish the shards")
    parser.add_argument(
        "--stage-folder", help="keep each stage's result here, and resume from it"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    index = run(spark, args.data_dir, args.output, args.stage_folder)
    log.info("%d sequences are in %s", index.count(), args.output)


if __name__ == "__main__":
    main()
