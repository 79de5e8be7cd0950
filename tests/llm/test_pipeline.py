"""End-to-end pipeline tests on synthetic data, plus operator fault tolerance and query plan checks."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tallyfold.llm import queries
from tallyfold.llm.decontamination import contamination
from tallyfold.llm.fingerprints import fingerprint_documents
from tallyfold.llm.near_duplicates import near_duplicate_classes
from tallyfold.llm.shards import read_layout, write_training_shards
from tallyfold.llm.vocabularies import tokenizer_file
from tallyfold.sources.scratch import materialize
from tallyfold.sources.tables import read_table
from tests.llm.support import documents, generate_text, replace_words
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    plans_of_writes,
    with_settings,
    write_parquet,
)
from tests.test_lost_tasks import fail_first_task_attempt

QUESTION = generate_text("question", 20)
CLEAN_DOCS = [
    (n, generate_text(n, 120, lang), lang, "hot" if n % 5 else "rare")
    for n, lang in enumerate(["en", "en", "de"] * 50)
]
BAD_DOCS_BY_STAGE = {
    "language_id": [(200, None, "en"), (201, "", None), (202, "12 34", "en", "hot")],
    "near_dedup": [
        (210, CLEAN_DOCS[0][1]),
        (211, replace_words(CLEAN_DOCS[1][1], [60])),
        CLEAN_DOCS[2],
    ],
    "decontamination": [
        (220, f"{generate_text('host', 100)} {QUESTION.title()}", "en", "hot")
    ],
}


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    schema = StructType.fromDDL("item_id long, text string")
    write_parquet(data_dir / "benchmark.parquet", schema, [(1, QUESTION)])
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS),
    )


def test_filters_bad_docs_per_stage_and_writes_remaining_docs(spark, corpus, tmp_path):
    docs_df = read_table(spark, corpus, "documents")
    schema = docs_df.schema
    expected = sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        assert docs_df.schema == schema
        if name in BAD_DOCS_BY_STAGE:
            for row in BAD_DOCS_BY_STAGE[name]:
                expected.remove(row)
            assert_rows_equal(
                docs_df.select("doc_id", "text"), [row[:2] for row in expected]
            )

    sampled_rows = docs_df.collect()
    assert 0.35 < len(sampled_rows) / len(CLEAN_DOCS) < 0.65
    assert sum(row.source == "rare" for row in sampled_rows) / len(sampled_rows) > 0.25

    index = corpus_pipeline.run(spark, corpus, str(tmp_path / "shards")).collect()
    assert {n for row in index for n in row.doc_ids} == {
        row.doc_id for row in sampled_rows
    }
    assert read_layout(str(tmp_path / "shards")).n_sequences == len(index)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    output_dir = tmp_path / "shards"
    checkpoint_dir = tmp_path / "stages [1]"
    failing_stages = [(name, interrupt) for name, _ in stages]
    expected = corpus_pipeline.run(spark, corpus).collect()

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus, str(output_dir), str(checkpoint_dir))
    assert sorted(entry.name for entry in checkpoint_dir.iterdir()) == [
        "language_id",
        "near_dedup",
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(
        [corpus, str(output_dir), "--stage-folder", str(checkpoint_dir)]
    )
    assert_rows_equal(spark.read.parquet(str(output_dir / "index")), expected)


def test_rejects_output_path_overlapping_input(spark, corpus):
    with pytest.raises(ValueError, match="overlaps the input"):
        corpus_pipeline.run(spark, corpus, output=corpus)


def test_empty_corpus_returns_empty_index(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_task_retries_do_not_change_results(spark, corpus, tmp_path):
    docs_df, benchmark_df = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    ranks_path = tokenizer_file(queries.TRAINING_VOCABULARY)
    operators = [
        near_duplicate_classes,
        lambda df: contamination(df, benchmark_df),
        lambda df: write_training_shards(df, str(tmp_path / "shards"), ranks_path),
    ]
    for operator in operators:
        expected = operator(docs_df).collect()
        with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
            assert_rows_equal(
                operator(fail_first_task_attempt(docs_df.select("doc_id", "text"))),
                expected,
            )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.url_verdicts,
        queries.personal_data_spans,
        lambda spark, data_dir: fingerprint_documents(
            read_table(spark, data_dir, "documents")
        ),
    ],
    ids=["licenses", "urls", "personal data", "fingerprints"],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_tables, query
):
    with plans_of_writes() as plans:
        plans.append(get_physical_plan(query(spark, small_tables)))
    for forbidden_node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert forbidden_node not in "".join(plans)
