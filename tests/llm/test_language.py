"""Tests for language identification on held-out documents and against pure-Python naive Bayes."""

import math
from collections import Counter
from statistics import mean
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyfold.llm import language, queries
from tallyfold.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallyfold.sources.tables import read_table
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, get_physical_plan

TRAINING_ROWS = [
    (n, generate_text(n, 150, lang), lang)
    for n, lang in enumerate(["en", "de", "ru"] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, "en"), (90, "", "de"), (91, "unlabelled", None)]
    return train_language_model(documents(spark, TRAINING_ROWS + edge_case_rows))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs_df = read_table(spark, medium_tables, "documents")
    labels = dict(docs_df.select("doc_id", "lang").collect())
    rows = queries.document_languages(spark, medium_tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        n: crc32(b"%d" % n) % 5 == 0 for n in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in rows)

    relabelled_df = docs_df.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.document_languages(spark, str(tmp_path)), rows)


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    def count_ngrams(text):
        padded = f"  {text.lower().replace('!', ' ')}  "
        ngrams = [
            padded[end - n : end]
            for n in (1, 2, 3)
            for end in range(3, len(padded) + 1)
        ]
        return Counter(ngram for ngram in ngrams if ngram.strip())

    rows = [(1, "aab ab", "x"), (2, "ba", "x"), (3, "bba b", "y")]
    counts = {
        "x": count_ngrams("aab ab") + count_ngrams("ba"),
        "y": count_ngrams("bba b"),
    }
    vocabulary = counts["x"] + counts["y"]
    texts = ["b", "A!b", "bb", "abz"]
    model = train_language_model(documents(spark, rows))
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    for doc_id, lang, score in predictions_df.collect():
        doc_ngrams = count_ngrams(texts[doc_id])
        known_ngrams = [ngram for ngram in doc_ngrams.elements() if ngram in vocabulary]
        class_scores = {
            label: prior
            * math.prod(counts[label][ngram] + 0.1 for ngram in known_ngrams)
            / (counts[label].total() + 0.1 * (len(vocabulary) + 1)) ** len(known_ngrams)
            for label, prior in (("x", 2), ("y", 1))
        }
        assert lang == max(class_scores, key=class_scores.get)
        posterior = class_scores[lang] / sum(class_scores.values())
        assert score == pytest.approx(
            posterior * len(known_ngrams) / doc_ngrams.total(), abs=1e-5
        )


def test_model_is_independent_of_partitioning_and_chunk_size(spark, monkeypatch):
    baseline_model = train_language_model(documents(spark, TRAINING_ROWS, 1))
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 97)
    chunked_model = train_language_model(documents(spark, TRAINING_ROWS[::-1], 5))
    assert np.array_equal(
        baseline_model.log_probabilities, chunked_model.log_probabilities
    )


def test_handles_edge_case_texts(spark, model):
    mostly_german = (
        f"{generate_text('opening', 50_000)} {generate_text('rest', 150_000, 'de')}"
    )
    cases = {
        None: "und",
        "": "und",
        "12 + 3 \u0301 🙂": "und",
        mostly_german: "de",
        "СТЫЩ": "ru",
    }
    rows = [(None, text) for text in cases] * 2
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions] == [*cases.values()] * 2
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_filter_corrects_labels_and_drops_unidentified_documents(spark, model):
    valid_rows = [
        (1, generate_text("a", 20, "de"), "en"),
        (None, generate_text("b", 20, "ru"), None),
    ]
    docs_df = documents(
        spark, [*valid_rows, (3, None, "en"), (4, "404", "en"), (5, "未知の文字", "en")]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert_rows_equal(
        filtered_df,
        documents(spark, [(*valid_rows[0][:2], "de"), (*valid_rows[1][:2], "ru")]),
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_filter_drops_script_seen_only_as_training_noise(spark):
    # Synthetic noise: a sequence of unrelated ideographs mislabelled as English.
    noise_row = (100, "".join(map(chr, range(0x4E00, 0x5600))), "en")
    rare_language_row = (101, generate_text("rare", 30, "ru"), "ru")
    english_text = generate_text("much", 20_000)
    docs_df = documents(
        spark,
        [*[(n, english_text, "en") for n in range(20)], noise_row, rare_language_row],
    )
    filtered_df = filter_by_language_score(docs_df, train_language_model(docs_df))
    assert_rows_equal(
        filtered_df.select("doc_id", "lang"),
        [*[(n, "en") for n in range(20)], (101, "ru")],
    )


def test_ties_empty_tables_and_too_many_languages(spark, model):
    docs_df = documents(spark, [(1, "same", "y"), (2, "same", "x")])
    tied_model = train_language_model(docs_df)
    assert_rows_equal(
        identify_languages(docs_df, tied_model), [(1, "x", 0.5), (2, "x", 0.5)]
    )
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).isEmpty()
    untrained_model = train_language_model(empty_df)
    assert_rows_equal(
        identify_languages(docs_df, untrained_model), [(1, "und", 0), (2, "und", 0)]
    )
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(documents(spark, [(n, "a", str(n)) for n in range(300)]))
