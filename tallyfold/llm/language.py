"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training only aggregates counts, so it uses every labelled document. The model is a matrix with a
fixed number of rows and one column per language. Each task scores its texts in sparse batches.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from tallyfold.functions.columns import column, evaluate_once
from tallyfold.llm.batches import MIB, rebatch_by_size, lengths_to_offsets, run_offsets
from tallyfold.llm.corpus import doc_id, limit_arrow_batch_size, sanitized_text
from tallyfold.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# These limit the size of the broadcast matrix: 0.5 MB per language, 128 MB in total.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

# An n-gram counts as known if it exceeds this relative frequency in at least one language. A
# nonzero count is not enough: in a large corpus, noise characters hash into every bucket.
MIN_KNOWN_NGRAM_FREQUENCY = 1e-6

_BUCKETS = 1 << BUCKET_BITS

# Odd multipliers for hashing character unigrams, bigrams and trigrams.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_CHARACTERS_PER_STEP = 1 << 18


class LanguageModel(NamedTuple):
    """Parameters of the naive Bayes language classifier.

    ``log_probabilities`` and ``is_familiar`` (the known n-gram mask) have one row per hash bucket.
    Rows for buckets not seen in training are all zeros.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    is_familiar: np.ndarray


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``, including duplicates."""
    labelled = docs.select(col("lang").cast("string"), sanitized_text()).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    with scratch_scope(docs.sparkSession), limit_arrow_batch_size(docs.sparkSession):
        ngram_counts = partial_counts.groupBy("lang", "bucket").agg(
            F.sum("n").alias("n")
        )
        totals = materialize(ngram_counts, "ngrams").toArrow()

    counts = np.zeros((_BUCKETS, len(doc_counts)))
    language_indices = pc.index_in(
        totals["lang"], pa.array(list(doc_counts), pa.string())
    )
    counts[totals["bucket"].to_numpy(), language_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()
    is_known = (counts > MIN_KNOWN_NGRAM_FREQUENCY * counts.sum(axis=0)).any(axis=1)
    is_seen = counts.any(axis=1)
    smoothed = counts[is_seen] + smoothing
    counts[is_seen] = np.log(smoothed / (smoothed.sum(axis=0) + smoothing))
    priors = np.array(list(doc_counts.values()), float)
    log_priors = np.log(priors / priors.sum())
    return LanguageModel(
        list(doc_counts), log_priors, counts.astype(np.float32), is_known
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score is the language's posterior probability times the fraction of the text's n-grams that
    are known, so text in an unknown script scores near 0. Ties go to the language that sorts
    first. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
    model has no languages.
    """
    predictions = docs.select(
        doc_id(), _predict_language(docs.sparkSession, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, and set ``lang`` to it."""
    language = col("prediction.lang_pred")
    predictions = docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        evaluate_once(_predict_language(docs.sparkSession, model)).alias("prediction"),
    )
    return (
        predictions.filter(
            (language != UNDETERMINED) & (col("prediction.score") >= min_score)
        )
        .select(col("row").withField("lang", language).alias("row"))
        .select("row.*")
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(*broadcast_model.value)
        for texts in text_arrays:
            batches = rebatch_by_size([pa.record_batch({"text": texts})], 2 * MIB)
            yield pa.concat_arrays(
                [_classify(batch["text"], model) for batch in batches]
            )

    return predict(sanitized_text())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, 16 * MIB):
        for lang in batch["lang"].unique():
            counts = np.zeros(_BUCKETS, np.int64)
            for _, buckets in _hashed_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                counts += np.bincount(buckets.ravel(), minlength=_BUCKETS)
            bucket_ids = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(bucket_ids)),
                    "bucket": bucket_ids,
                    "n": counts[bucket_ids],
                }
            )


def _classify(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    label_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model.languages:
        logits, known_ratio = _log_likelihoods(texts.filter(has_letter), model)
        logits += model.log_priors
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        label_ids[has_letter], scores[has_letter] = (
            logits.argmax(axis=1),
            posterior * known_ratio,
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores.round(6))], ["lang_pred", "score"]
    )


def _log_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-likelihood per language and its fraction of known n-grams.

    The log-likelihoods are the sparse n-gram count matrix times the model's log-probabilities.
    """
    log_likelihoods = np.zeros((len(texts), len(model.languages)))
    known_counts = np.zeros(len(texts))
    total_counts = np.zeros(len(texts))
    for text_ids, buckets in _hashed_ngrams(texts):
        packed_keys = np.sort((text_ids << BUCKET_BITS | buckets)[buckets != 0])
        key_offsets = run_offsets(packed_keys)
        packed_keys = packed_keys[key_offsets[:-1]]
        counts = np.diff(key_offsets).astype(float)
        row_offsets = run_offsets(packed_keys >> BUCKET_BITS).tolist()
        for start, end in zip(row_offsets, row_offsets[1:]):
            text_id = packed_keys[start] >> BUCKET_BITS
            row_counts = counts[start:end]
            bucket_ids = packed_keys[start:end] & (_BUCKETS - 1)
            log_likelihoods[text_id] += row_counts @ model.log_probabilities.take(
                bucket_ids, axis=0
            )
            known_counts[text_id] += row_counts[
                model.is_familiar.take(bucket_ids)
            ].sum()
            total_counts[text_id] += row_counts.sum()
    return log_likelihoods, known_counts / np.maximum(total_counts, 1)


def _hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, each character's text index and the buckets of the n-grams ending there.

    Case is ignored, and characters other than letters and combining marks count as spaces. Each
    text is padded with spaces. All-space n-grams hash to bucket 0, which callers ignore.
    """
    padding = len(_MULTIPLIERS) - 1
    joined = (" " * padding).join(["", *texts.to_pylist(), ""])
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + padding)
    text_ids = np.arange(len(texts), dtype=np.uint32)
    for start in range(0, offsets[-1], _CHARACTERS_PER_STEP):
        end = min(start + _CHARACTERS_PER_STEP, offsets[-1])
        codes = _letter_codes(joined[start : end + padding])
        buckets = np.empty((len(_MULTIPLIERS), end - start), np.uint32)
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for i, multiplier in enumerate(_MULTIPLIERS):
            hashes = (hashes[:-1] + codes[i:]) * multiplier
            np.right_shift(hashes[padding - i :], 32 - BUCKET_BITS, out=buckets[i])
        yield np.repeat(text_ids, np.diff(offsets.clip(start, end))), buckets


def _letter_codes(text: str) -> np.ndarray:
    """Map letters and combining marks to lowercase code points, and other characters to 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for character in map(chr, np.flatnonzero(counts).tolist()):
        if unicodedata.category(character)[0] in "LM":
            lookup[ord(character)] = ord(character.lower()[0])
    return lookup.take(code_points)
