"""License text detection using only DataFrame operations.

Documents are split into overlapping windows of word shingles. MinHash LSH retrieves candidate
templates for each window. Candidates are then verified by exact containment: the fraction of the
template's shingles that occur in the document.

Shingles that occur in no template are dropped before windows are hashed. They cannot contribute to
containment, so dropping them only raises the collision probability, and it filters out windows of
ordinary prose before any shuffle.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyfold.functions.columns import evaluate_once
from tallyfold.llm.corpus import doc_id, select_texts
from tallyfold.llm.expressions import let
from tallyfold.llm.license_templates import Template, standard_templates
from tallyfold.sources.scratch import materialize, materialize_result
from tallyfold.sources.tables import create_literal_table

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 16
SIGNATURE_HASHES = 128

_STRIDE = WINDOW_SHINGLES // 2

# Above this total number of template shingles, use a shuffle join instead of a broadcast. Each
# shingle produces at most one window, and so at most SIGNATURE_HASHES band keys.
MAX_BROADCAST_SHINGLES = 50_000


class Banding(NamedTuple):
    bands: int
    rows: int

    def collision_probability(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.bands


def jaccard_lower_bound(n_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the Jaccard similarity of the best document/template window pair.

    Assumes a contiguous copy of the template, possibly with substituted words. Of the
    non-overlapping windows that cover the copy, one has at least the average number of intact
    shingles. Template windows start at every shingle, so one of them contains those shingles too.
    In the worst case, all other shingles in the two windows differ.
    """
    n_windows = (
        1
        if n_shingles <= _STRIDE
        else math.ceil((n_shingles + _STRIDE - 1) / WINDOW_SHINGLES)
    )
    n_shared = math.ceil(math.ceil(min_containment * n_shingles - 1e-9) / n_windows)
    return n_shared / (WINDOW_SHINGLES + min(n_shingles, WINDOW_SHINGLES) - n_shared)


def choose_banding(
    n_shingles: int, min_containment: float, min_probability: float
) -> Banding:
    """Return the most selective banding with recall >= ``min_probability`` for a template size."""
    jaccard = jaccard_lower_bound(n_shingles, min_containment)
    for rows_per_band in (4, 2, 1):
        banding = Banding(SIGNATURE_HASHES // rows_per_band, rows_per_band)
        if banding.collision_probability(jaccard) >= min_probability:
            return banding
    raise ValueError(
        f"No bands find a template of {n_shingles} shingles as surely as that"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_containment: float = 0.8,
    min_probability: float = 0.999,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ranked ``matches`` and the top match's ``license``.

    Each match has the template's ``license`` and ``form``, its containment in the full text, and
    the ``start`` and ``end`` of the matched shingles as zero-based word offsets. Case and
    punctuation are ignored. Containment ties go to the longer template, then to the one listed
    first. Texts with no match, including null and empty ones, get a null license. Rows with the
    same id, including a null id, are scanned as one document.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    spark = docs.sparkSession
    templates_df = create_literal_table(
        spark,
        [
            (i, *t)
            for i, t in enumerate(
                standard_templates() if templates is None else templates
            )
        ],
        StructType.fromDDL("template int, license string, form string, text string"),
    )

    def build() -> DataFrame:
        shingled_templates = materialize(
            templates_df.withColumn("shingles", _shingles(col("text"))).withColumn(
                "size", size(array_distinct("shingles"))
            ),
            "templates",
        )
        matches = _match_templates(
            select_texts(docs), shingled_templates, min_containment, min_probability
        )
        best_match = get("matches", 0)
        return (
            docs.select(doc_id())
            .distinct()
            .join(
                _rank_matches(matches),
                col("doc_id").eqNullSafe(col("document.doc_id")),
                "left",
            )
            .select(
                "doc_id",
                best_match["license"].alias("license"),
                best_match["containment"].alias("containment"),
                coalesce("matches", array()).alias("matches"),
            )
        )

    return materialize_result(spark, "licenses", build)


def _match_templates(
    texts: DataFrame,
    templates: DataFrame,
    min_containment: float,
    min_probability: float,
) -> DataFrame:
    # Safe to collect: there is only one row per template passed by the caller.
    sizes = dict(templates.select("template", "size").collect())
    if not all(sizes.values()):
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")
    rows_per_band = {
        t: choose_banding(n, min_containment, min_probability).rows
        for t, n in sizes.items()
    }
    maybe_broadcast = (
        broadcast if sum(sizes.values()) <= MAX_BROADCAST_SHINGLES else lambda df: df
    )

    shingle = explode(array_distinct("shingles")).alias("shingle")
    template_shingles = templates.select("template", "license", "form", "size", shingle)
    # Wrap the id in a struct to make the join key null-safe.
    matched_shingles = materialize(
        texts.select(
            struct("doc_id").alias("document"),
            posexplode_outer(_shingles(col("text"))).alias("position", "shingle"),
        ).join(maybe_broadcast(template_shingles.select("shingle")), "shingle", "semi"),
        "quoted",
    )
    candidates = _find_candidate_pairs(
        matched_shingles, templates, rows_per_band, maybe_broadcast
    )
    return (
        matched_shingles.join(maybe_broadcast(template_shingles), "shingle")
        .join(candidates, ["document", "template"], "semi")
        .groupBy("document", "template", "license", "form", "size")
        .agg(
            (size(collect_set("shingle")) / col("size")).alias("containment"),
            F.min("position").alias("start"),
            (F.max("position") + SHINGLE_WORDS).alias("end"),
        )
        .filter(col("containment") >= min_containment)
    )


def _find_candidate_pairs(
    matched_shingles: DataFrame,
    templates: DataFrame,
    rows_per_band: dict[int, int],
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the (document, template) pairs whose windows share at least one LSH band key."""
    schema = StructType.fromDDL("template int, rows int")
    bandings = create_literal_table(
        matched_shingles.sparkSession, rows_per_band.items(), schema
    )
    starts = sequence(lit(1), greatest(size("shingles") - WINDOW_SHINGLES + 1, lit(1)))
    sliding_windows = transform(
        starts, lambda start: F.slice("shingles", start, WINDOW_SHINGLES)
    )
    template_bands = (
        templates.join(bandings, "template")
        .select("template", "rows", explode(sliding_windows).alias("window"))
        .select(
            "template",
            "rows",
            evaluate_once(_minhash_signature(col("window"))).alias("signature"),
        )
        .select("template", explode_outer(_band_keys()).alias("band"))
        .distinct()
    )
    # Windows start at every multiple of the stride, so each shingle belongs to two windows.
    window_id = floor(col("position") / _STRIDE)
    band_sizes = lit(sorted(set(rows_per_band.values()))).cast("array<int>")
    return (
        matched_shingles.withColumn("number", explode(array(window_id - 1, window_id)))
        .groupBy("document", "number")
        .agg(collect_set("shingle").alias("window"))
        .select(
            "document",
            evaluate_once(_minhash_signature(col("window"))).alias("signature"),
        )
        .withColumn("rows", explode(band_sizes))
        .select("document", explode_outer(_band_keys()).alias("band"))
        .join(maybe_broadcast(template_bands), "band")
        .select("document", "template")
        .distinct()
    )


def _rank_matches(matches: DataFrame) -> DataFrame:
    match = struct("license", "form", "containment", "start", "end").alias("match")
    sortable_match = struct(-col("containment"), -col("size"), "template", match)
    sorted_matches = sort_array(collect_list(sortable_match))["match"]
    return matches.groupBy("document").agg(sorted_matches.alias("matches"))


def _shingles(text: Column) -> Column:
    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        offsets = range(1, SHINGLE_WORDS)
        return transform(
            first_words, lambda w, i: xxhash64(w, *[words[i + k] for k in offsets])
        )

    return let(array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), ""), hash_shingles)


def _minhash_signature(window: Column) -> Column:
    return transform(
        sequence(lit(1), lit(SIGNATURE_HASHES)),
        lambda seed: array_min(
            transform(window, lambda shingle: xxhash64(seed, shingle))
        ),
    )


def _band_keys() -> Column:
    """Return the LSH band keys of the ``signature`` column, using ``rows`` hashes per band."""
    rows_per_band = col("rows")
    return transform(
        sequence(lit(1), lit(SIGNATURE_HASHES), rows_per_band),
        lambda start: xxhash64(
            rows_per_band, start, F.slice("signature", start, rows_per_band)
        ),
    )
