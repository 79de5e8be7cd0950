"""Positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document into segments of a few megabytes of text. This spreads the
postings of frequent terms such as "the" across all segments, avoids a shuffle at build time, and
lets each segment be searched by the task that reads it.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.llm.batches import (
    MIB,
    rebatch_by_size,
    slice_by_cost,
    lengths_to_offsets,
    ranges,
    release_memory,
    run_offsets,
    split_words,
    rebatch_by_key,
)
from tallyfold.llm.corpus import limit_arrow_batch_size, select_texts, sanitized_text
from tallyfold.operators.columns import union_by_name
from tallyfold.sources.locations import literal_pattern
from tallyfold.sources.publish import publish
from tallyfold.sources.scratch import materialize

# Positions are word offsets within a segment. Each segment has ``n_rows`` rows. The row with a null
# term holds its metadata: document ids, document start offsets, and the last document's end offset.
_INDEX_SCHEMA = (
    "segment long, n_rows long, term string, positions array<int>, doc_ids array<long>"
)
_MATCHES_SCHEMA = (
    "segment long, slot long, doc_id long, start long, end long, exact boolean,"
    " item_ids array<string>"
)

# These options make Parquet store positions as bit-packed deltas.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

SEGMENT_BYTES = 10 * MIB
BLOCK_BYTES = 4 * MIB

_CANDIDATES_PER_STEP = 500_000
_SENTINEL_POSITION = 2**31
_PADDING = -1


class _Phrases(NamedTuple):
    """Distinct phrases as padded rows of indices into ``terms``, and the items containing each."""

    terms: pa.StringArray
    words: np.ndarray
    item_ids: pa.ListArray


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a positional index of the documents, write it to ``path``, and return it.

    Each row is indexed as a separate document, even if its id is null or duplicated. Null text has
    no words, and a very long text produces an oversized segment.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_index_segment, rebatch_by_size(batches, segment_bytes))

    spark = docs.sparkSession
    numbered_docs = select_texts(docs).withColumn(
        "serial", monotonically_increasing_id()
    )
    writer = numbered_docs.mapInArrow(index_partition, _INDEX_SCHEMA).write
    with limit_arrow_batch_size(spark):
        publish(spark, path, writer.options(**_DELTA_ENCODING_OPTIONS).parquet)
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``build_index`` so it can be reused for other benchmarks."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(literal_pattern(path))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_words``, keyed by ``segment`` and ``slot``."""
    starts = col("positions")
    slot = col("document.slot")
    documents = transform(
        "doc_ids",
        lambda doc_id, i: struct(
            i.alias("slot"),
            doc_id.alias("doc_id"),
            (starts[i + 1] - starts[i]).alias("n_words"),
        ),
    )
    return (
        index.where(col("term").isNull())
        .select("segment", explode(documents).alias("document"))
        .select(
            "segment",
            slot.cast("long").alias("slot"),
            "document.doc_id",
            col("document.n_words").cast("long").alias("n_words"),
        )
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    ngram_size: int,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences in the index of the word n-grams in ``items`` (item_id, text).

    An item shorter than ``ngram_size`` is a single phrase, and an item with no words is ignored.
    Words must occur in order with at most ``slop`` intervening words; a match with none is
    ``exact``. ``start`` and ``end`` are word offsets in the document (zero-based, end-exclusive).
    ``item_ids`` lists the ids, as strings, of the items containing the phrase.

    Items are broadcast in blocks of about ``block_bytes``, so there is no limit on their number.
    Postings are shuffled only for segments that are split across input partitions.
    """
    if ngram_size < 1 or slop < 0:
        raise ValueError(
            "A phrase needs at least one word, and the slop cannot be negative"
        )
    items = items.select(col("item_id").cast("string"), sanitized_text()).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return union_by_name(
        [
            _search_index(
                index,
                _extract_phrases(items.where(block_id == i).toArrow(), ngram_size),
                slop,
            )
            for i in range(n_blocks)
        ]
    )


def _index_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, starts = split_words(batch["text"])
    positions_by_term = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(np.int32)
    lengths = np.append(np.bincount(term_ids, minlength=len(terms)), len(starts))
    id_counts = np.append(np.zeros(len(terms), np.int64), len(batch))
    return pa.record_batch(
        {
            "segment": pa.repeat(batch["serial"][0], len(lengths)),
            "n_rows": pa.repeat(len(lengths), len(lengths)),
            "term": pa.concat_arrays([terms, pa.nulls(1, pa.string())]),
            "positions": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths),
                np.append(positions_by_term, starts.astype(np.int32)),
            ),
            "doc_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(id_counts), batch["doc_id"]
            ),
        }
    )


def _extract_phrases(items: pa.Table, ngram_size: int) -> _Phrases:
    terms, term_ids, offsets = split_words(items["text"])
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
    item_idx = np.repeat(np.arange(len(items)), counts)
    positions = ranges(offsets[:-1], counts)[:, None] + np.arange(ngram_size)
    words = np.where(
        positions < offsets[item_idx + 1, None],
        term_ids.take(positions, mode="clip"),
        _PADDING,
    )
    words, phrase_idx = np.unique(words, axis=0, return_inverse=True)
    phrase_item_keys = np.unique(phrase_idx.ravel() << 32 | item_idx)
    item_ids = items["item_id"].combine_chunks().take(phrase_item_keys.astype(np.int32))
    return _Phrases(
        terms,
        words,
        pa.ListArray.from_arrays(run_offsets(phrase_item_keys >> 32), item_ids),
    )


def _search_index(index: DataFrame, phrases: _Phrases, slop: int) -> DataFrame:
    """Search complete segments map-side, and split segments after shuffling the needed postings."""
    spark = index.sparkSession
    broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))
    result_schema = StructType.fromDDL(
        f"found struct<{_MATCHES_SCHEMA}>, cut struct<{_INDEX_SCHEMA}>"
    )
    arrow_schema = to_arrow_schema(result_schema)

    def search_segment(rows: pa.Table) -> pa.Table:
        segment_matches = _search_segment(
            rows, _Phrases(*broadcast_phrases.value), slop
        )
        release_memory()
        return segment_matches

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_terms = pa.concat_arrays(
            [_Phrases(*broadcast_phrases.value).terms, pa.nulls(1, pa.string())]
        )
        for rows in _iter_segments(batches):
            is_complete = len(rows) == rows["n_rows"][0].as_py()
            rows = rows.filter(pc.is_in(rows["term"], query_terms))
            name, result = (
                ("found", search_segment(rows)) if is_complete else ("cut", rows)
            )
            for batch in result.to_batches():
                columns = {
                    field.name: pa.nulls(len(batch), field.type)
                    for field in arrow_schema
                }
                columns[name] = batch.to_struct_array().cast(columns[name].type)
                yield pa.record_batch(columns)

    with limit_arrow_batch_size(spark):
        results = materialize(
            index.mapInArrow(search_partition, result_schema), "searched"
        )
        matches, split_segments = (
            results.where(f"{n} IS NOT NULL").select(f"{n}.*")
            for n in result_schema.names
        )
        if not split_segments.isEmpty():
            split_matches = split_segments.groupBy("segment").applyInArrow(
                search_segment, _MATCHES_SCHEMA
            )
            matches = matches.union(materialize(split_matches, "matches"))
    broadcast_phrases.unpersist()
    return matches


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in rebatch_by_key(batches, "segment"):
        for start, end in pairwise(run_offsets(batch["segment"].to_numpy()).tolist()):
            yield pa.table(batch[start:end])


class _Postings:
    """A segment's posting lists for the query terms, as one sorted array of (term, position)."""

    def __init__(self, rows: pa.Table, terms: pa.StringArray):
        rows = rows.append_column("code", pc.index_in(rows["term"], terms)).sort_by(
            "code"
        )
        term_ids = rows["code"].to_numpy().astype(np.int64)
        lengths = pc.list_value_length(rows["positions"]).to_numpy()
        keys = (
            np.repeat(term_ids << 32, lengths)
            + pc.list_flatten(rows["positions"]).to_numpy()
        )
        self._keys = np.append(keys, len(terms) << 32)
        # The extra entry is for padding, which is treated as more frequent than any term.
        self.frequency = np.append(np.zeros(len(terms), np.int64), _SENTINEL_POSITION)
        self.frequency[term_ids] = lengths

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        starts = np.searchsorted(self._keys, term_ids.astype(np.int64) << 32)
        return self._keys[ranges(starts, self.frequency[term_ids])] & 0xFFFFFFFF

    def next_position(
        self, term_ids: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_position``."""
        base = term_ids.astype(np.int64) << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + min_position)] - base,
            _SENTINEL_POSITION,
        )


def _search_segment(rows: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    metadata = rows.filter(pc.is_null(rows["term"]))
    postings = _Postings(rows.filter(pc.is_valid(rows["term"])), phrases.terms)
    min_frequency = postings.frequency[phrases.words].min(axis=1)
    candidates = np.flatnonzero(min_frequency)
    match_chunks = [np.empty((3, 0), np.int64)]
    for chunk in slice_by_cost(
        min_frequency[candidates] * (slop + 1), _CANDIDATES_PER_STEP
    ):
        row, start, end = _intersect_postings(
            postings, phrases.words[candidates[chunk]], slop
        )
        match_chunks.append(np.stack([candidates[chunk][row], start, end]))
    phrase_idx, start, end = np.concatenate(match_chunks, axis=1)

    doc_starts = metadata["positions"][0].values.to_numpy()
    slot = np.searchsorted(doc_starts, start, side="right") - 1
    matches = {
        "segment": pa.repeat(metadata["segment"][0], len(slot)),
        "slot": slot,
        "doc_id": metadata["doc_ids"][0].values.take(slot),
        "start": start - doc_starts[slot],
        "end": end - doc_starts[slot],
        "exact": end - start == (phrases.words[phrase_idx] != _PADDING).sum(axis=1),
        "item_ids": phrases.item_ids.take(phrase_idx),
    }
    return pa.table(matches).filter(end <= doc_starts[slot + 1])


def _intersect_postings(
    postings: _Postings, words: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each match of the phrases in ``words``.

    Candidate starts are the rarest term's positions minus its offset in the phrase. The other terms
    prune the candidates in ascending frequency order, so long posting lists get only a few probes.
    """
    rows = np.arange(len(words))
    rarest_first = np.argsort(postings.frequency[words], axis=1)
    anchor = words[rows, rarest_first[:, 0]]
    row = np.repeat(rows, postings.frequency[anchor])
    starts = (postings.positions(anchor) - rarest_first[row, 0])[:, None] - np.arange(
        slop + 1
    )
    row, start = np.divmod(
        np.unique(((row[:, None] << 32) + starts)[starts >= 0]), 1 << 32
    )

    for offsets in rarest_first.T:
        offset = offsets[row]
        term = words[row, offset]
        max_position = start + offset + np.where(offset > 0, slop, 0)
        within_slop = (term == _PADDING) | (
            postings.next_position(term, start + offset) <= max_position
        )
        row, start = row[within_slop], start[within_slop]

    # Each term is within slop of its expected position, but with slop > 0 they may be out of order.
    end, allowed_end = start, start + slop
    for term in words[row].T:
        end = np.where(term == _PADDING, end, postings.next_position(term, end) + 1)
        allowed_end = allowed_end + (term != _PADDING)
    in_order = end <= allowed_end
    return row[in_order], start[in_order], end[in_order]
