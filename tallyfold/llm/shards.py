"""Write a corpus as shards of token ids, in training order.

Documents are sorted by a keyed hash, tokenized and concatenated, each followed by an EOS token.
The resulting stream is split into fixed-length sequences. A Feistel permutation assigns each
sequence a *slot* in the training order, and each range of slots forms one shard: a raw binary file
of little-endian token ids. All sequences have the same byte size, so a reader can resume from any
slot with a single seek.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    lit,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyfold.functions.columns import evaluate_once
from tallyfold.llm.batches import (
    MIB,
    rebatch_by_size,
    lengths_to_offsets,
    run_offsets,
    utf8_bytes,
)
from tallyfold.llm.corpus import limit_arrow_batch_size, select_texts
from tallyfold.llm.feistel import FeistelPermutation
from tallyfold.llm.vocabularies import byte_pair_encoder, read_ranks
from tallyfold.operators.skew import broadcast_left_join
from tallyfold.sources.files import resolve_filesystem, write_file
from tallyfold.sources.locations import Location
from tallyfold.sources.publish import publish
from tallyfold.sources.scratch import materialize, scratch_scope
from tallyfold.sources.tables import create_literal_table, read_parquet

_INDEX_SCHEMA = (
    "slot long, shard int, byte_offset long, sequence long, n_tokens long, doc_ids array<long>,"
    " sha256 string"
)

# Number of passes used to write the shards. Each pass shuffles only its own share of the tokens,
# which reduces the local disk space needed on the executors.
_PASSES = 3


class ShardLayout(NamedTuple):
    """Metadata needed to read the shards, stored in ``manifest.json``."""

    key: str
    dtype: str
    end_token: int
    sequence_length: int
    sequences_per_shard: int
    n_tokens: int = 0

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


def write_training_shards(
    docs: DataFrame,
    output_dir: str,
    ranks_path: str,
    key: str = "epoch 0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
) -> DataFrame:
    """Publish the shards, manifest and index to ``output_dir``, and return the index.

    The index has one row per sequence: its ``slot``, ``shard`` and ``byte_offset``, its sequence
    number in the stream, ``n_tokens`` excluding padding, its source ``doc_ids`` and the ``sha256``
    of its bytes. Only the last sequence in the stream is padded, using EOS tokens.

    The output depends on the rows and arguments, not on the input partitioning. Duplicate rows and
    rows with a null id are written too. Null or empty texts are skipped, and long texts span as
    many sequences as needed.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("Sequences and shards cannot be empty")
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    end_token = max(ranks.values()) + 1
    dtype = "<u2" if end_token < 2**16 else "<u4"

    def write(staging_dir: str) -> None:
        root = Location(spark, staging_dir)
        index_path = str((root / "index").make_folder())
        layout = ShardLayout(
            key, dtype, end_token, sequence_length, sequences_per_shard
        )
        with scratch_scope(spark), limit_arrow_batch_size(spark):
            stream, layout = _build_token_stream(docs, ranks, layout)
            chunks = _split_at_sequence_boundaries(stream, layout)
            shards_per_pass = max(-(-layout.n_shards // _PASSES), 1)
            for first_shard in range(0, layout.n_shards, shards_per_pass):
                pass_chunks = chunks.filter(
                    col("shard").between(first_shard, first_shard + shards_per_pass - 1)
                )
                shards = pass_chunks.repartitionById(shards_per_pass, "shard").groupBy(
                    "shard"
                )
                shards.applyInArrow(
                    _make_shard_writer(root.uri, layout), _INDEX_SCHEMA
                ).write.parquet(index_path, mode="append")
        write_file(
            *resolve_filesystem((root / "manifest.json").uri),
            [json.dumps(layout._asdict()).encode()],
        )

    publish(spark, output_dir, write)
    return read_parquet(spark, StructType.fromDDL(_INDEX_SCHEMA), f"{output_dir}/index")


def read_layout(shard_dir: str) -> ShardLayout:
    """Read the shard manifest from ``shard_dir``, an absolute path or URI."""
    filesystem, root = resolve_filesystem(shard_dir)
    with filesystem.open_input_stream(f"{root}/manifest.json") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require Spark."""
    layout, (filesystem, root) = read_layout(shard_dir), resolve_filesystem(shard_dir)
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with filesystem.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            for sequence in iter(partial(file.read, layout.stride), b""):
                yield np.frombuffer(sequence, layout.dtype)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _build_token_stream(
    docs: DataFrame, ranks: dict[bytes, int], layout: ShardLayout
) -> tuple[DataFrame, ShardLayout]:
    """Return each document's ``tokens`` and stream ``start``, plus the layout with ``n_tokens``."""
    spark = docs.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(ranks)
    eos_bytes = np.array([layout.end_token], layout.dtype).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_offset = None, 0
        for batch in rebatch_by_size(batches, 4 * MIB):
            encode = encode or byte_pair_encoder(broadcast_ranks.value)
            texts = batch["text"].to_pylist()
            tokens = [
                encode(text).astype(layout.dtype).tobytes() + eos_bytes
                for text in texts
            ]
            offsets = (
                next_offset
                + lengths_to_offsets(np.array(list(map(len, tokens))))
                // layout.token_bytes
            )
            next_offset = offsets[-1]
            yield pa.record_batch(
                [
                    batch["part"],
                    batch["doc_id"],
                    offsets[:-1],
                    np.diff(offsets),
                    tokens,
                ],
                ["part", "doc_id", "offset", "length", "tokens"],
            )

    # The last sort key spreads duplicate rows, whose order is irrelevant, across range partitions.
    tokenized = materialize(
        select_texts(docs)
        .filter(col("text") != "")
        .withColumn("origin", spark_partition_id())
        .withColumn("place", xxhash64(lit(layout.key), "doc_id", "text"))
        .orderBy("place", "doc_id", "origin")
        .select(spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(
            tokenize, "part int, doc_id long, offset long, length long, tokens binary"
        ),
        "tokens",
        compression="zstd",
    )
    # Collects only one row per partition, regardless of corpus size.
    lengths = dict(sorted(tokenized.groupBy("part").sum("length").collect()))
    partition_offsets = create_literal_table(
        spark,
        zip(lengths, accumulate(lengths.values(), initial=0)),
        StructType.fromDDL("part int, base long"),
    )
    stream = broadcast_left_join(tokenized, ["part"], partition_offsets).withColumn(
        "start", expr("base + offset")
    )
    return stream, layout._replace(n_tokens=sum(lengths.values()))


def _split_at_sequence_boundaries(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and give each chunk its sequence's slot and shard."""
    permutation = FeistelPermutation(layout.n_sequences, layout.key)

    @arrow_udf("long")
    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequences.to_numpy()))

    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes
    sequence_ids = expr(
        f"sequence(start div {seq_len}, (start + length - 1) div {seq_len})"
    )
    chunk_start = greatest("start", col("sequence") * seq_len)
    sequence_end = (col("sequence") + 1) * seq_len
    chunk = substring(
        "tokens",
        ((chunk_start - col("start")) * token_bytes + 1).cast("int"),
        ((sequence_end - chunk_start) * token_bytes).cast("int"),
    )
    return (
        stream.withColumn("sequence", explode(sequence_ids))
        .select("doc_id", "start", "sequence", chunk.alias("tokens"))
        .withColumn("slot", evaluate_once(assign_slots("sequence")))
        .withColumn("shard", expr(f"int(slot div {layout.sequences_per_shard})"))
    )


def _make_shard_writer(output_uri: str, layout: ShardLayout):
    def write_shard(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by([("slot", "ascending"), ("start", "ascending")])
        data, byte_offsets = utf8_bytes(chunks["tokens"])
        slot_offsets = run_offsets(chunks["slot"].to_numpy())
        lengths = np.diff(byte_offsets[slot_offsets]) // layout.token_bytes
        rows = np.full(
            (len(lengths), layout.sequence_length), layout.end_token, layout.dtype
        )
        rows[np.arange(layout.sequence_length) < lengths[:, None]] = data.view(
            layout.dtype
        )

        filesystem, root = resolve_filesystem(output_uri)
        write_file(
            filesystem,
            f"{root}/{shard_name(chunks['shard'][0].as_py())}",
            [rows.ravel()],
        )
        first_chunks = chunks.drop_columns("tokens").take(slot_offsets[:-1])
        slots = first_chunks["slot"].to_numpy()
        return pa.table(
            {
                "slot": slots,
                "shard": first_chunks["shard"],
                "byte_offset": slots % layout.sequences_per_shard * layout.stride,
                "sequence": first_chunks["sequence"],
                "n_tokens": lengths,
                "doc_ids": pa.ListArray.from_arrays(
                    slot_offsets, chunks["doc_id"].combine_chunks()
                ),
                "sha256": [hashlib.sha256(row).hexdigest() for row in rows],
            }
        )

    return write_shard
