"""Store a corpus as entropy-coded token ids in files that can be decoded in parallel::

    manifest.json   shared frequency table, block directory and token count per shard; written last
    blocks-4f2a/    one Parquet file per shard, with one row per block

Each row holds a ``rans``-encoded block, its ``shard``, its token ``offset`` within the shard, and the ids
and lengths of its documents. Parquet is only the container format: it uses Spark's commit protocol, so a
lost executor leaves no partial file, and it works on every file system that Spark supports.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets, slices
from tallyhouse.llm.frames import LARGE_ROW_OPTIONS, materialize_large_rows
from tallyhouse.llm.rans import RansCodec, scale_frequencies
from tallyhouse.llm.text import to_flat_bytes, from_flat_bytes
from tallyhouse.llm.tokenizing import Tokenization
from tallyhouse.storage.folder import Folder

FORMAT_VERSION = "rans-2"

_MANIFEST_FILE = "manifest.json"
_BLOCK_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, block binary"
_COUNT_BATCH_SIZE = 2**20


class TokenStore:
    """Reader for a store committed by ``write_token_store``. Token ids are returned as little-endian uint32."""

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(spark, location)
        if not folder.exists(_MANIFEST_FILE):
            raise FileNotFoundError(f"{location} holds no finished token store")
        manifest = folder.read_json(_MANIFEST_FILE)
        if manifest["format"] != FORMAT_VERSION:
            raise ValueError(f"{location} has the unknown format {manifest['format']}")
        self._frequencies = np.array(manifest["frequencies"])
        self._shard_starts = counts_to_offsets(manifest["shard_tokens"])
        self._blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(
            folder.path(manifest["blocks"])
        )

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the store."""
        return int(self._shard_starts[-1])

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        decode = partial(_decode_documents, self._frequencies, self._shard_starts)
        return self._blocks.mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping block.

        Other shards are pruned using Parquet statistics, and each block is decoded from its nearest checkpoint.
        """
        first_shard, last_shard = (
            np.searchsorted(self._shard_starts, [start, stop - 1], "right") - 1
        ).tolist()
        blocks = self._blocks.where(
            F.col("shard").between(first_shard, last_shard)
        ).select("shard", "offset", "n_tokens", "block")
        decode = partial(
            _decode_range, self._frequencies, self._shard_starts, start, stop
        )
        return blocks.mapInArrow(decode, "start long, ids binary")


def require_no_store(spark: SparkSession, location: str) -> None:
    """Raise if a committed store exists at ``location``. Files left by an interrupted write are ignored."""
    if Folder(spark, location).exists(_MANIFEST_FILE):
        raise FileExistsError(f"{location} already holds a token store")


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_tokens: int = 2**24,
    block_tokens: int = 2**20,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new store in ascending ``doc_id`` order.

    Shards hold about ``shard_tokens`` tokens. A block holds whole documents totalling at most ``block_tokens``
    tokens, or a single longer document. Null and empty texts produce only the end id. Every row is written,
    including duplicates; rows with a null ``doc_id`` sort last, and ties are broken by a hash
    of the text. Other columns are ignored, and empty input produces a valid, empty store. A
    committed store is never overwritten, and an interrupted write can be retried.
    """
    spark = docs.sparkSession
    require_no_store(spark, location)
    folder = Folder(spark, location)
    tokenization = Tokenization(spark, tokenizer_file, end_id)
    # The row id lets range partitioning spread even exact duplicates across shards.
    tiebreakers = [
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    ]
    tokenized = docs.select(
        F.col("doc_id").cast("long"),
        *tiebreakers,
        tokenization.ids(F.col("text")).alias("ids"),
    )
    tokenized = materialize_large_rows(tokenized, "token-ids")
    counts = _count_ids(tokenized, tokenization)
    frequencies = scale_frequencies(counts)

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "row"]
    shards = tokenized.repartitionByRange(
        max(1, math.ceil(counts.sum() / shard_tokens)), *sort_keys
    )
    sorted_docs = shards.sortWithinPartitions(*sort_keys).select(
        F.spark_partition_id().alias("shard"), "doc_id", "ids"
    )
    encode = partial(_encode_blocks, frequencies, tokenization.id_type, block_tokens)
    writer = sorted_docs.mapInArrow(encode, _BLOCK_SCHEMA).write.options(
        **LARGE_ROW_OPTIONS
    )
    blocks_dir = folder.fresh_name("blocks-")
    writer.parquet(folder.path(blocks_dir), compression="none")

    written_blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(folder.path(blocks_dir))
    tokens_by_shard = dict(written_blocks.groupBy("shard").sum("n_tokens").collect())
    shard_sizes = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    ]
    codec_metadata = {
        "format": FORMAT_VERSION,
        "end_id": end_id,
        "frequencies": frequencies.tolist(),
    }
    folder.publish_json(
        _MANIFEST_FILE,
        codec_metadata | {"blocks": blocks_dir, "shard_tokens": shard_sizes},
    )
    return TokenStore(spark, location)


def _count_ids(tokenized: DataFrame, tokenization: Tokenization) -> np.ndarray:
    vocab_size = tokenization.id_count
    id_type = tokenization.id_type

    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = to_flat_bytes(batch["ids"])[0].view(id_type)
            for start in range(0, len(ids), _COUNT_BATCH_SIZE):
                counts += np.bincount(
                    ids[start : start + _COUNT_BATCH_SIZE], minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partition_counts = tokenized.select("ids").mapInArrow(
        count_partition_ids, "id long, count long"
    )
    totals = partition_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_blocks(
    frequencies: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec, offset = RansCodec(frequencies), 0
    for batch in batches:
        data, byte_offsets = to_flat_bytes(batch["ids"])
        lengths = np.diff(byte_offsets) // id_type.itemsize
        for doc_slice in slices(lengths, block_tokens):
            ids = data[
                byte_offsets[doc_slice.start] : byte_offsets[doc_slice.stop]
            ].view(id_type)
            list_offsets = [0, doc_slice.stop - doc_slice.start]
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["doc_id"][doc_slice]
                    ),
                    "doc_lengths": pa.ListArray.from_arrays(
                        list_offsets, lengths[doc_slice]
                    ),
                    "block": [codec.encode(ids)],
                }
            )
            offset += len(ids)


def _iter_blocks_with_offsets(
    shard_starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.StructScalar]]:
    """Yield the global token offset and the row of each block."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield int(shard_starts[row["shard"].as_py()]) + row["offset"].as_py(), row


def _decode_documents(
    frequencies: np.ndarray, shard_starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = RansCodec(frequencies)
    for block_start, row in _iter_blocks_with_offsets(shard_starts, batches):
        ids = codec.decode(row["block"].as_py())
        lengths = row["doc_lengths"].values.to_numpy()
        doc_offsets = counts_to_offsets(lengths)
        ids_by_document = from_flat_bytes(
            ids, doc_offsets * ids.itemsize, pa.large_binary()
        ).cast(pa.binary())
        columns = [
            row["doc_ids"].values,
            block_start + doc_offsets[:-1],
            lengths,
            ids_by_document,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _decode_range(
    frequencies: np.ndarray,
    shard_starts: np.ndarray,
    start: int,
    stop: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = RansCodec(frequencies)
    for block_start, row in _iter_blocks_with_offsets(shard_starts, batches):
        local_start = max(start - block_start, 0)
        local_stop = min(stop - block_start, row["n_tokens"].as_py())
        if local_start < local_stop:
            ids = codec.decode(row["block"].as_py(), local_start, local_stop)
            yield pa.record_batch(
                {"start": [block_start + local_start], "ids": [ids.tobytes()]}
            )
