"""Read and write token ids as rANS-encoded files whose blocks can be decoded in parallel.

A token folder holds two Parquet tables, so Spark's commit protocol handles executor failures:

``frequencies``
    ``token_id`` and scaled ``frequency``: a global frequency table, computed over all documents
    and used to encode every block.
``blocks``
    One row per block of whole documents, in ascending order of ``doc_id``: its ``shard`` (one
    file), its token ``offset`` in the shard, ``n_tokens``, the ``doc_ids`` and their ``lengths``,
    the coder's ``checkpoint`` and ``stream``, and a ``checksum`` (CRC-32) of the decoded content.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm import documents
from shoptrail.llm.batches import (
    Batches,
    build_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    slice_batches,
)
from shoptrail.llm.rans import CorruptBlockError, RansCoder, scale_frequencies
from shoptrail.llm.words import (
    EncodedWords,
    to_string_list,
    split_byte_level_chunks,
    expand_codes,
)
from shoptrail.workspace import TempTables, get_shuffle_partitions

_FREQUENCY_SCHEMA = "token_id int, frequency bigint"
_BLOCK_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "checkpoint binary, stream binary, checksum bigint"
)
_TEXT_BATCH_BYTES = 32 << 20
_CHUNKS_PER_CALL = 128


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shards: int | None = None,
    block_tokens: int = 1 << 19,
) -> None:
    """Tokenize each text without special tokens, append ``eos_id``, and write a new token folder.

    Special-token strings are treated as plain text. A null or empty text encodes to just the EOS
    id. Documents are never split across blocks, so a block may exceed ``block_tokens``. Rows with
    duplicate ``doc_id`` values are all written, ordered by a hash of their tokens, and null ids
    sort last. Empty input produces a folder with no blocks.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Batches) -> Batches:
        return _tokenize(batches, tokenizer_broadcast.value, eos_id, id_dtype)

    with TempTables() as temp_tables:
        texts = docs.select(documents.doc_id(), documents.text())
        tokens = temp_tables.save(
            texts.mapInArrow(tokenize, "doc_id bigint, ids binary")
        )
        frequencies = scale_frequencies(_count_ids(tokens, vocab_size, id_dtype))
        frequencies_broadcast = spark.sparkContext.broadcast(frequencies)

        def encode(batches: Batches) -> Batches:
            return _encode_shard(
                batches, frequencies_broadcast.value, id_dtype, block_tokens
            )

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("ids")]
        partitioned = tokens.repartitionByRange(
            shards or get_shuffle_partitions(spark), *sort_keys
        )
        ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
            "shard", spark_partition_id()
        )
        writer = ordered.mapInArrow(encode, _BLOCK_SCHEMA).write.options(
            **{"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}
        )
        writer.parquet(f"{output_dir}/blocks", compression="none")
    frequency_table = pa.table(
        {"token_id": np.arange(vocab_size, dtype=np.int32), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{output_dir}/frequencies"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode a token folder into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` columns.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. A corrupt block fails the read.
    """
    frequency_table = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{input_dir}/frequencies")
        .toArrow()
    )
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{input_dir}/blocks")
    shard_sizes = dict(sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect()))
    metadata_broadcast = spark.sparkContext.broadcast(
        (
            frequency_table.sort_by("token_id")["frequency"].to_numpy(),
            dict(zip(shard_sizes, lengths_to_offsets(list(shard_sizes.values())))),
        )
    )

    def decode(batches: Batches) -> Batches:
        frequencies, shard_starts = metadata_broadcast.value
        coder = RansCoder(frequencies)
        for batch in slice_batches(batches, "stream"):
            for block in batch.to_pylist():
                yield _decode_block(block, coder, shard_starts[block["shard"]])

    return blocks.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize(
    batches: Batches, tokenizer_json: str, eos_id: int, id_dtype: np.dtype
) -> Batches:
    encoder = None
    for batch in slice_batches(batches, "text", _TEXT_BATCH_BYTES):
        encoder = encoder or _Encoder(tokenizer_json)
        words, word_ids, word_offsets = encoder.encode(batch["text"])
        word_ids = word_ids.astype(id_dtype)
        for rows, codes, offsets in words.slices():
            ids, offsets = expand_codes(codes, offsets, word_ids, word_offsets)
            with_eos = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows], "ids": build_binary_array(*with_eos)}
            )


class _Encoder:
    """A tokenizer wrapper that encodes each distinct chunk in a batch of texts only once.

    For plain byte-level BPE, chunks are roughly word-sized and repeat often. Other tokenizers may
    use context across word boundaries, so each full text is treated as one chunk.
    """

    def __init__(self, tokenizer_json: str):
        # Each Spark task has one core, so tokenizer threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
        """Return the chunks, the token ids of all distinct chunks, and offsets into those ids."""
        if self._is_byte_level:
            chunks = split_byte_level_chunks(texts)
            return chunks, *self._encode_chunks(chunks)
        full_texts = EncodedWords.of(texts, np.arange(len(texts) + 1))
        ids = [self._ids([text.as_py()]) for text in full_texts.distinct]
        return (
            full_texts,
            np.concatenate(ids),
            lengths_to_offsets([len(text_ids) for text_ids in ids]),
        )

    def _encode_chunks(self, chunks: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks in batches, then recover chunk boundaries from token byte lengths."""
        id_batches = [
            self._ids(to_string_list(chunks.distinct[start : start + _CHUNKS_PER_CALL]))
            for start in range(0, len(chunks.distinct), _CHUNKS_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, np.int32), *id_batches])
        sizes = np.bincount(ids)
        used_ids = np.flatnonzero(sizes)
        sizes[used_ids] = [
            len(self._tokenizer.id_to_token(id_)) for id_ in used_ids.tolist()
        ]
        return ids, np.searchsorted(
            lengths_to_offsets(sizes[ids]), unpack_binary_array(chunks.distinct)[1]
        )

    def _ids(self, chunks: list[str]) -> np.ndarray:
        """Encode each chunk independently and return the concatenated token ids."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def _count_ids(tokens: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                unpack_binary_array(batch["ids"])[0].view(id_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_shard(
    batches: Batches, frequencies: np.ndarray, id_dtype: np.dtype, block_tokens: int
) -> Batches:
    coder, offset = RansCoder(frequencies), 0
    for batch in slice_batches(batches, "ids", block_tokens * id_dtype.itemsize):
        data, offsets = unpack_binary_array(batch["ids"])
        ids = data.view(id_dtype)
        lengths = np.diff(offsets) // id_dtype.itemsize
        doc_ids = batch["doc_id"].to_pylist()
        checkpoint, stream = coder.encode(ids)
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [lengths],
                "checkpoint": [checkpoint],
                "stream": [stream],
                "checksum": [_checksum(ids, doc_ids, lengths.tolist())],
            }
        )
        offset += len(ids)


def _decode_block(block: dict, coder: RansCoder, shard_start: int) -> pa.RecordBatch:
    ids = coder.decode(block["checkpoint"], block["stream"], block["n_tokens"]).astype(
        "<u4"
    )
    if _checksum(ids, block["doc_ids"], block["lengths"]) != block["checksum"]:
        raise CorruptBlockError(
            f"wrong checksum in shard {block['shard']} at {block['offset']}"
        )
    offsets = lengths_to_offsets(block["lengths"])
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "start": shard_start + block["offset"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": build_binary_array(ids, offsets),
        }
    )


def _checksum(ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> int:
    index = " ".join(f"{doc_id}:{length}" for doc_id, length in zip(doc_ids, lengths))
    return zlib.crc32(ids.astype("<u4", copy=False), zlib.crc32(index.encode()))
