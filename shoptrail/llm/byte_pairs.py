"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions.

Texts are never shuffled. Spark applies the ranked merges once to the most frequent distinct words
in the corpus to build a bounded-size lexicon. Each task looks up its words in the lexicon and
encodes the remaining rare words inline.
"""

from __future__ import annotations

import heapq
import io
import math
import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    floor,
    get,
    lit,
    log2,
    octet_length,
    sequence,
    sha2,
    shiftleft,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from shoptrail.llm import documents
from shoptrail.llm.batches import (
    Batches,
    build_list_array,
    unpack_list_array,
    slice_batches,
)
from shoptrail.llm.vocabulary import SPLIT_PATTERN
from shoptrail.llm.words import to_string_list, split_byte_level_chunks, expand_codes
from shoptrail.workspace import TempTables, get_shuffle_partitions

# Merging in Spark is quadratic in word length. Longer words (blobs rather than natural language)
# are pre-split at the same token boundaries that BPE would produce.
MAX_NATIVE_BPE_CHARS = 1024

_COUNT_BATCH_BYTES = 16 << 20
_LOOKUP_BATCH_BYTES = 8 << 20
_MAX_LEXICON_BYTES = 48
_LEXICON_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.list_(pa.int32())})

# Each text alternates between a run of known token ids and the words of one rare chunk.
_LOOKUP_SCHEMA = "doc_id bigint, known array<array<int>>, rare array<array<binary>>"

# During merging, each piece is packed into one integer: the rank of its merge with the next piece
# in the high bits and its start byte position in the low bits. The minimum is the next merge.
_POSITION_BITS = 16
_NO_MERGE_RANK = 1 << 40


class BytePairCodec:
    """Byte-level BPE encoder and decoder. A piece's rank is its token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the ranks must hold every single byte")
        # Spark map lookups are linear scans, so bucket the ranks into small maps by CRC-32.
        self._bucket_mask = (1 << len(ranks).bit_length()) - 1
        buckets = defaultdict(list)
        pieces = [None] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            buckets[zlib.crc32(piece) & self._bucket_mask].append((piece, rank))
            pieces[rank] = piece
        self._ranks = ranks
        rank_maps = [buckets.get(bucket) for bucket in range(self._bucket_mask + 1)]
        self._rank_maps = pa.array(
            [rank_maps], pa.list_(pa.map_(pa.binary(), pa.int64()))
        )
        self._pieces = pa.array([pieces], pa.list_(pa.binary()))

    def encode(self, docs: DataFrame, lexicon_words: int = 1 << 20) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full text, without special tokens.

        ``lexicon_words`` caps the size of the broadcast lexicon and only affects performance. Null
        or empty text produces no tokens. Duplicate rows and rows with a null ``doc_id`` are encoded
        normally. Empty input returns an empty DataFrame.
        """
        sc = docs.sparkSession.sparkContext
        texts_df = docs.select(documents.doc_id(), documents.text())
        ranks_bc = sc.broadcast(self._ranks)

        def pretokenize(batches: Batches) -> Batches:
            return (
                b.append_column("words", _pretokenize_chunks(b["chunk"], ranks_bc))
                for b in batches
            )

        def encode_words(rank_maps: Column) -> Column:
            return self._fold(col("words"), rank_maps)

        with TempTables() as temp_tables:
            frequent_df = _find_frequent_chunks(texts_df, lexicon_words, temp_tables)
            words_df = frequent_df.mapInArrow(
                pretokenize, "chunk string, words array<binary>"
            )
            encoded_df = _with_large_literal(
                words_df, "ids", self._rank_maps, encode_words
            )
            parts_df = temp_tables.save(encoded_df.select("chunk", "ids")).mapInArrow(
                _serialize_lexicon, "part binary"
            )
            lexicon_bc = sc.broadcast([bytes(part) for (part,) in parts_df.collect()])

        def look_up(batches: Batches) -> Batches:
            lexicon_columns = _deserialize_lexicon(lexicon_bc.value)
            for batch in slice_batches(batches, "text", _LOOKUP_BATCH_BYTES):
                yield from _look_up_chunks(batch, *lexicon_columns, ranks_bc)

        def encode_text(rank_maps: Column) -> Column:
            def append_rare_ids(known_ids: Column, rare_words: Column) -> Column:
                combined_ids = concat(known_ids, self._fold(rare_words, rank_maps))
                return when(rare_words.isNull(), known_ids).otherwise(combined_ids)

            return flatten(zip_with("known", "rare", append_rare_ids))

        lookup_df = texts_df.mapInArrow(look_up, _LOOKUP_SCHEMA)
        return _with_large_literal(
            lookup_df, "ids", self._rank_maps, encode_text
        ).select("doc_id", "ids")

    def decode(self, encoded_df: DataFrame, output_col: str = "decoded") -> DataFrame:
        """Decode ``ids`` to bytes and store the result in ``output_col``.

        Out-of-vocabulary ids are skipped, and a null array decodes to null.
        """

        def join_pieces(pieces: Column) -> Column:
            # Casts between binary and string do not validate, so invalid UTF-8 is preserved.
            texts = transform("ids", lambda id_: get(pieces, id_).cast("string"))
            return array_join(texts, "").cast("binary")

        return _with_large_literal(encoded_df, output_col, self._pieces, join_pieces)

    def with_digests(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and SHA-256 digests of the space-separated ``ids`` and decoded bytes."""
        stats_df = encoded_df.withColumns(
            {
                "n_tokens": size("ids").cast("bigint"),
                "ids_sha256": sha2(
                    array_join(col("ids").cast("array<string>"), " "), 256
                ),
            }
        )
        digest_col = "decoded_sha256"
        return self.decode(stats_df, digest_col).withColumn(
            digest_col, sha2(digest_col, 256)
        )

    def _fold(self, words: Column, rank_maps: Column) -> Column:
        """Encode an array of words as a flat array of token ids."""

        def encode_words(bound_maps: Column) -> Column:
            def get_rank(piece: Column) -> Column:
                bucket = crc32(piece).bitwiseAND(self._bucket_mask).cast("int")
                return get(bound_maps, bucket)[piece]

            return flatten(
                transform(words, lambda word: bpe_merge_expr(word, get_rank))
            )

        return _bind_once(rank_maps, encode_words)


def bpe_merge_expr(word: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Encode a word as token ids by merging the leftmost lowest-ranked pair until none remains.

    A word that is already in the vocabulary is encoded as that single token.
    """
    word_length = F.length(word)

    def get_span_rank(start: Column, length: Column) -> Column:
        return _bind_once(substring(word, start, length), get_rank)

    def pack_piece(start: Column, pair_rank: Column) -> Column:
        return (
            shiftleft(coalesce(pair_rank, lit(_NO_MERGE_RANK)), _POSITION_BITS) + start
        )

    def merge_pair(pieces: Column, pair_index: Column) -> Column:
        """Merge the pair at ``pair_index``, then re-rank the merged piece and its predecessor."""

        def rerank(index: Column) -> Column:
            start = _extract_position(get(pieces, index))
            end = _extract_position(get(pieces, index + 3))
            return pack_piece(start, get_span_rank(start, end - start))

        tail = F.slice(pieces, pair_index + 3, word_length)
        return concat(
            F.slice(pieces, 1, pair_index - 1),
            array(rerank(pair_index - 1), rerank(pair_index)),
            tail,
        )

    def merge_step(pieces: Column, _: Column) -> Column:
        def apply_merge(best_pair: Column) -> Column:
            pair_index = array_position(pieces, best_pair).cast("int") - 1
            merged = _bind_once(
                pair_index, lambda pair_index: merge_pair(pieces, pair_index)
            )
            return when(best_pair < _NO_MERGE_RANK << _POSITION_BITS, merged).otherwise(
                pieces
            )

        return _bind_once(array_min(pieces), apply_merge)

    def to_token_ids(pieces: Column) -> Column:
        def get_token_id(piece: Column, index: Column) -> Column:
            return get_span_rank(
                _extract_position(piece),
                _extract_position(pieces[index + 2]) - _extract_position(piece),
            )

        return transform(F.slice(pieces, 2, size(pieces) - 2), get_token_id)

    def init_piece(start: Column) -> Column:
        return when(
            start > 0,
            pack_piece(start, when(start < word_length, get_span_rank(start, lit(2)))),
        )

    # Start with one piece per byte, plus a leading null and an end-of-word sentinel.
    initial_pieces = transform(sequence(lit(0), word_length + 1), init_piece)
    merged_ids = aggregate(
        array_repeat(lit(0), word_length - 1), initial_pieces, merge_step, to_token_ids
    )
    word_rank = get_rank(word)
    return (
        when(word_rank.isNull(), merged_ids)
        .otherwise(array(word_rank))
        .cast("array<int>")
    )


def bpe_split_word(word: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Split a word into pieces with the same merges as :func:`bpe_merge_expr`, using a min-heap."""
    next_pos = list(range(1, len(word) + 2))
    prev_pos = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if (
            start >= 0
            and (end := next_pos[next_pos[start]]) <= len(word)
            and word[start:end] in ranks
        ):
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_pair(start)
    boundaries = dict.fromkeys(range(len(word) + 1))
    while heap:
        _, start, end = heapq.heappop(heap)
        if start in boundaries and next_pos[next_pos[start]] == end:
            del boundaries[next_pos[start]]
            next_pos[start], prev_pos[end] = end, start
            push_pair(prev_pos[start])
            push_pair(start)
    return [word[start:end] for start, end in pairwise(boundaries)]


def _with_large_literal(
    df: DataFrame, output_col: str, literal: pa.Array, func: Callable[[Column], Column]
) -> DataFrame:
    """Set ``output_col`` to ``func`` applied to a large constant, the only element of ``literal``.

    Spark includes inline literals in every plan string and retains those strings. A scalar subquery
    keeps the constant in one packed buffer, which Spark resolves when the stage starts. ``func``
    must reference it only once, so the optimizer inlines it instead of copying it into every row.
    """
    temp_col = f"literal_{uuid.uuid4().hex}"
    subquery = df.sparkSession.createDataFrame(pa.table({"literal": literal})).scalar()
    return (
        df.withColumn(temp_col, subquery)
        .withColumn(output_col, func(col(temp_col)))
        .drop(temp_col)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all uses in ``func`` by aggregating over an empty array."""
    return aggregate(array(), value, lambda acc, _: acc, func)


def _extract_position(piece: Column) -> Column:
    return piece.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _find_frequent_chunks(
    texts_df: DataFrame, limit: int, temp_tables: TempTables
) -> DataFrame:
    """Return up to ``limit`` short chunks that appear in the most text batches."""

    def extract_distinct_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            yield pa.record_batch(
                {"chunk": split_byte_level_chunks(batch["text"]).distinct}
            )

    frequency_df = temp_tables.save(
        texts_df.select("text")
        .mapInArrow(extract_distinct_chunks, "chunk string")
        .filter(octet_length("chunk") <= _MAX_LEXICON_BYTES)
        .groupBy("chunk")
        .agg(floor(8 * log2(F.count("*"))).alias("level"))
    )
    total, min_level = 0, math.inf
    for level, count in sorted(
        frequency_df.groupBy("level").count().collect(), reverse=True
    ):
        if (total := total + count) <= limit:
            min_level = level
    top_chunks_df = frequency_df.filter(col("level") >= min_level).select("chunk")
    return top_chunks_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "chunk"
    )


def _serialize_lexicon(batches: Batches) -> Batches:
    """Serialize each lexicon batch as a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        stream = io.BytesIO()
        with pa.ipc.new_stream(stream, _LEXICON_SCHEMA, options=options) as writer:
            writer.write_batch(batch.cast(_LEXICON_SCHEMA))
        yield pa.record_batch({"part": [stream.getvalue()]})


def _deserialize_lexicon(parts: list[bytes]) -> list[pa.Array]:
    batches = [batch for part in parts for batch in pa.ipc.open_stream(part)]
    return [
        column.combine_chunks()
        for column in pa.Table.from_batches(batches, _LEXICON_SCHEMA).columns
    ]


def _pretokenize_chunks(chunks: pa.Array, ranks_bc: Broadcast) -> pa.ListArray:
    """Split each chunk into words with ``SPLIT_PATTERN``. Most chunks are a single word."""
    find_words = regex.compile(SPLIT_PATTERN).findall

    def split_long_word(word: str) -> list[str] | list[bytes]:
        is_short = len(word) <= MAX_NATIVE_BPE_CHARS
        return [word] if is_short else bpe_split_word(word.encode(), ranks_bc.value)

    def split_chunk(chunk: str) -> list[str | bytes]:
        if len(chunk) <= MAX_NATIVE_BPE_CHARS:
            return find_words(chunk)
        return [part for word in find_words(chunk) for part in split_long_word(word)]

    return pa.array(
        [split_chunk(chunk) for chunk in to_string_list(chunks)], pa.list_(pa.binary())
    )


def _look_up_chunks(
    batch: pa.RecordBatch,
    lexicon: pa.Array,
    lexicon_ids: pa.ListArray,
    ranks_bc: Broadcast,
) -> Batches:
    chunks = split_byte_level_chunks(batch["text"])
    # Build the hash table from the batch's chunks rather than the lexicon to keep it small.
    chunk_indices = pc.index_in(lexicon, chunks.distinct).fill_null(-1).to_numpy()
    lexicon_indices = np.full(len(chunks.distinct), -1)
    lexicon_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
        chunk_indices >= 0
    )
    is_rare = lexicon_indices < 0
    chunk_token_ids = unpack_list_array(
        lexicon_ids.take(pa.array(lexicon_indices, mask=is_rare))
    )
    for rows, codes, offsets in chunks.slices():
        rare_positions = np.flatnonzero(is_rare[codes])
        known_runs = build_list_array(
            *expand_codes(
                codes, np.sort(np.append(offsets, rare_positions)), *chunk_token_ids
            )
        )
        rare_words = _pretokenize_chunks(
            chunks.distinct.take(codes[rare_positions]), ranks_bc
        )
        rare_offsets = np.searchsorted(rare_positions, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][rows],
                "known": build_list_array(
                    known_runs, rare_offsets + np.arange(len(offsets))
                ),
                "rare": build_list_array(rare_words, rare_offsets),
            }
        )
