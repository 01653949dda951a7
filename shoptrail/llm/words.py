"""Split texts into dictionary-encoded words, so each distinct word is processed once per batch."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.batches import (
    SLICE_BYTES,
    build_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_by_budget,
)

_BYTES = np.arange(256)
_IS_ALPHANUMERIC = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
)
_IS_ASCII_NON_ALPHANUMERIC = (_BYTES < 128) & ~_IS_ALPHANUMERIC
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\n\r"))
# Exclude the UTF-8 lead bytes that can start a non-ASCII whitespace character.
_IS_VISIBLE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``codes`` index ``distinct``, and ``offsets`` delimit each text."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def slices(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, codes and relative offsets for each sub-batch of texts."""
        for start, stop in split_by_budget(np.diff(self.offsets), _WORDS_PER_SLICE):
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), self.codes[
                offsets[0] : offsets[-1]
            ], offsets - offsets[0]


def split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """Lowercase texts and split them on whitespace."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return EncodedWords.of(tokens.flatten().filter(is_word), offsets)


def split_byte_level_chunks(texts: pa.Array) -> EncodedWords:
    """Split texts losslessly at the byte-level BPE word boundaries detectable from ASCII alone.

    Boundaries fall where a letter or digit is followed by a non-alphanumeric character, before the
    last whitespace character preceding a visible one, and after that whitespace unless it is a
    space. Each chunk can be encoded independently.
    """
    data, offsets = unpack_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    for start in range(1, len(data) - 1, SLICE_BYTES):
        positions = start + np.flatnonzero(
            _IS_ASCII_NON_ALPHANUMERIC[data[:-1][start : start + SLICE_BYTES]]
        )
        is_last_whitespace = (
            _IS_WHITESPACE[data[positions]]
            & _IS_VISIBLE[data[positions + 1]]
            & ~is_boundary[positions + 1]
        )
        is_boundary[
            positions[is_last_whitespace | _IS_ALPHANUMERIC[data[positions - 1]]]
        ] = True
        is_boundary[
            positions[is_last_whitespace & (data[positions] != ord(" "))] + 1
        ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunk_offsets = np.searchsorted(boundaries, offsets.astype(np.int32))
    return EncodedWords.of(
        build_binary_array(data, boundaries).view(pa.string()), chunk_offsets
    )


def expand_codes(
    codes: np.ndarray,
    offsets: np.ndarray,
    values: np.ndarray,
    value_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each code to its slice of ``values``; return the result and the new text offsets."""
    starts = value_offsets[codes]
    lengths = value_offsets[1:][codes] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[offsets]


def to_string_list(words: pa.Array) -> list[str]:
    """Like ``to_pylist``, but without building an Arrow scalar for every word."""
    return words.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, repeat(seed)), np.uint64, len(words)
    )
