"""Word shingles, MinHash signatures and exact Jaccard similarity for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoptrail.llm.batches import lengths_to_offsets, find_run_offsets, split_by_budget
from shoptrail.llm.words import hash_words, split_lowercase_words

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_CACHED_SHINGLES = 1 << 15
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct 64-bit shingle hashes for each text in a batch.

    The hashes of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles from every sequence of ``width`` consecutive lowercased words.

        A shorter text produces one shingle, or none if it has no words.
        """
        words = split_lowercase_words(texts)
        word_hashes = hash_words(words.distinct)[words.codes]
        # Pad after each text so that a short text's shingle does not extend into the next text.
        padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
        shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            shingle_hashes = (
                shingle_hashes ^ (shingle_hashes >> np.uint64(29))
            ) * _HASH_MULTIPLIERS[0] + padded[shift : shift + len(shingle_hashes)]
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = lengths_to_offsets(word_counts + width)
        shingle_sets = [
            _deduplicate_sorted(shingle_hashes[start : start + count])
            for start, count in zip(starts, shingle_counts)
        ]
        return cls(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text_slice: slice) -> Shingles:
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        return Shingles(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def sets(self) -> list[np.ndarray]:
        return [self.values[start:stop] for start, stop in pairwise(self.offsets)]

    def labels(self, trees: int, depth: int, seed: int) -> np.ndarray:
        """Return MinHash signatures as 16-bit values with shape ``[text, tree, level]``.

        Each tree and level uses its own permutation. The signature for a smaller ``depth`` is a
        prefix of the signature for a larger one.
        """
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(
            1 << 32, size=depth * trees, dtype=np.uint32
        ) | np.uint32(1)
        min_hashes = np.zeros((len(multipliers), len(self.sizes)), np.uint32)
        for start, stop in split_by_budget(self.sizes, _CACHED_SHINGLES):
            chunk = self[start:stop]
            hashes, non_empty = _mix_hash(chunk.values).astype(
                np.uint32
            ), np.flatnonzero(chunk.sizes)
            starts = chunk.offsets[non_empty]
            min_hashes[:, start + non_empty] = [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        signatures = (_mix_hash(min_hashes.astype(np.uint64)) >> np.uint64(48)).astype(
            np.uint16
        )
        return np.ascontiguousarray(signatures.reshape(depth, trees, -1).T)

    def jaccard(self, left: slice, right: slice) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity between texts in ``left`` and ``right``.

        Entries that compare a text with itself are not meaningful.
        """
        sizes = self.sizes
        order = np.argsort(self.values, kind="stable")
        is_duplicate = np.diff(self.values[order]) == 0
        equals_previous = np.append(False, is_duplicate)
        equals_next = np.append(is_duplicate, False)
        # Only shingles that occur in at least two texts get a column in the incidence matrix.
        columns = (np.cumsum(equals_next & ~equals_previous) - 1)[
            equals_previous | equals_next
        ]
        rows = np.repeat(np.arange(len(sizes)), sizes)[
            order[equals_previous | equals_next]
        ]
        intersection_sizes = np.zeros((len(sizes[left]), len(sizes[right])))
        for start, stop in pairwise(
            find_run_offsets(columns // (_MATRIX_CELLS // len(sizes) + 1))
        ):
            chunk_columns = columns[start:stop] - columns[start]
            incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
            incidence[rows[start:stop], chunk_columns] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
        return intersection_sizes / (
            sizes[left, None] + sizes[None, right] - intersection_sizes
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(29))) * multiplier
    return values ^ (values >> np.uint64(32))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
