"""Block entropy coding with a static range asymmetric numeral system (rANS).

Symbol ``i`` is assigned to lane ``i % num_lanes``. Each lane has its own 64-bit state, and all
lanes share one stream of 32-bit words, so each vectorized step codes one symbol per lane. See Duda,
"Asymmetric numeral systems", 2013, and Giesen, "Interleaved entropy coders", 2014.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
_WORD_BITS = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
# Between symbols, every state is in [_STATE_LOWER_BOUND, _STATE_LOWER_BOUND << 32).
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_MAX_LANES = 2048
_SYMBOLS_PER_LANE = 256


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded to its original data."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` proportionally to frequencies that sum to ``2 ** SCALE_BITS``.

    Every symbol with a nonzero count gets a frequency of at least 1.
    """
    is_present = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(is_present.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} different symbols")
    frequencies = is_present + (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    )
    frequencies[np.argmax(counts)] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared table of scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != 1 << SCALE_BITS:
            raise CorruptBlockError(
                f"the frequencies do not add up to {1 << SCALE_BITS}"
            )
        self._widths = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._widths) - self._widths
        self._symbols = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """Encode ``symbols`` into a checkpoint (the decoder's initial lane states) and a stream."""
        frequencies = self._widths[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("a symbol has no frequency")
        renorm_limits = frequencies << np.uint64(63 - SCALE_BITS)
        num_lanes = min(_MAX_LANES, len(symbols) // _SYMBOLS_PER_LANE + 1)
        states = np.full(num_lanes, _STATE_LOWER_BOUND)
        words = []
        # rANS is last in, first out, so encode the rows in reverse order.
        for row_start in reversed(range(0, len(symbols), num_lanes)):
            row = slice(row_start, row_start + num_lanes)
            state = states[: len(renorm_limits[row])]
            renorm_lanes = np.flatnonzero(state >= renorm_limits[row])
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequencies[row])
            state[:] = (quotient << _SCALE) + remainder + starts[row]
        return states.astype("<u8").tobytes(), b"".join(reversed(words))

    def decode(self, checkpoint: bytes, stream: bytes, num_symbols: int) -> np.ndarray:
        """Decode a block of ``num_symbols`` symbols."""
        if not checkpoint or len(checkpoint) % 8 or len(stream) % 4:
            raise CorruptBlockError("the block is cut off")
        states = np.frombuffer(checkpoint, "<u8").copy()
        words = np.frombuffer(stream, "<u4")
        symbols = np.empty(num_symbols, np.int32)
        words_read = 0
        for row_start in range(0, num_symbols, len(states)):
            state = states[: num_symbols - row_start]
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            decoded = self._symbols[slot.view(np.int64)].astype(np.intp)
            symbols[row_start : row_start + len(decoded)] = decoded
            state[:] = (
                self._widths[decoded] * (state >> _SCALE) + slot - self._starts[decoded]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the stream ends early")
            state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | words[
                words_read : words_read + len(renorm_lanes)
            ]
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptBlockError("the lanes do not return to their first states")
        return symbols
