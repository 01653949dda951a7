"""Vocabulary files for public tokenizers. They are read once, on the driver."""

from __future__ import annotations

import base64
import os
from pathlib import Path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex. BPE merges are applied only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_vocabulary_path(filename: str, vocab_dir: str | None = None) -> str:
    """Return the path to ``filename`` in ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read BPE ranks from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def load_default_ranks(vocab_dir: str | None = None) -> dict[bytes, int]:
    return read_ranks(get_vocabulary_path(RANKS_FILE, vocab_dir))
