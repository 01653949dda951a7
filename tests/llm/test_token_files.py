"""Round-trip tests for the rANS coder and token files, using the tokenizer as a reference."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shoptrail.llm.rans import CorruptBlockError, RansCoder, scale_frequencies
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.vocabulary import TOKENIZER_FILE, get_vocabulary_path
from tests.llm.corpus import (
    documents,
    sort_rows,
    build_edge_case_rows,
    read_sample_rows,
)

END_ID = 2


def build_coder(symbols: np.ndarray) -> RansCoder:
    return RansCoder(scale_frequencies(np.bincount(symbols, minlength=1)))


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(0, 70_000), max_size=50), st.integers(1, 60))
def test_encode_decode_round_trip(values, repeats):
    symbols = np.array(values * repeats, np.int64)
    coder = build_coder(symbols)
    assert (
        coder.decode(*coder.encode(symbols), len(symbols)).tolist() == symbols.tolist()
    )


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 300_000) % 50_000
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    entropy_bytes = -len(symbols) * (probabilities * np.log2(probabilities)).sum() / 8
    assert sum(map(len, build_coder(symbols).encode(symbols))) < 1.05 * entropy_bytes


def test_decode_rejects_truncated_stream():
    symbols = np.arange(5000) % 97
    coder = build_coder(symbols)
    checkpoint, stream = coder.encode(symbols)
    with pytest.raises(CorruptBlockError):
        coder.decode(checkpoint, stream[:-4], len(symbols))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_store_tokenizer_ids_in_order(spark, output_dir, name):
    sample = [
        (1000 + row["doc_id"], row["text"])
        for row in read_sample_rows("documents", "sf0.001")
    ]
    rows = [*build_edge_case_rows(), *sample]
    path = get_vocabulary_path(name)
    write_token_files(
        documents(spark, rows), output_dir, path, END_ID, 3, block_tokens=20_000
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID])
        for doc_id, text, *_ in rows
    ]
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert sort_rows(decoded) == sort_rows(expected)
    lengths = [len(ids) for _, ids in decoded]
    assert [row.n_tokens for row in actual] == lengths
    assert [row.start for row in actual] == np.cumsum([0, *lengths[:-1]]).tolist()
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert spark.read.parquet(f"{output_dir}/blocks").count() > 6


def test_corrupt_block_index_fails_checksum(spark, output_dir, tmp_path):
    docs = documents(spark, [(1, "one two"), (2, "three")])
    write_token_files(
        docs, output_dir, get_vocabulary_path(TOKENIZER_FILE), END_ID, shards=1
    )
    # Create a deliberately corrupted copy of the output directory.
    blocks = pq.read_table(f"{output_dir}/blocks")
    corrupt_dir = tmp_path / "damaged"
    (corrupt_dir / "blocks").mkdir(parents=True)
    os.symlink(Path(output_dir, "frequencies"), corrupt_dir / "frequencies")
    swapped = blocks.drop_columns("doc_ids").append_column(
        "doc_ids", pa.array([[2, 1]])
    )
    pq.write_table(swapped, corrupt_dir / "blocks" / "part-0.parquet")
    with pytest.raises(PythonException, match="wrong checksum"):
        read_token_files(spark, str(corrupt_dir)).collect()


def test_empty_input(spark, output_dir):
    write_token_files(
        documents(spark, []), output_dir, get_vocabulary_path(TOKENIZER_FILE), END_ID
    )
    assert read_token_files(spark, output_dir).count() == 0
