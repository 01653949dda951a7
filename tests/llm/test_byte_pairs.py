"""Tests for fold-based BPE merging: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoptrail.llm.byte_pairs import BytePairCodec, bpe_split_word
from shoptrail.llm.vocabulary import SPLIT_PATTERN
from shoptrail.llm.words import split_byte_level_chunks
from tests.llm.corpus import (
    documents,
    sort_rows,
    build_edge_case_rows,
    read_sample_rows,
)

TRICKY_TEXT = st.text("asT1' \n\t\r.é\u00a0\u2003\x0b\x1c日", max_size=25)


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_chunking_preserves_pretokenization(texts):
    chunks = split_byte_level_chunks(pa.array(["skipped", *texts])[1:])
    for text, (start, stop) in zip(texts, pairwise(chunks.offsets), strict=True):
        parts = chunks.distinct.take(chunks.codes[start:stop]).to_pylist()
        words = [word for part in parts for word in regex.findall(SPLIT_PATTERN, part)]
        assert words == regex.findall(SPLIT_PATTERN, text)


def test_long_word_splits_at_token_boundaries(ranks, library):
    word = "".join(random.Random(0).choices("aabetnéß", k=20_000))
    assert [
        ranks[token] for token in bpe_split_word(word.encode(), ranks)
    ] == library.encode(word)


@pytest.mark.parametrize("lexicon_words", [0, 3000, 1 << 20])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, settings, ranks, library, lexicon_words
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    sample = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows("documents", "sf0.001")[:40]
    ]
    rows = [*build_edge_case_rows(), *sample]
    codec = BytePairCodec(ranks)
    expected_rows = []
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        contents = " ".join(map(str, ids)), text or ""
        digests = [hashlib.sha256(content.encode()).hexdigest() for content in contents]
        expected_rows.append((doc_id, ids, len(ids), *digests))
    result_df = codec.with_digests(codec.encode(documents(spark, rows), lexicon_words))
    assert sort_rows(result_df.collect()) == sort_rows(expected_rows)


def test_partial_utf8_character_decodes_to_raw_bytes(spark, ranks):
    ids = lit([ranks[b"\xe6"], ranks[b"a"], 10**6])
    encoded_df = spark.range(1).select(ids.alias("ids"))
    assert BytePairCodec(ranks).decode(encoded_df).first()["decoded"] == b"\xe6a"


def test_vocabulary_is_not_embedded_in_plans_or_rows(spark, ranks, capsys):
    codec = BytePairCodec(ranks)
    codec.with_digests(
        codec.encode(documents(spark, build_edge_case_rows()[:3]))
    ).explain()
    plan = capsys.readouterr().out
    assert len(plan) < 50_000
    assert " AS literal_" not in plan


def test_handles_empty_input_and_rejects_incomplete_ranks(spark, ranks):
    assert BytePairCodec(ranks).encode(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})
