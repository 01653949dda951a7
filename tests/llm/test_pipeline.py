"""End-to-end tests for the corpus pipeline. The toxic word is synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from shoptrail.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    sort_rows,
    build_edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_produces_expected_rows_for_edge_cases(spark, tmp_path):
    ids = range(1000, 1200)
    toxic_ids = range(1000, 1200, 4)
    rows = [
        (n, f"{generate_text(n, 30, 300)} {'grobnik' * (n in toxic_ids)}", "en", "web")
        for n in ids
    ]
    labels = [(n, int(n in toxic_ids)) for n in ids]
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet")
    stage_dfs = [documents(spark, [*build_edge_case_rows(), *rows])]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    *document_dfs, encoded_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in document_dfs)

    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(r.doc_id for r in df.collect()) for df in document_dfs
    )
    assert raw - non_toxic == Counter(toxic_ids)
    assert non_toxic - exact_deduped == Counter({1: 2, None: 2, 100: 1, -(2**63): 1})
    assert exact_deduped - near_deduped == Counter({3: 1})
    assert set(mixed) <= set(near_deduped) and mixed[1001] == 3
    expected_hashes = [
        (r.doc_id, hashlib.sha256(r.text.encode()).hexdigest())
        for r in document_dfs[-1].collect()
    ]
    assert sort_rows(
        encoded_df.select("doc_id", "decoded_sha256").collect()
    ) == sort_rows(expected_hashes)


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABELS_SCHEMA)):
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
