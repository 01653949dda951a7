"""Tests for the CNN's gradients, held-out accuracy and thresholds. Toxic words are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import jobs
from shoptrail.llm.text_cnn import TextCnn, train_cnn
from shoptrail.llm.toxicity import calibrate_thresholds, classify_toxicity
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import get_data_dir, make_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "snarfle", "Blörg"]


def make_labelled_texts(count: int) -> list[tuple[str, bool]]:
    return [
        (
            f"{generate_text(n, 20, 300)} {INSULTS[n % 3] * (n % 4 == 0)} {generate_text(-n, 9, 300)}",
            n % 4 == 0,
        )
        for n in range(1000, 1000 + count)
    ]


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(0, 0.4, shape) for shape in ((9, 3), (5, 9), 5, 5, 1)]
    model = TextCnn(np.arange(8, dtype=np.uint64), *parameters)
    model.embeddings[0] = 0
    texts = [rng.integers(0, 9, (n, 2)) for n in (0, 1, 7, 12)]
    labels = np.array([0, 1, 1, 0])
    for name, gradient in model.gradients(texts, labels).items():
        values = getattr(model, name)
        direction = rng.normal(size=values.shape) * (values != 0)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values += step * direction
            probabilities = model.chances(
                model.embeddings[rows].sum(1) for rows in texts
            )
            losses.append(
                -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
            )
        assert (gradient * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-6
        )


def test_detects_insult_anywhere_in_long_text():
    texts, labels = zip(*make_labelled_texts(200))
    model = train_cnn(pa.array(texts), np.array(labels), odds=1 / 3)
    long_text = generate_text(1, 100_000, 300)
    scores = model.score(
        pa.array(
            [long_text, "", None, f"{long_text} «GROBNIK»", f"you,blörg! {long_text}"]
        )
    )
    assert (
        (scores[:3] < 0.3).all() and scores[1] == scores[2] and (scores[3:] > 0.7).all()
    )


def test_calibrates_thresholds_per_language(spark):
    rows = [
        *[("quiet", 0.405, True), ("quiet", 0.1, False)] * 20,
        *[("loud", 0.95, True), ("loud", 0.845, False)] * 20,
        *[("plain", 1.0, True), ("plain", 0.0, False)] * 20,
        ("rare", 0.2, True),
    ]
    thresholds = calibrate_thresholds(
        make_dataframe(spark, "lang string, score double, toxic boolean", rows)
    )
    assert dict(thresholds.collect()) == {
        "quiet": 0.4,
        "loud": 0.85,
        "plain": 0.7,
        "rare": 0.7,
    }


def test_handles_edge_case_documents_and_labels(spark, no_broadcasts):
    examples = dict(enumerate(make_labelled_texts(200), 1000))
    toxic_rows = [
        (5000, "snarfle", None),
        (5000, "snarfle", "xx"),
        (None, "a snarfle", "en"),
    ]
    rows = [
        *build_edge_case_rows(),
        *toxic_rows,
        *[(n, text, "en") for n, (text, _) in examples.items()],
    ]
    labels = [(n, int(toxic)) for n, (_, toxic) in examples.items()]
    labels += [(1000, 0), (1001, None), (None, 1), (777, 1)]
    scored = classify_toxicity(
        documents(spark, rows), make_dataframe(spark, LABELS_SCHEMA, labels)
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    rejected = [row.doc_id for row in scored if row.rejected]
    expected = [5000, 5000, None, *[n for n, (_, toxic) in examples.items() if toxic]]
    assert sorted(rejected, key=repr) == sorted(expected, key=repr)


def test_rejects_nothing_when_a_class_is_missing(spark):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(9)])
    scored = classify_toxicity(
        docs, make_dataframe(spark, LABELS_SCHEMA, [(n, 1) for n in range(9)])
    )
    assert set(scored.select("score", "rejected").collect()) == {(0.5, False)}
    assert (
        classify_toxicity(
            documents(spark, []), make_dataframe(spark, LABELS_SCHEMA, [])
        ).count()
        == 0
    )


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    scored = (
        jobs.toxicity_scores(spark, get_data_dir("sf0.1")).filter("held_out").collect()
    )
    outcomes = [
        (row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels
    ]
    predicted, actual = np.array(outcomes).T
    assert predicted[actual == 1].mean() > 0.8 and predicted[actual == 0].mean() < 0.01
