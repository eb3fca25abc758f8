"""Quality scores: held-out accuracy, the discriminant against a plain formula, and odd rows."""

import os

import numpy as np
import pytest

from funnelcake.llm.quality import (STATISTICS, fit_quality, held_out_quality, measure_texts, score_quality,
                                    text_statistics)

# Made-up texts: prose, and text that only shouts or is full of signs.
GOOD = ["The ferry left at noon. We waited on the pier, watched the gulls and ate our bread." + " It rained." * k
        for k in range(12)]
POOR = ["BUY NOW!! BUY!! CHEAP!! " * (k + 2) for k in range(6)] + ["win### now&&& free$$$ " * (k + 2) for k in range(6)]


@pytest.fixture(scope="module")
def measured(spark):
    rows = [(i, text) for i, text in enumerate(GOOD + POOR)]
    return measure_texts(spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i < len(GOOD))) for i in range(len(GOOD + POOR))], "doc_id long, quality int")


def test_scores_equal_the_plain_densities(measured, labels):
    model = fit_quality(measured, labels)
    rows = text_statistics(GOOD + POOR)
    parts = rows[:len(GOOD)], rows[len(GOOD):]
    usual = np.diag(sum(len(p) * p.var(axis=0) for p in parts) / len(rows)).clip(0)
    np.fill_diagonal(usual, np.maximum(np.diag(usual), 1e-6))
    densities = []
    for part in parts:
        moved = len(STATISTICS) / (len(STATISTICS) + len(part))
        covariance = (1 - moved) * np.cov(part.T, bias=True) + moved * usual
        away = rows - part.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        densities.append(np.log(len(part) / len(rows)) - 0.5 * (distance + np.linalg.slogdet(covariance)[1]))
    expected = 1 / (1 + np.exp(densities[1] - densities[0]))
    got = {row["doc_id"]: row["score"] for row in score_quality(measured, model).collect()}
    assert np.allclose([got[i] for i in range(len(rows))], expected, atol=1e-9)


def test_held_out_documents_are_judged_right(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = held_out_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) >= 0.97


def test_odd_rows(spark, measured, labels):
    odd = spark.createDataFrame(
        [(None, None, 1.0), (1, "", 1.0), (1, "", 1.0), (2, "word " * 300_000, None), (3, "\n\t ", 0.5)],
        "doc_id long, text string, score double")
    scored = score_quality(measure_texts(odd), fit_quality(measured, labels)).collect()
    assert len(scored) == 5 and all(0 <= row["score"] <= 1 for row in scored)
    repeated = [row["score"] for row in scored if row["doc_id"] == 1]
    assert repeated[0] == repeated[1]
    assert score_quality(measure_texts(odd.limit(0)), None).count() == 0


def test_one_class_alone_gives_no_model(measured, labels):
    assert fit_quality(measured, labels.where("quality = 1")) is None
    assert fit_quality(measured, labels.limit(0)) is None
    two = fit_quality(measured, labels.where("doc_id IN (0, 20)"))
    assert {row["score"] for row in score_quality(measured, None).collect()} == {1.0}
    scores = {row["doc_id"]: row["score"] for row in score_quality(measured, two).collect()}
    assert scores[0] > scores[20]
