"""Held-out accuracy of the quality score, and odd and empty input."""

import numpy as np
from pyspark.sql import functions as F

from kwlake.llm.jobs import score_document_quality
from kwlake.llm.quality_classifier import fit_classifier, isotonic, text_statistics


def test_isotonic_levels_rise():
    values = np.arange(6.0)
    totals = np.full(6, 100.0)
    knots, levels = isotonic(values, np.array([1.0, 20, 10, 50, 90, 90]), totals)
    assert (np.diff(levels) > 0).all() and (np.diff(knots) > 0).all()
    assert abs(levels[1] - 0.15) < 0.01


def test_scores_separate_held_out_labels(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    scored = score_document_quality(spark, sf).filter("held_out").join(labels, "doc_id").toPandas()
    good, low = scored[scored.quality == 1].score.to_numpy(), scored[scored.quality == 0].score.to_numpy()
    ranked = (good[:, None] > low[None, :]).mean() + (good[:, None] == low[None, :]).mean() / 2
    assert ranked > 0.9
    assert scored.score.between(0, 1).all()
    assert ((scored.predicted == 1) == (scored.score >= 0.7)).all()


def test_odd_texts_get_a_score_without_labels_and_with(documents):
    measured = documents.select("doc_id", text_statistics("text").alias("statistics"))
    labelled = measured.withColumn("label", (F.size("statistics") % 2).cast("double"))
    for training in (labelled.limit(0), labelled):
        scores = [row[0] for row in measured.select(fit_classifier(training)("statistics")).collect()]
        assert len(scores) == documents.count() and all(0 <= score <= 1 for score in scores)
