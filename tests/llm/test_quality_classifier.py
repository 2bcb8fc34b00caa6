import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import queries
from cohortlens.llm.ngram_features import feature_count, ngram_indicators
from cohortlens.llm.quality_classifier import (
    QualityModel,
    TrainingSettings,
    dual_coordinate_descent,
    fit_quality_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    labels = np.sign(points @ [1, -2, 0.5] + 0.4 + rng.normal(size=80))
    rows = [(np.arange(3), point) for point in points]
    settings = TrainingSettings(tolerance=1e-7, max_epochs=20_000)
    solution = np.append(*dual_coordinate_descent(rows, labels, 3, settings))

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - labels * (points @ weights[:3] + weights[3])).sum()
        )

    perturbed = solution + rng.normal(size=(2000, 4)) * rng.choice(
        [1e-3, 1e-2, 0.1], (2000, 1)
    )
    assert objective(solution) <= min(map(objective, perturbed)) + 1e-6


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "one", "one one", generate_text(1, 40)]
    rows, features = ngram_indicators(pa.array(texts), 12)
    for i, text in enumerate(texts):
        unbatched = ngram_indicators(pa.array([text], pa.string()), 12)[1]
        assert (
            features[rows == i].tolist() == unbatched.tolist() == sorted(set(unbatched))
        )


def test_ratios_use_all_labelled_rows_and_model_scores_edge_cases(spark, tmp_path):
    # Simulate low-quality texts by appending symbols to their words.
    texts = [
        generate_text(n, 40).replace(" ", "### " if n % 3 == 0 else " ")
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    ignored_labels = [
        (90, 0),
        (90, 1),
        (91, None),
        (92, 7),
        (None, 1),
        (500, 1),
        labels[0],
    ]
    docs = table(spark, enumerate([*texts, *texts[:3]]))
    settings = TrainingSettings(hash_bits=12, max_rows=60)
    model = fit_quality_model(
        docs, table(spark, labels + ignored_labels, LABELS_SCHEMA), settings
    )

    rows, features = ngram_indicators(pa.array(texts), 12)
    pos_counts, neg_counts = (
        1 + np.bincount(features[class_mask], minlength=feature_count(12))
        for class_mask in (rows % 3 > 0, rows % 3 == 0)
    )
    assert model.ratios == pytest.approx(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    )

    model.save(spark, str(tmp_path / "model"))
    unseen_texts = [
        generate_text(200, 50_000),
        generate_text(201, 30).replace(" ", "### "),
        *EDGE_CASE_TEXTS,
        "one",
    ]
    rows = table(
        spark,
        [(None, t, "x") for t in unseen_texts],
        "doc_id long, text string, score string",
    )
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    scores = [row.score for row in loaded.score(rows).collect()]
    assert scores == pytest.approx(model.probabilities(pa.array(unseen_texts)))
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] == scores[3]
    assert all(0 < score < 1 for score in scores)


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = table(spark, [(0, None), (1, generate_text(1, 9))])
    model = fit_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), TrainingSettings(hash_bits=8)
    )
    assert model.probabilities(pa.array(["", generate_text(1, 9)])) == pytest.approx(
        [share, share]
    )


def test_held_out_accuracy(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    labelled = scores.join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
    held_out = labelled.where("held_out").select("predicted", "quality").toPandas()
    assert (held_out.predicted == held_out.quality).mean() >= 0.95
    assert held_out[held_out.quality == 0].predicted.mean() <= 0.2
