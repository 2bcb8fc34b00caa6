"""Vectorized random forest inference matches Spark ML predictions exactly."""

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from cohortlens.operators.risk_models import fit_forest
from cohortlens.operators.trees import feature_array
from cohortlens.runtime.arrow import create_local_dataframe
from tests.support import get_final_plan

FEATURES = ("wide", "coarse")


def test_vectorized_risk_scores_match_spark_ml_forest(spark, monkeypatch):
    rng = np.random.default_rng(0)
    reference_models = []
    original_fit = RandomForestClassifier.fit
    wide = rng.normal(size=400)
    coarse = rng.integers(-2, 3, 400)
    targets = (rng.logistic(size=400) < 3 * np.sin(3 * wide) + coarse).astype(int)
    rows = [
        ("M", "P", student_id, *row)
        for student_id, row in enumerate(zip(wide, coarse, targets))
    ]
    key_schema = "code_module string, code_presentation string, id_student bigint"
    df = create_local_dataframe(
        spark, rows, f"{key_schema}, wide double, coarse double, target int"
    )

    def fit_with_reference(estimator, train_df):
        assert estimator.getCacheNodeIds()
        reference_models.append(
            original_fit(estimator, train_df, {estimator.cacheNodeIds: False}).copy()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_with_reference)
    forest = fit_forest(df.filter("id_student < 300"), FEATURES, trees=7, max_depth=12)
    scored_df = forest.with_risk(df.union(df.replace(0.0, float("nan"), "coarse")))
    assert "ArrowEvalPython" in get_final_plan(scored_df)

    vectors_df = scored_df.withColumn(
        "features", array_to_vector(feature_array(FEATURES))
    )
    comparison_df = (
        reference_models[0]
        .transform(vectors_df)
        .select("risk", vector_to_array("probability")[1])
    )
    actual, expected = zip(*comparison_df.collect())
    assert actual == expected and len(set(actual)) > 20
