"""Tests for the model-fitting operators on data with known parameters and on degenerate inputs."""

import pytest
from pyspark.sql import functions as F

from panelspark.operators.calibration import area_under_roc, fit_logistic_curve
from panelspark.operators.kmeans import fit_kmeans
from panelspark.operators.regression import Moments, grouped_moments, score_by_group


def test_grouped_moments_fit_per_group_and_pooled_regressions(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS group", "id DIV 2 AS x", "5 + (id DIV 2) * IF(id % 2 = 0, 1, 3) AS y"
    )
    moments = grouped_moments(df, "group", ["1", "x"], "y")
    models = {
        group: group_moments.fit(ridge=1e-9) for group, group_moments in moments.items()
    }
    assert (
        df.select(F.max(F.abs(score_by_group(models, "group") - F.col("y")))).first()[0]
        < 1e-4
    )
    assert (moments[0] + moments[1]).fit(ridge=1e-9).coefficients == pytest.approx(
        [5, 2]
    )


def test_empty_fit_returns_prior_and_collinear_features_share_weight(spark):
    assert Moments.empty(["1", "x"]).fit(ridge=1.0, prior={"x": 1.0}).coefficients == [
        0.0,
        1.0,
    ]
    moments = grouped_moments(
        spark.range(10**6).withColumn("group", F.lit(0)),
        "group",
        ["id", "id + 0"],
        "2 * id",
    )
    assert moments[0].fit(ridge=1e-3).coefficients == pytest.approx([1, 1], abs=1e-4)


def test_logistic_fit_recovers_parameters_from_histogram(spark):
    scores_df = spark.range(100_000).selectExpr("id / 50000 - 1 AS score")
    labeled_df = scores_df.selectExpr(
        "score", "rand(1) < 1 / (1 + exp(2 - 6 * score)) AS hit"
    )
    curve = fit_logistic_curve(labeled_df, F.col("score"), "hit", -1.0, 1.0)
    assert (curve.intercept, curve.slope) == pytest.approx((-2, 6), abs=0.1)


@pytest.mark.parametrize(
    ("label", "auc"), [("score > 0.5", 1.0), ("score > 0.998", 1.0), ("false", None)]
)
def test_logistic_fit_handles_perfect_separation_and_single_class(spark, label, auc):
    df = (
        spark.range(1000)
        .selectExpr("id / 1000 AS score")
        .withColumn("hit", F.expr(label))
    )
    probability = fit_logistic_curve(df, F.col("score"), "hit", 0.0, 1.0).at(
        F.col("score")
    )
    assert (
        df.select(F.avg(F.abs(probability - F.col("hit").cast("int")))).first()[0]
        < 0.02
    )
    assert area_under_roc(df, "score", "hit") == auc


def test_kmeans_uses_all_clusters_when_init_feature_is_constant(spark):
    points_df = spark.range(300).selectExpr(
        "1D AS flat", "id % 3 * 100 + id / 300 AS spread"
    )
    assignment, centroids = fit_kmeans(
        points_df, ["flat", "spread"], 3, "flat", tolerance=0.0
    )
    assert sorted(spread for _, spread in centroids.values()) == pytest.approx(
        [0.5, 100.5, 200.5], abs=0.01
    )
    assert [row[1] for row in points_df.groupBy(assignment).count().collect()] == [
        100
    ] * 3


def test_logistic_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("panelspark.operators.calibration._MAX_NEWTON_STEPS", 2)
    with pytest.raises(ArithmeticError, match="not settled"):
        fit_logistic_curve(
            spark.range(10).selectExpr("id", "id > 3 AS hit"),
            F.col("id"),
            "hit",
            0.0,
            10.0,
        )
