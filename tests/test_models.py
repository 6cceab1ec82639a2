"""Tests for the models, using dense NumPy reference implementations and held-out accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cartilha.operators import clustering, neighbours
from cartilha.operators.regression import fit_logistic
from cartilha.plans.models import benchmarks, need, risk
from cartilha.plans.models.features import CONTEXT_FEATURES, RESULT_COLUMN
from tests.support import assert_same_rows, create_df, stated, collect_tuples


def load_features(data_dir):
    features_pdf = stated(data_dir, "municipality_features").to_pandas()
    return features_pdf.set_index("co_municipio").sort_index()


def index_by_municipality(df):
    return df.toArrow().to_pandas().set_index("co_municipio").sort_index()


def standardise(pdf):
    has_variance = pdf.max() > pdf.min()
    return np.where(has_variance, (pdf - pdf.mean()) / pdf.std(), 0.0)


def make_synthetic_features(spark, matrix):
    features_pdf = pd.DataFrame(
        matrix, columns=[RESULT_COLUMN, *CONTEXT_FEATURES]
    ).rename_axis("co_municipio")
    return features_pdf, spark.createDataFrame(
        pa.Table.from_pandas(features_pdf.reset_index())
    )


def compute_roc_auc(scores, labels):
    ranks, n_positive = scores.rank(), labels.sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def reference_nearest_neighbours(ids, points, k):
    for point_id, point in zip(ids, points):
        distances = np.linalg.norm(points - point, axis=1).round(12)
        neighbour_indices = [
            idx for idx in np.lexsort([ids, distances])[: k + 1] if ids[idx] != point_id
        ]
        for rank, idx in enumerate(neighbour_indices[:k], 1):
            yield point_id, rank, ids[idx], distances[idx]


def compute_best_k_means_cost(points, k=4):
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def assert_valid_clusters(result_df, features_pdf):
    result_pdf = index_by_municipality(result_df)
    complete_pdf = features_pdf[[RESULT_COLUMN, *CONTEXT_FEATURES]].dropna()
    assert list(result_pdf.index) == list(features_pdf.index)
    assert list(result_pdf.index[result_pdf.is_complete]) == list(complete_pdf.index)
    assert list(result_pdf.dropna().index) == list(complete_pdf.index)
    if complete_pdf.empty:
        return
    points = standardise(complete_pdf)
    labels = result_pdf.cluster_no.dropna().to_numpy(int) - 1
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert set(labels) == set(range(min(4, len(complete_pdf.drop_duplicates()))))
    assert (np.diff(centroids[:, 0]) >= -1e-12).all()
    assert np.allclose(
        result_pdf.distance.dropna(), distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    if len(points) >= 400:
        assert (result_pdf.distance**2).sum() <= 1.05 * compute_best_k_means_cost(
            points
        ) + 1e-9


def test_every_municipality_has_a_risk_score(spark, any_data):
    result_pdf = index_by_municipality(risk.target_miss_risk(spark, any_data))
    features_pdf = load_features(any_data)
    assert list(result_pdf.index) == list(features_pdf.index) and list(
        result_pdf.fold
    ) == list(result_pdf.index % 5)
    assert list(result_pdf.missed_target) == list(features_pdf.missed_target)
    assert result_pdf.risk.between(0, 1).all()


def test_risk_is_calibrated_and_auc_is_comparable_to_target_gap_baseline(
    spark, typical_data
):
    result_pdf = index_by_municipality(risk.target_miss_risk(spark, typical_data))
    labelled_pdf = load_features(typical_data).dropna(
        subset=["missed_target", "pc_alfabetizado_2024"]
    )
    labels = labelled_pdf.missed_target.astype(bool)
    predictions = result_pdf.risk[labelled_pdf.index]
    target_gap = labelled_pdf.meta_2025 - labelled_pdf.pc_alfabetizado_2024
    assert (
        compute_roc_auc(predictions, labels)
        >= compute_roc_auc(target_gap, labels) - 0.02
    )
    assert predictions.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_out_of_fold_predictions_have_no_label_leakage(spark, typical_data):
    features_df = spark.createDataFrame(stated(typical_data, "municipality_features"))

    def predict_first_fold(label_expr):
        relabelled_df = features_df.selectExpr(
            "* EXCEPT (missed_target)", f"{label_expr} AS missed_target"
        )
        return collect_tuples(
            risk.predict_risk(relabelled_df).where("fold = 0"), "co_municipio", "risk"
        )

    flipped_label_predictions = predict_first_fold(
        "missed_target != (co_municipio % 5 = 0)"
    )
    assert_same_rows(flipped_label_predictions, predict_first_fold("missed_target"))
    assert {
        r for _, r in predict_first_fold("if(co_municipio % 5 = 0, true, NULL)")
    } == {0.5}


def test_odds_ratios_minimise_l2_regularised_loss(spark, any_data):
    training_pdf = load_features(any_data)[
        [*risk.INPUT_FEATURES, "missed_target"]
    ].dropna()
    result_pdf = risk.risk_factor_fit(spark, any_data).toPandas()
    if training_pdf.missed_target.nunique() < 2:
        assert result_pdf.empty
        return
    assert list(result_pdf.term) == ["intercept", *risk.INPUT_FEATURES] and set(
        result_pdf.n_rows
    ) == {len(training_pdf)}
    x = np.column_stack(
        [np.ones(len(training_pdf)), standardise(training_pdf[risk.INPUT_FEATURES])]
    )
    weights = np.log(result_pdf.odds_ratio.to_numpy())
    errors = 1 / (1 + np.exp(-x @ weights)) - training_pdf.missed_target.to_numpy(float)
    assert np.abs(x.T @ errors + [0, *weights[1:]]).max() < 1e-7


def test_logistic_fit_converges_on_separable_data_with_extreme_outlier(spark):
    x = np.array([-3.0, -2, -1, 1, 2, 5000])
    df = create_df(spark, "x double", [(value,) for value in x.tolist()])
    intercept, weight = fit_logistic(df, ["x"], "x > 0")[0].coefficients
    errors = 1 / (1 + np.exp(-intercept - weight * x)) - (x > 0)
    assert (errors.sum(), errors @ x + weight) == pytest.approx((0, 0), abs=1e-7)


def assert_least_squares_fit(result_df, features_pdf):
    result_pdf = index_by_municipality(result_df)
    complete_pdf = features_pdf[[RESULT_COLUMN, *CONTEXT_FEATURES]].dropna()
    x = np.column_stack(
        [np.ones(len(complete_pdf)), standardise(complete_pdf[CONTEXT_FEATURES])]
    )
    assert list(result_pdf.index) == list(complete_pdf.index)
    assert np.allclose(
        result_pdf.expected_result,
        x @ np.linalg.lstsq(x, complete_pdf[RESULT_COLUMN], rcond=1e-9)[0],
    )
    assert np.allclose(
        result_pdf.residual, complete_pdf[RESULT_COLUMN] - result_pdf.expected_result
    )


def test_expected_results_match_least_squares_fit(spark, any_data):
    result_df = benchmarks.context_adjusted_result(spark, any_data)
    assert_least_squares_fit(result_df, load_features(any_data))


@pytest.mark.parametrize("n_rows", [1, 3, 60])
def test_fit_handles_constant_collinear_and_rescaled_features(spark, n_rows):
    matrix = np.random.default_rng(1).random((n_rows, 9))
    matrix[:, 1], matrix[:, 2], matrix[:, 5] = (
        0.1,
        matrix[:, 3] - matrix[:, 4],
        matrix[:, 5] * 1e9,
    )
    features_pdf, features_df = make_synthetic_features(spark, matrix)
    assert_least_squares_fit(benchmarks.adjust_for_context(features_df), features_pdf)


def test_clusters_converge_and_are_ordered_by_result(spark, any_data):
    assert_valid_clusters(
        need.vulnerability_clusters(spark, any_data), load_features(any_data)
    )


@pytest.mark.parametrize("sizes", [[1], [5, 5], [3000, 1, 1, 1]])
def test_up_to_k_distinct_points_form_separate_clusters(spark, sizes):
    points = np.random.default_rng(2).random((len(sizes), 9))
    features_pdf, features_df = make_synthetic_features(
        spark, np.repeat(points, sizes, axis=0)
    )
    assert_valid_clusters(need.cluster_by_vulnerability(features_df), features_pdf)


def test_rare_extreme_outliers_form_their_own_cluster(spark):
    matrix = np.random.default_rng(3).normal(size=(6000, 9))
    matrix[:2, 7:] = 1e4
    features_pdf, features_df = make_synthetic_features(spark, matrix)
    clusters_df = need.cluster_by_vulnerability(features_df)
    assert (
        sorted(n for _, n in collect_tuples(clusters_df.groupBy("cluster_no").count()))[
            0
        ]
        == 2
    )
    assert_valid_clusters(clusters_df, features_pdf)


def test_k_means_reinitialises_empty_cluster_and_raises_on_non_convergence(
    spark, monkeypatch
):
    points_df = create_df(spark, "x double", [(0.0,), (1.0,), (10.0,), (11.0,)])
    initial_centroids = np.array([[[5.0], [500.0]]])
    assert sorted(
        clustering.run_lloyd_iterations(points_df, initial_centroids).ravel()
    ) == [0.5, 10.5]
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        clustering.run_lloyd_iterations(points_df, initial_centroids)


def test_peers_match_exact_nearest_neighbours(spark, any_data):
    features_pdf = load_features(any_data).dropna(subset=CONTEXT_FEATURES)
    neighbour_pairs = reference_nearest_neighbours(
        features_pdf.index.tolist(), standardise(features_pdf[CONTEXT_FEATURES]), 5
    )
    pairs_with_gap = (
        (
            *pair,
            features_pdf[RESULT_COLUMN][pair[0]] - features_pdf[RESULT_COLUMN][pair[2]],
        )
        for pair in neighbour_pairs
    )
    expected = [
        (*pair, None if np.isnan(gap) else gap) for *pair, gap in pairs_with_gap
    ]
    assert_same_rows(benchmarks.peer_municipalities(spark, any_data), expected)


@pytest.mark.parametrize(
    "n_points, cell_points, max_cells",
    [(1, 10, 99), (4, 1, 99), (3000, 40, 99), (3000, 50_000, 99), (3000, 40, 2)],
)
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(
    spark, monkeypatch, n_points, cell_points, max_cells
):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(n_points, 4))
    points[::3] = 0.25
    points[1::6] = points[1::6].round()
    points[2::500] *= 1000
    ids = rng.permutation(n_points).tolist()
    schema = "id bigint, a double, b double, c double, d double"
    points_df = create_df(
        spark,
        schema,
        [(point_id, *point) for point_id, point in zip(ids, points.tolist())],
    )
    monkeypatch.setattr(neighbours, "MAX_CELLS", max_cells)
    result_df = neighbours.find_nearest_neighbours(
        points_df, list("abcd"), 5, cell_points
    )
    expected = reference_nearest_neighbours(ids, points, 5)
    assert_same_rows(
        collect_tuples(result_df, "id", "place", "neighbour", "distance"), expected
    )
