"""Benchmark each municipality's result against a context-based prediction and its peers."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import all_not_null, named
from cartilha.operators.joins import lookup_join
from cartilha.operators.neighbours import find_nearest_neighbours
from cartilha.operators.regression import fit_least_squares, standardise
from cartilha.plans.models.features import (
    CONTEXT_FEATURES,
    RESULT_COLUMN,
    municipality_features,
)
from cartilha.sources.scratch import checkpoint_reliably

_COLUMNS = ["co_municipio", RESULT_COLUMN, *CONTEXT_FEATURES]


def adjust_for_context(features: DataFrame) -> DataFrame:
    """Regress results on school context by least squares and return predictions and residuals."""
    complete_df = checkpoint_reliably(
        features.select(*_COLUMNS).filter(
            all_not_null(RESULT_COLUMN, *CONTEXT_FEATURES)
        )
    )
    _, scaled_exprs = standardise(complete_df, CONTEXT_FEATURES)
    prediction_expr = fit_least_squares(complete_df, scaled_exprs, RESULT_COLUMN).of(
        scaled_exprs
    )
    output_columns = named(
        expected_result=prediction_expr, residual=f"{RESULT_COLUMN} - expected_result"
    )
    return complete_df.select("co_municipio", RESULT_COLUMN, *output_columns)


def find_peers(features: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each municipality's nearest neighbours nationwide by standardised school context."""
    complete_df = checkpoint_reliably(
        features.select(*_COLUMNS).filter(all_not_null(*CONTEXT_FEATURES))
    )
    _, scaled_exprs = standardise(complete_df, CONTEXT_FEATURES)
    z_scores = {
        f"z_{column}": expr for column, expr in zip(CONTEXT_FEATURES, scaled_exprs)
    }
    scaled_df = complete_df.select(RESULT_COLUMN, *named(id="co_municipio", **z_scores))
    neighbours_df = find_nearest_neighbours(scaled_df, list(z_scores), n_peers)
    peer_results_df = complete_df.select(
        *named(neighbour="co_municipio", peer_result=RESULT_COLUMN)
    )
    return lookup_join(neighbours_df, peer_results_df, ["neighbour"]).selectExpr(
        "id AS co_municipio",
        "place AS peer_no",
        "neighbour AS peer_municipio",
        "distance",
        f"{RESULT_COLUMN} - peer_result AS result_difference",
    )


def context_adjusted_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's actual result minus the result its school context predicts."""
    return adjust_for_context(municipality_features(spark, data_dir))


def peer_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's result with its five nearest peers by school context."""
    return find_peers(municipality_features(spark, data_dir))
