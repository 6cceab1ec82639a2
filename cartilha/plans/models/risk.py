"""Predict the risk of missing the 2025 target and estimate the effect of each risk factor."""

import math

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import all_not_null, named
from cartilha.operators.regression import fit_logistic, standardise
from cartilha.plans.layers.census import FACILITIES
from cartilha.plans.models.features import (
    CONTEXT_FEATURES,
    HISTORY_FEATURES,
    municipality_features,
)
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.sources.tables import create_report_df

N_FOLDS = 5
INPUT_FEATURES = [*HISTORY_FEATURES, *CONTEXT_FEATURES]


def _valid_percentage_expr(column: str) -> str:
    return f"CASE WHEN {column} BETWEEN 0 AND 100 THEN {column} END"


def _scale_and_clip_expr(
    expr: str, centre: float, scale: float, limit: float = 1
) -> str:
    scaled = f"(({expr}) - {centre}) / {scale}"
    return f"if(abs({scaled}) > {limit}, sign({scaled}) * {limit}, {scaled})"


_BEFORE_LAST = _valid_percentage_expr("pc_alfabetizado_2023")
_LAST = _valid_percentage_expr("pc_alfabetizado_2024")
# Each predictor is centred on a typical value and clipped so data entry errors cannot distort the
# fit. The gap to the target ("climb") is the strongest. The others use scales far larger than their
# spread, so the ridge penalty shrinks them towards zero until enough rows show an effect.
_PREDICTORS = {
    "climb": _scale_and_clip_expr(
        f"meta_2025 - coalesce({_LAST}, {_BEFORE_LAST})", 0, 5, limit=10
    ),
    "last_change": _scale_and_clip_expr(f"{_LAST} - {_BEFORE_LAST}", 0, 50),
    "target": _scale_and_clip_expr(_valid_percentage_expr("meta_2025"), 70, 100),
    "class_load": _scale_and_clip_expr("alunos_por_docente_ai", 20, 100),
    "size": _scale_and_clip_expr("log_enrolment", 6, 20),
    **{
        column: _scale_and_clip_expr(column, 0.5, 5)
        for column in [*FACILITIES, "share_rural"]
    },
}


def predict_risk(features: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Predict each municipality's out-of-fold probability of a miss using logistic regression.

    Null predictors are filled with 0 and flagged by a missing-value indicator. No imputation or
    scaling is fitted on the data, so a municipality's 2025 outcome cannot leak into its prediction.
    """
    input_df = checkpoint_reliably(
        features.select(
            "co_municipio",
            "missed_target",
            *named(fold=f"int(pmod(co_municipio, {n_folds}))", **_PREDICTORS),
        )
    )
    feature_exprs = [
        expr
        for name in _PREDICTORS
        for expr in (f"coalesce({name}, 0)", f"int({name} IS NULL)")
    ]
    models = fit_logistic(
        input_df.filter("missed_target IS NOT NULL"),
        feature_exprs,
        "missed_target",
        subsets=[f"fold != {fold}" for fold in range(n_folds)],
        penalise_intercept=True,
    )
    logit_cases = " ".join(
        f"WHEN {fold} THEN {model.of(feature_exprs)}"
        for fold, model in enumerate(models)
    )
    risk_expr = f"1 / (1 + exp(-CASE fold {logit_cases} END)) AS risk"
    return input_df.selectExpr("co_municipio", "fold", "missed_target", risk_expr)


def fit_odds_ratios(features: DataFrame) -> DataFrame:
    """Estimate the odds ratio of a miss per standard deviation of each feature, on complete rows.

    A unit ridge penalty makes the fit unique. The result is empty unless both classes are present.
    """
    required_columns = [*INPUT_FEATURES, "missed_target"]
    complete_df = checkpoint_reliably(
        features.select(*required_columns).filter(all_not_null(*required_columns))
    )
    odds_ratios = []
    if complete_df.selectExpr("min(missed_target) < max(missed_target)").collect()[0][
        0
    ]:
        n_rows, scaled_exprs = standardise(complete_df, INPUT_FEATURES)
        (model,) = fit_logistic(complete_df, scaled_exprs, "missed_target")
        coefficients = zip(["intercept", *INPUT_FEATURES], model.coefficients)
        odds_ratios = [
            (term, n_rows, math.exp(coefficient)) for term, coefficient in coefficients
        ]
    return create_report_df(
        complete_df.sparkSession,
        odds_ratios,
        "term string, n_rows bigint, odds_ratio double",
    )


def target_miss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of missing the 2025 target from pre-assessment features."""
    return predict_risk(municipality_features(spark, data_dir))


def risk_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's odds ratio for missing the target, holding the others constant."""
    return fit_odds_ratios(municipality_features(spark, data_dir))
