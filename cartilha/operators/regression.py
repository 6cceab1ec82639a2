"""Scaling and regression over features given as SQL expressions.

Each pass over the data runs on the executors and collects only a few sums to the driver. Fitted
coefficients are inlined as SQL expressions, so scoring needs neither a join nor a Python UDF.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.functions.sql import literal, named

# Standardised features count as exactly collinear in directions with relative variance below this.
COLLINEARITY = 1e-12
# Newton's method converges quadratically, so the error after a step this small is negligible.
STEP_TOLERANCE = 1e-5
MAX_PASSES = 200


@dataclass(frozen=True)
class LinearModel:
    """Linear model coefficients: the intercept, followed by one weight per feature."""

    coefficients: Sequence[float]

    def of(self, features: Sequence[str]) -> str:
        """Return the linear predictor as a SQL expression."""
        pairs = zip(self.coefficients, ["1", *features], strict=True)
        return (
            f"({' + '.join(f'{literal(weight)} * ({term})' for weight, term in pairs)})"
        )


def standardise(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[str]]:
    """Return the row count and a z-score expression for each column.

    Uses the sample standard deviation. Constant columns map to 0.
    """
    moments = [
        f"struct(avg({c}), stddev_samp({c}), min({c}) < max({c}))" for c in columns
    ]
    n_rows, *column_stats = df.selectExpr("count(*)", *moments).collect()[0]
    return n_rows, [
        (
            f"(({column} - {literal(mean)}) / {literal(stddev)})"
            if varies and stddev
            else "0D"
        )
        for column, (mean, stddev, varies) in zip(columns, column_stats)
    ]


def as_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the expressions as double columns, for use with :func:`matrix_sum`."""
    return df.selectExpr(*(f"double({sql}) AS x{i}" for i, sql in enumerate(columns)))


def matrix_sum(
    matrix: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches of rows. It must always return the same array shape."""
    initial = batch_fn(np.empty((0, len(matrix.columns))))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = sum(
            (batch_fn(np.column_stack(batch.columns)) for batch in batches), initial
        ).ravel()
        yield pa.record_batch({"cell": np.arange(len(entries)), "value": entries})

    partials = matrix.mapInArrow(sum_partition, "cell bigint, value double")
    sums = (
        partials.groupBy("cell")
        .agg(*named(value="sum(value)"))
        .toArrow()
        .sort_by("cell")
    )
    return sums["value"].to_numpy().reshape(initial.shape) if len(sums) else initial


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares on standardised features in one pass, via the normal equations.

    The minimum-norm solution keeps the fitted values exact when features are constant or collinear.
    """
    gram = matrix_sum(
        as_matrix(df, ["1", *features, target]), lambda batch: batch.T @ batch
    )
    return LinearModel(
        np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=COLLINEARITY)[0].tolist()
    )


def _make_log_loss_fn(weights: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes each model's Hessian, gradient and log loss on a batch.

    Each model's matrix has the Hessian at the top left, and the gradient and loss in the last row.
    """
    n_models, n_weights = weights.shape

    def evaluate_batch(batch: np.ndarray) -> np.ndarray:
        sums = np.zeros((n_models, n_weights + 1, n_weights + 1))
        for model in range(n_models):
            subset = batch[batch[:, n_weights + 1 + model] == 1]
            x, y = subset[:, :n_weights], subset[:, n_weights]
            margin = x @ weights[model]
            softplus = np.logaddexp(0, margin)
            p = np.exp(margin - softplus)
            sums[model, :-1, :-1] = (x.T * (p * (1 - p))) @ x
            sums[model, -1] = [*(x.T @ (p - y)), (softplus - y * margin).sum()]
        return sums

    return evaluate_batch


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    subsets: Sequence[str] = ("true",),
    penalise_intercept: bool = False,
) -> list[LinearModel]:
    """Fit an L2-regularised logistic regression on each subset of rows.

    Minimises the summed log loss plus half the sum of squared weights. Unless the intercept is also
    penalised, each subset must contain both labels. Newton's method converges in a few passes,
    shared by all subsets; MLlib fits one subset at a time and stops slightly short of the minimum.
    """
    matrix = as_matrix(df, ["1", *features, label, *subsets])
    l2_penalty = np.array([float(penalise_intercept)] + [1.0] * len(features))
    weights = step = np.zeros((len(subsets), len(l2_penalty)))
    best_loss = np.full(len(subsets), np.inf)
    converged: dict[int, LinearModel] = {}
    for _ in range(MAX_PASSES):
        trial_weights = weights + step
        sums = matrix_sum(matrix, _make_log_loss_fn(trial_weights))
        loss = sums[:, -1, -1] + trial_weights**2 @ l2_penalty / 2
        gradient = sums[:, -1, :-1] + trial_weights * l2_penalty
        newton_step = -np.linalg.solve(
            sums[:, :-1, :-1] + np.diag(l2_penalty), gradient[..., None]
        )[..., 0]
        # Save each model as soon as it converges, so slower models do not affect its result.
        for model in np.flatnonzero(np.abs(newton_step).max(axis=1) < STEP_TOLERANCE):
            converged.setdefault(
                model, LinearModel((trial_weights + newton_step)[model].tolist())
            )
        if len(converged) == len(subsets):
            return [converged[model] for model in range(len(subsets))]
        # Backtrack: reject a step that increases the loss and retry with half the step size.
        accepted = loss <= best_loss * (1 + 1e-10)
        best_loss = np.where(accepted, loss, best_loss)
        weights = np.where(accepted[:, None], trial_weights, weights)
        step = np.where(accepted[:, None], newton_step, step / 2)
    raise ArithmeticError(f"the fit did not settle in {MAX_PASSES} passes")
