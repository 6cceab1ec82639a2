"""Fit a Rasch model from its sufficient statistics.

An examinee of ability ``t`` answers an item of difficulty ``b`` correctly with probability
``1 / (1 + exp(b - t))``. The fit minimises the log loss plus an L2 penalty of half the sum of all
squared ``t`` and ``b``. Examinees with the same items and raw score share one ability, so the
responses are read only once, to count those groups, and never during iteration.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cartilha.functions.sql import named
from cartilha.sources.scratch import checkpoint_reliably

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Newton's method converges quadratically, so the error after a step this small is negligible.
TOLERANCE = 1e-4
MAX_STEPS = 200


def _damped_newton(
    start: np.ndarray, step_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    for _ in range(MAX_STEPS):
        step = step_fn(start)
        step_norm = np.abs(step).max(initial=0)
        start = start + step / max(step_norm, 1)
        if step_norm < TOLERANCE:
            return start
    raise ArithmeticError(f"the fit did not settle in {MAX_STEPS} steps")


def _partial_newton_system(
    groups: pa.RecordBatch, items: np.ndarray, difficulty: np.ndarray
) -> pa.RecordBatch:
    """Compute a batch's contribution to the Newton system, as sparse matrix entries.

    The matrix has one row per item. Its last column holds the expected number of correct answers
    at the groups' optimal abilities. The other columns hold the item-by-item Hessian, adjusted for
    the dependence of the abilities on the difficulties.
    """
    group_idx = groups["items"].value_parent_indices().to_numpy()
    item_idx = np.searchsorted(items, groups["items"].flatten().to_numpy())
    score = groups["score"].to_numpy()
    group_size = groups["n"].to_numpy()

    def predict_proba(ability: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(difficulty[item_idx] - ability[group_idx]))

    def compute_ability_step(ability: np.ndarray) -> np.ndarray:
        p = predict_proba(ability)
        neg_gradient = score - np.bincount(group_idx, p, len(score)) - ability
        return neg_gradient / (np.bincount(group_idx, p * (1 - p), len(score)) + 1)

    p = predict_proba(_damped_newton(np.zeros(len(score)), compute_ability_step))
    batch_items, local_idx = np.unique(item_idx, return_inverse=True)
    variances = np.zeros((len(score), len(batch_items)))
    np.add.at(variances, (group_idx, local_idx), p * (1 - p))
    correction = variances.T * (group_size / (variances.sum(axis=1) + 1)) @ variances
    system = np.column_stack(
        [
            np.diag(group_size @ variances) - correction,
            np.bincount(local_idx, group_size[group_idx] * p),
        ]
    )
    row, column = np.nonzero(system)
    entries = (
        batch_items[row],
        np.append(batch_items, len(items))[column],
        system[row, column],
    )
    return pa.record_batch(list(entries), names=["row", "column", "value"])


def fit_difficulties(groups: DataFrame) -> DataFrame:
    """Fit the model and return each ``item`` with its ``n_answers`` and ``difficulty``.

    A group is ``n`` examinees with the same ``items`` and ``score``; ``correct`` counts their
    correct answers per item. The number of groups depends on the test design, not on the number of
    examinees. Groups stay on the executors; each iteration collects only sums per item pair.
    """
    checkpointed = checkpoint_reliably(groups)
    item_stats = (
        checkpointed.selectExpr(
            "n", "inline(arrays_zip(items, correct)) AS (item, correct)"
        )
        .groupBy("item")
        .agg(*named(n_answers="sum(n)", n_correct="sum(correct)"))
        .toArrow()
        .sort_by("item")
    )
    items = item_stats["item"].to_numpy()
    n_correct = item_stats["n_correct"].to_numpy()
    nonempty_groups = checkpointed.filter("size(items) > 0").drop("correct")

    def compute_difficulty_step(difficulty: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _partial_newton_system(batch, items, difficulty)
                for batch in batches
                if len(batch)
            )

        partials = nonempty_groups.mapInArrow(
            compute_partial_sums, "row bigint, column bigint, value double"
        )
        entries = partials.groupBy("row", "column").sum("value").toArrow()
        row, column, value = (array.to_numpy() for array in entries.columns)
        system = np.eye(len(items), len(items) + 1)
        system[row, column] += value
        return np.linalg.solve(system[:, :-1], system[:, -1] - n_correct - difficulty)

    # The log odds of a wrong answer approximate the difficulty, so they are a good initial guess.
    odds = (item_stats["n_answers"].to_numpy() - n_correct + 1) / (n_correct + 1)
    difficulty = _damped_newton(np.log(odds), compute_difficulty_step)
    fitted = item_stats.select(["item", "n_answers"]).append_column(
        "difficulty", pa.array(difficulty)
    )
    return groups.sparkSession.createDataFrame(fitted)
