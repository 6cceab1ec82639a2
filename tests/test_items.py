import numpy as np
import pandas as pd
import pytest

from cartilha.operators import rasch
from cartilha.plans.pupils.items import item_calibration
from tests.support import assert_same_rows, create_df, stated


def reference_irt_fit(answers: pd.DataFrame) -> list[tuple]:
    """Fit an ungrouped Rasch model (one ability per examinee) with alternating Newton steps."""
    examinee_idx, _ = pd.factorize(answers.examinee)
    item_idx, item_codes = pd.factorize(answers.co_item)
    ability = np.zeros(len(set(examinee_idx)))
    difficulty = np.zeros(len(item_codes))
    for _ in range(300):
        for params, index, sign in [
            (ability, examinee_idx, 1),
            (difficulty, item_idx, -1),
        ]:
            p = 1 / (1 + np.exp(difficulty[item_idx] - ability[examinee_idx]))
            gradient = (
                sign * np.bincount(index, p - answers.correct.to_numpy()) + params
            )
            params -= np.clip(gradient / (np.bincount(index, p * (1 - p)) + 1), -1, 1)
    return list(
        zip(item_codes, np.bincount(item_idx), difficulty, 1 / (1 + np.exp(difficulty)))
    )


def test_difficulties_match_ungrouped_reference_fit(spark, any_data):
    expected = reference_irt_fit(stated(any_data, "marked_answers").to_pandas())
    assert_same_rows(item_calibration(spark, any_data), expected, tolerance=1e-4)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fit_converges_in_few_steps_across_partitions(spark, monkeypatch):
    groups_df = create_df(
        spark,
        "items array<bigint>, correct array<bigint>, score int, n bigint",
        [
            ([1, 2], [9, 1], 1, 10),
            ([2, 3], [4, 4], 2, 4),
            ([4], [0], 0, 7),
            ([], [], 0, 3),
        ],
    )
    answer_sheets = (
        [{1: 1, 2: 0}] * 9 + [{1: 0, 2: 1}] + [{2: 1, 3: 1}] * 4 + [{4: 0}] * 7
    )
    answers = [
        (examinee_id, *answer)
        for examinee_id, sheet in enumerate(answer_sheets)
        for answer in sheet.items()
    ]
    expected = reference_irt_fit(
        pd.DataFrame(answers, columns=["examinee", "co_item", "correct"])
    )
    monkeypatch.setattr(rasch, "MAX_STEPS", 8)
    difficulties_df = rasch.fit_difficulties(groups_df.repartition(4))
    assert_same_rows(difficulties_df, [row[:3] for row in expected], tolerance=1e-6)
