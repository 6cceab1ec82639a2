"""Test the student-level jobs against hand-calculated results."""

import pytest

from cartilha.plans.pupils import indicators, inequality, records, targets
from cartilha.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_sheet_row,
    collect_tuples,
    write_tables,
)


def make_student(student_id, score, weight=1.0, municipality=1, school=1):
    return {
        "id_aluno": student_id,
        "nu_ano_avaliacao": 2025,
        "co_uf": 11,
        "co_municipio": municipality,
        "co_entidade": school,
        "tp_dependencia": 3,
        "in_presenca_lp": 1,
        "vl_peso_aluno_lp": weight,
        "vl_proficiencia_lp": score,
        "in_alfabetizado": None if score is None else int(score >= 743),
    }


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path,
        aeeb_ts_aluno=[
            make_student(1, 800.0),
            make_student(1, 600.0),
            make_student(1, None),
            make_student(2, 740.0),
            make_student(3, 740.0, school=2),
            make_student(4, 680.0, school=2),
            make_student(5, 900.0, weight=0.0),
            make_student(None, 900.0),
            make_student(6, 780.0, weight=3.0, municipality=2),
            make_student(7, 700.0, municipality=2),
        ],
        metas_municipios=[
            make_sheet_row(
                "2025",
                "11",
                "AV",
                code,
                "Vila",
                "MUNICIPAL",
                None,
                None,
                None,
                None,
                target,
            )
            for code, target in [("1", "50"), ("1", "50,0"), ("2", "5")]
        ],
    )


def test_weighted_indicator_uses_best_record_per_student(spark, data):
    municipal_df = indicators.pupil_indicator(spark, data).filter("id_tipo_rede = 3")
    assert_same_rows(
        municipal_df, [(2025, 1, 3, 5, 4, 25.0, 740.0), (2025, 2, 3, 2, 2, 75.0, 760.0)]
    )


def test_score_at_cutoff_is_assigned_to_higher_level(spark, data):
    shares_df = indicators.pupil_level_shares(spark, data, limits=[740])
    assert_same_rows(shares_df, [(2025, 1, 4, 25.0, 75.0), (2025, 2, 2, 25.0, 75.0)])


def test_variance_components_sum_to_total(spark, data):
    variance_df = inequality.proficiency_variance_split(spark, data)
    assert collect_tuples(variance_df) == [
        (11, 6, 2, 3, 1733.333333, 0.0, 600.0, 1133.333333)
    ]


def test_result_below_target_is_inconclusive_for_small_sample(spark, data):
    margins_df = targets.result_margin(spark, data)
    actual = collect_tuples(margins_df, "n_effective", "pc_low", "pc_high", "verdict")
    expected = [(4.0, 4.56, 69.94, "too_close"), (1.6, 16.91, 97.79, "reached")]
    assert_same_rows(actual, expected, tolerance=0.01)


def test_students_needed_for_target_includes_tied_scores(spark, data):
    assert collect_tuples(targets.pupils_to_target(spark, data)) == [
        (1, 25.0, 50.0, 2, 740.0)
    ]


def test_indicator_reuses_materialized_silver_table(spark, data):
    expected = collect_tuples(indicators.pupil_indicator(spark, data))
    records.silver_aeeb_aluno(spark, data, Warehouse(spark, data))
    from_silver_df = indicators.pupil_indicator(spark, data)
    assert "Window" not in get_final_plan(from_silver_df)
    assert_same_rows(from_silver_df, expected)
