"""Tests for table freshness, audit history, header-based loads and late-arriving pupil records."""

import random

import pyarrow.parquet as pq
import pytest

from cartilha.plans.ingest.revisions import sheet_revision_upsert
from cartilha.plans.layers.gold import get_municipal_table
from cartilha.plans.layers.rebuild import rebuild_stale
from cartilha.plans.layers.refresh import census_load_by_header, refresh
from cartilha.plans.layers.silver import CLEANING_SPECS
from cartilha.plans.pupils import late_batches
from cartilha.plans.pupils.indicators import pupil_indicator
from cartilha.plans.pupils.records import get_pupil_table
from cartilha.plans.quality import audit, history
from cartilha.sources.landing import Folder
from cartilha.sources.layouts import BRONZE_LAYOUTS, to_ddl
from cartilha.sources.lineage import TABLE_DEPENDENCIES, get_freshness
from cartilha.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    read_landing_files,
    to_landing_lines,
    assert_same_rows,
    assert_same_table,
    create_df,
    make_sheet_row,
    stated,
    collect_tuples,
    write_files,
    write_tables,
)
from tests.test_refresh import build_expected_bronze

CENSUS_SOURCE_COLUMNS = [
    field.source for field in CLEANING_SPECS["censo_escola"].fields
]


def make_student(student_id, municipality, score):
    return {
        "id_aluno": student_id,
        "nu_ano_avaliacao": 2025,
        "co_municipio": municipality,
        "tp_dependencia": 1,
        "in_presenca_lp": 1,
        "vl_peso_aluno_lp": 1.0,
        "vl_proficiencia_lp": score,
        "in_alfabetizado": int(score >= 743),
    }


def make_census_file(header, *records):
    lines = [
        header,
        *(
            [record.get(name.strip().lower(), "9") for name in header]
            for record in records
        ),
    ]
    return "\n".join(map(";".join, lines)).encode("latin-1")


def test_jobs_do_not_read_stale_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        aeeb_ts_aluno=[make_student(1, 1, 700.0), make_student(2, 1, 700.0)],
        aeeb_ts_municipio=[{"co_municipio": 1, "id_tipo_rede": 3}],
        metas_municipios=[
            make_sheet_row("2025", "1", "AV", "1", "Vila", "MUNICIPAL", "50")
        ],
        landing_lines=to_landing_lines(
            {"metas_municipios/a.csv": b",,,,,,\n2025,1,AV,1,Vila,MUNICIPAL,60"}
        ),
    )
    warehouse = Warehouse(spark, data_dir)
    assert len(rebuild_stale(warehouse, data_dir)) == 9

    sheet_revision_upsert(spark, data_dir, warehouse)
    assert get_municipal_table(spark, data_dir).first().pc_alfabetizado_2023 == 60
    assert set(rebuild_stale(warehouse, data_dir)) == {
        name for name in TABLE_DEPENDENCIES if "gold." in name
    }

    pupils_csv = "\n".join(f"{pupil_id};2025;;;1;;;1" for pupil_id in range(8)).encode()
    refresh(
        Folder(
            spark, write_files(tmp_path / "new", {"aeeb_ts_aluno/a.csv": pupils_csv})
        ),
        warehouse,
        data_dir,
    )
    assert get_freshness(warehouse, "silver.aeeb_aluno") == "current"
    assert pupil_indicator(spark, data_dir).first().n_pupils == 7


def test_only_stale_tables_are_rebuilt_after_delivery(spark, typical_data, tmp_path):
    rows = history.stale_table_rebuild(
        spark, typical_data, Warehouse(spark, tmp_path / "w")
    ).collect()
    first_run, second_run, third_run = (
        {f"{row.camada}_{row.tabela}": row for row in rows if row.run_no == n}
        for n in (1, 2, 3)
    )
    files = {
        k: v
        for k, v in read_landing_files(typical_data).items()
        if k.startswith("metas_municipios/")
    }
    expected_dir = build_expected_bronze(files, typical_data, tmp_path / "after")
    stale_tables = {
        "silver_metas_municipios",
        "silver_aeeb_aluno",
        *(n for n in first_run if "gold" in n),
    }
    for name, row in first_run.items():
        assert row[3:] == ("absent", None, len(stated(typical_data, name)), None)
        freshness = "stale" if name in stale_tables else "current"
        n_rows = (
            second_run[name].n_after
            if "aluno" in name
            else len(stated(expected_dir, name))
        )
        assert second_run[name][3:] == (freshness, row.n_after, n_rows, None)
        assert third_run[name][3:] == (
            "current",
            n_rows,
            n_rows,
            stated(expected_dir, "audit_summary")["n_fail"][0].as_py(),
        )
        assert len(list((tmp_path / "w" / row.camada / row.tabela).iterdir())) == 1 + (
            name in stale_tables
        )


def test_audit_history_keeps_both_runs_without_duplicates(
    spark, typical_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "w")
    trend_df = history.audit_trend(spark, typical_data, warehouse)
    expected_dir = build_expected_bronze(
        read_landing_files(typical_data), typical_data, tmp_path / "after"
    )
    columns = stated(typical_data, "audit_silver").column_names
    first_run, second_run = (
        sorted(collect_tuples(trend_df.filter(f"run_no = {n}"), *columns))
        for n in (1, 2)
    )
    expected_first, expected_second = (
        sorted(
            collect_tuples(stated(data_dir, "audit_silver"))
            + collect_tuples(stated(data_dir, "audit_gold"))
        )
        for data_dir in (typical_data, expected_dir)
    )
    assert_same_rows(first_run, expected_first)
    assert_same_rows(
        second_run, collect_tuples(warehouse.read("gold", audit.REPORT_TABLE), *columns)
    )
    # Skip the first four checks: they include rows with unparseable codes, which an extract cannot store.
    assert_same_rows(second_run[4:], expected_second[4:])
    assert (
        audit.append_report_to_history(warehouse) == 2
        and warehouse.read(*audit.HISTORY_TABLE).count() == 54
    )


def test_trend_compares_status_first_then_value_direction(spark):
    runs = {
        "volume_minimo": [
            ("PASS", 10.0),
            ("PASS", 12.0),
            ("PASS", 11.0),
            ("PASS", 11.0),
        ],
        "cobertura_join_censo": [
            ("WARN", 95.0),
            ("PASS", 95.0),
            ("PASS", 95.1),
            ("FAIL", None),
        ],
        "nulos_em_co_uf": [("FAIL", 2.0), ("FAIL", 3.0), ("FAIL", 1.0), ("PASS", 0.0)],
    }
    rows = [
        (n, "gold", "t", name, *run, 0)
        for name in runs
        for n, run in enumerate(runs[name], 1)
    ]
    schema = "run_no int, camada string, tabela string, nome string, status string, valor double"
    trend_df = history.compute_check_trends(
        create_df(spark, f"{schema}, gerado_em int", rows)
    ).orderBy("nome", "run_no")
    assert collect_tuples(trend_df, "delta", "trend") == [
        *[(None, "first"), (0, "better"), (0.1, "better"), (None, "worse")],
        *[(None, "first"), (1, "worse"), (-2, "better"), (-1, "better")],
        *[(None, "first"), (2, "better"), (-1, "worse"), (0, "same")],
    ]


def test_census_header_load_matches_positional_load_for_default_column_order(
    spark, typical_data, tmp_path
):
    expected_dir = build_expected_bronze(
        read_landing_files(typical_data), typical_data, tmp_path
    )
    assert_same_table(
        census_load_by_header(spark, typical_data),
        stated(expected_dir, "silver_censo_escola"),
    )


def test_wide_census_files_with_reordered_columns_load_by_header(
    spark, empty_data, tmp_path, caplog
):
    wide_header = [f" {name.upper()}" for name in CENSUS_SOURCE_COLUMNS] + [
        f"Outra, nº {n}" for n in range(387)
    ]
    school = {
        "co_entidade": "1",
        "no_entidade": '" Escola; ""São"" Jó"',
        "in_inf": "1.0",
        "co_uf": "",
    }
    files = {
        "censo_escola/a.csv": make_census_file(
            random.Random(1).sample(wide_header, 426), school, {"co_entidade": ""}
        ),
        "censo_escola/b.csv": make_census_file(
            [*CENSUS_SOURCE_COLUMNS, "CO_UF"], {"co_entidade": "N/D"}
        )[:-1]
        + b"5",
    }
    warehouse = Warehouse(spark, tmp_path / "w")
    refresh(
        Folder(spark, write_files(tmp_path / "landing", files)),
        warehouse,
        empty_data,
        True,
    )

    def read_silver_rows():
        census_df = warehouse.read("silver", "censo_escola")
        return collect_tuples(
            census_df, "co_entidade", "no_entidade", "in_infantil", "co_uf", "in_eja"
        )

    expected = [(1, ' Escola; "São" Jó', None, None, 9), (None, "9", 9, 9, 9)]
    assert_same_rows(read_silver_rows(), expected)
    assert len(warehouse.read("bronze", "censo_escola").columns) == 426

    write_files(
        tmp_path / "landing",
        {"censo_escola/c.csv": make_census_file(CENSUS_SOURCE_COLUMNS[:-1])},
    )
    assert census_load_by_header(spark, str(tmp_path), warehouse).isEmpty()
    assert "lacks the columns in_eja" in caplog.text
    assert_same_rows(read_silver_rows(), expected)


def test_batch_merge_matches_full_indicator_recompute(spark, any_data, tmp_path):
    valid_records, _ = brute_force.read_source(
        read_landing_files(any_data), "aeeb_ts_aluno", BRONZE_LAYOUTS["aeeb_ts_aluno"]
    )
    existing_records = pq.read_table(f"{any_data}/aeeb_ts_aluno.parquet").to_pylist()
    combined_dir = write_tables(
        tmp_path, aeeb_ts_aluno=existing_records + [row for _, row in valid_records]
    )
    merged_df = late_batches.pupil_batch_merge(spark, any_data)
    assert_same_table(merged_df.drop("n_new"), stated(combined_dir, "pupil_indicator"))


def test_incremental_batch_merge_is_idempotent_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        aeeb_ts_aluno=[
            make_student(1, 10, 700.0),
            make_student(2, 20, 800.0),
            make_student(3, 30, 600.0),
        ],
    )
    warehouse = Warehouse(spark, data_dir)
    layout = BRONZE_LAYOUTS["aeeb_ts_aluno"]

    def merge_records(*records):
        late_batches.initialise_tables(get_pupil_table(spark, data_dir), warehouse)
        batch_df = create_df(
            spark,
            to_ddl(layout),
            [tuple(map(record.get, layout)) for record in records],
        )
        return late_batches.merge_batch(batch_df, warehouse).drop(
            "nu_ano_avaliacao", "id_tipo_rede"
        )

    relocated_record = make_student(1, 20, 750.0)
    lower_score_record = make_student(2, 30, 500.0)
    new_record = make_student(4, 20, 640.0)
    merge_records(new_record, make_student(None, 20, 700.0))
    parts_before = warehouse.version("silver", "aeeb_aluno").parts
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(late_batches.BucketedTable, "replace", lambda *_: 1 / 0)
        merge_records(relocated_record)
    expected = [(20, 3, 3, 200 / 3, 730.0, 1), (30, 1, 1, 0.0, 600.0, 0)]
    for _ in range(2):
        assert_same_rows(
            merge_records(lower_score_record, relocated_record, new_record, new_record),
            expected,
        )
    assert (
        len(
            warehouse.version("silver", "aeeb_aluno").parts.items()
            - parts_before.items()
        )
        == 1
    )
    assert_same_rows(
        get_pupil_table(spark, data_dir).select("id_aluno", "co_municipio"),
        [(1, 20), (2, 20), (3, 30), (4, 20)],
    )
