import pyarrow.parquet as pq

from cartilha.plans.layers.refresh import medallion_refresh, refresh
from cartilha.plans.layers.silver import CLEANING_SPECS
from cartilha.sources.landing import Folder
from cartilha.sources.layouts import BRONZE_LAYOUTS
from cartilha.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    read_landing_files,
    assert_same_table,
    stated,
    write_files,
    write_tables,
)


def build_expected_bronze(files, extracts_dir, output_dir):
    tables = {}
    for name in (spec.source for spec in CLEANING_SPECS.values()):
        valid, invalid = brute_force.read_source(files, name, BRONZE_LAYOUTS[name])
        previous_rows = pq.read_table(f"{extracts_dir}/{name}.parquet").to_pylist()
        tables[name] = (
            [row for _, row in valid] if valid and not invalid else previous_rows
        )
    return write_tables(output_dir, **tables)


def test_refresh_builds_state_indicators_from_landing_files(spark, any_data, tmp_path):
    expected_dir = build_expected_bronze(
        read_landing_files(any_data), any_data, tmp_path
    )
    assert_same_table(
        medallion_refresh(spark, any_data), stated(expected_dir, "gold_indicador_uf")
    )


def test_failed_sources_fall_back_to_previous_tables(spark, awkward_data, tmp_path):
    files = {
        path: content
        for path, content in read_landing_files(awkward_data).items()
        if "_ufs/" not in path
    }
    expected_dir = build_expected_bronze(files, awkward_data, tmp_path / "expected")
    landing_dir = write_files(tmp_path / "landing", files)
    refresh(
        Folder(spark, landing_dir), Warehouse(spark, tmp_path / "tables"), awkward_data
    )

    # This synthetic file has a record with too few fields, so the second census load fails.
    write_files(tmp_path / "landing", {"censo_escola/late.csv": b"A;B\n1\n"})
    result = refresh(
        Folder(spark, landing_dir), Warehouse(spark, tmp_path / "tables"), awkward_data
    )

    failed_tables = {
        load.table_name for load in result.loads if load.status == "failed"
    }
    assert {
        "censo_escola",
        "metas_ufs",
    } <= failed_tables and "aeeb_ts_municipio" not in failed_tables
    assert len(result.tables) == 8 and result.audit.exit_code == 1
    for name, stored_table in result.tables.items():
        expected = stated(expected_dir, name.replace(".", "_"))
        assert stored_table.n_rows == len(expected)
        assert_same_table(spark.table(name), expected)
