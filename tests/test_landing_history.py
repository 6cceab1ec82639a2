import pytest

from cartilha.plans.ingest.manifest import LoadError
from cartilha.sources.layouts import BRONZE_LAYOUTS
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming.landing_history import append_landed_files
from tests import brute_force
from tests.support import (
    read_landing_files,
    assert_same_rows,
    collect_tuples,
    write_files,
)


def test_each_landed_file_is_appended_once(spark, awkward_data, tmp_path):
    def run_ingestion():
        warehouse = Warehouse(spark, tmp_path / "tables")
        return collect_tuples(
            append_landed_files(str(tmp_path / "landing"), warehouse, max_files=3)
        )

    # Two synthetic malformed records must not block the valid record in the same file.
    files = read_landing_files(awkward_data) | {
        "aeeb_ts_aluno/mixed.csv": b'A;B\n1\n"2;2\n3;2025\n'
    }
    files["aeeb_ts_aluno/mixed.csv.bak"] = b"A\n4\n"
    first_batch = {path: content for path, content in files.items() if "lote 1" in path}

    assert run_ingestion() == []
    write_files(tmp_path / "landing", first_batch)
    first_rows = run_ingestion()
    write_files(
        tmp_path / "landing",
        {path: files[path] for path in files.keys() - first_batch.keys()},
    )
    final_rows = run_ingestion()

    valid_records, _ = brute_force.read_source(
        files, "aeeb_ts_aluno", BRONZE_LAYOUTS["aeeb_ts_aluno"]
    )
    assert_same_rows(
        [row[:-1] for row in final_rows],
        [(*row.values(), name) for name, row in valid_records],
    )
    assert (
        first_rows
        and set(first_rows) < set(final_rows)
        and all(row[-1] for row in final_rows)
    )
    assert_same_rows(run_ingestion(), final_rows)


def test_loads_unusual_file_names_skips_subfolders_and_reports_hidden_files(
    spark, tmp_path
):
    file_names = ["a.csv", "x" * 200 + ".csv", "[1] 50%+{a,b}*.csv"]
    files = {
        f"aeeb_ts_aluno/{name}": b"A\n1\n"
        for name in [*file_names, "old/a.csv", "_b.csv"]
    }
    warehouse = Warehouse(spark, tmp_path / "tables")
    with pytest.raises(LoadError, match="_b.csv"):
        append_landed_files(write_files(tmp_path / "landing", files), warehouse)
    history_df = warehouse.read("bronze", "aeeb_ts_aluno_historico")
    assert_same_rows(history_df.select("file_name"), [(name,) for name in file_names])
