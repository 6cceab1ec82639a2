import pyarrow.parquet as pq

from cartilha.cli import main
from cartilha.jobs import discover_jobs
from cartilha.sources.tables import read_bronze_table
from cartilha.sources.warehouse import Warehouse
from tests.support import read_landing_files, make_sheet_row, write_files, write_tables


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_end_to_end_ingestion_streaming_and_analysis(
    spark, typical_data, tmp_path, capsys
):
    landing_dir = write_files(tmp_path / "landing", read_landing_files(typical_data))
    queue_dir = f"{tmp_path}/queue"
    warehouse_args = [
        "--warehouse",
        f"{tmp_path}/tables",
        "--bronze",
        "bruto",
        "--gold",
        "ouro",
    ]

    assert main(["refresh", "--landing", landing_dir, *warehouse_args]) == 1
    output = capsys.readouterr().out
    assert "gold.indicador_uf: 27 rows" in output and "| FAIL | silver |" in output
    assert "bronze.metas_ufs_variaveis: no file matches" in output

    assert (
        main(["publish", "--queue", queue_dir, "--sample", "15", *warehouse_args]) == 0
    )
    assert (
        main(["consume", "--queue", queue_dir, "--max-bytes", "1000", *warehouse_args])
        == 0
    )
    assert "n_appended: 30" in capsys.readouterr().out
    assert [
        main([command, *warehouse_args])
        for command in ("replay", "compact", "superseded", "trend")
    ] == [0] * 4
    assert "eventos_streaming/appended/batch-00000000" in capsys.readouterr().out
    assert spark.table("bruto.eventos_streaming").count() == 30

    assert main(["history", "--landing", landing_dir, *warehouse_args]) == 0
    n_students = spark.table("bruto.aeeb_ts_aluno").count()
    assert spark.table("bruto.aeeb_ts_aluno_historico").count() == n_students

    assert (
        main(["run", "gap_ranking", "--output", f"{tmp_path}/ranks", *warehouse_args])
        == 0
    )
    eligible_df = spark.table("ouro.indicador_municipio").filter(
        "gap_meta_2025 IS NOT NULL"
    )
    assert len(pq.read_table(tmp_path / "ranks")) == eligible_df.count()


def test_audit_allows_warnings_but_fails_on_missing_or_stale_tables(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path,
        aeeb_ts_municipio=[
            {"co_municipio": code, "id_tipo_rede": 3} for code in range(1100)
        ],
        aeeb_ts_estado=[{"co_uf": code, "id_tipo_rede": 5} for code in range(20)],
        metas_municipios=[
            make_sheet_row(
                "2025", "1", "AV", str(code), "Vila", "MUNICIPAL", *["70"] * 10
            )
            for code in range(1000)
        ],
        censo_escola=[
            {"co_entidade": code, "co_municipio": code % 1100, "in_fund_ai": 1}
            for code in range(10_000)
        ],
    )
    assert main(["audit", "--warehouse", data_dir]) == 1
    assert "gold.indicador_uf is absent" in capsys.readouterr().out
    assert main(["rebuild", "--warehouse", data_dir]) == 0
    assert main(["audit", "--warehouse", data_dir]) == 0
    assert "26 PASS, 1 WARN, 0 FAIL" in capsys.readouterr().out

    Warehouse(spark, data_dir).replace(
        "bronze", "metas_ufs", read_bronze_table(spark, data_dir, "metas_ufs")
    )
    assert main(["audit", "--warehouse", data_dir]) == 1
    assert "silver.metas_ufs is stale" in capsys.readouterr().out
