from pathlib import Path

import pytest

from cartilha.plans.layers.refresh import table_replace
from cartilha.sources import scratch
from cartilha.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_final_plan,
    create_df,
    collect_tuples,
)


def test_replace_overwrites_rows_and_schema_in_custom_namespace(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "my tables", {"gold": "ouro"})
    assert (
        warehouse.replace("gold", "t", spark.range(5).selectExpr("id", "1 AS x")).n_rows
        == 5
    )
    assert warehouse.replace("gold", "t", spark.sql("SELECT 'a' AS name")).n_rows == 1
    assert collect_tuples(spark.table("ouro.t")) == [("a",)]
    assert collect_tuples(
        Warehouse(spark, tmp_path / "my tables").read("gold", "t")
    ) == [("a",)]


def test_replace_can_read_from_target_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("silver", "t", spark.range(2))
    for _ in range(3):
        warehouse.replace(
            "silver", "t", warehouse.read("silver", "t").selectExpr("id + 10 AS id")
        )
    assert sorted(collect_tuples(spark.table("silver.t"))) == [(30,), (31,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("silver", "t", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            "silver", "t", spark.range(9).selectExpr("int(raise_error('lost')) AS x")
        )
    assert warehouse.read("silver", "t").count() == spark.table("silver.t").count() == 2


def test_uncommitted_version_from_interrupted_run_is_ignored(spark, tmp_path):
    Warehouse(spark, tmp_path).replace("silver", "t", spark.range(2))
    spark.range(7).write.parquet(str(tmp_path / "silver/t/v00000002-stopped"))
    restarted_warehouse = Warehouse(spark, tmp_path)
    assert restarted_warehouse.read("silver", "t").count() == 2
    restarted_warehouse.replace("silver", "t", spark.range(3))
    assert restarted_warehouse.read("silver", "t").count() == 3


def test_retention_deletes_only_old_versions_from_current_run(spark, tmp_path):
    Warehouse(spark, tmp_path).replace("silver", "t", spark.range(1))
    restarted_warehouse = Warehouse(spark, tmp_path)
    for _ in range(4):
        restarted_warehouse.replace("silver", "t", spark.range(1))
    assert sorted(
        int(path.name[1:9]) for path in (tmp_path / "silver/t").iterdir()
    ) == [1, 4, 5]


def test_append_batch_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append_only("bronze", "log", spark.range(1).schema)
    assert spark.table("bronze.log").count() == 0
    counts = [
        warehouse.append_batch("bronze", "log", spark.range(3), batch_id)
        for batch_id in (0, 1, 1)
    ]
    assert counts == [3, 3, 3]
    assert (
        warehouse.read("bronze", "log").count()
        == spark.table("bronze.log").count()
        == 6
    )


def test_missing_checkpoint_for_non_empty_table_raises(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append_only("bronze", "log", spark.range(1).schema)
    warehouse.append_batch("bronze", "log", spark.range(3), 0)
    with pytest.raises(RuntimeError, match="is missing"):
        warehouse.progress_folder("bronze", "log")


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE NAMESPACE theirs")
    spark.range(4).write.saveAsTable("theirs.t")
    with pytest.raises(ValueError, match="not one of this warehouse's tables"):
        Warehouse(spark, tmp_path, {"gold": "theirs"}).replace(
            "gold", "t", spark.range(1)
        )
    assert spark.table("theirs.t").count() == 4


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="no gold table t"):
        Warehouse(spark, tmp_path).read("gold", "t")


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint_reliably(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )
    assert Path(Warehouse.scratch(spark).root.path).parent == checkpoint_dir


def test_shared_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SETTING", "spark.some.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(scratch.get_shared_root(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_shared_root(spark)


def test_table_replace_reports_both_writes(spark, any_data):
    counts = run_duckdb_query(
        any_data, "SELECT count(*), count(co_entidade) FROM censo_escola"
    )
    ((n_raw, n_with_key),) = collect_tuples(counts)
    assert collect_tuples(table_replace(spark, any_data)) == [
        (1, n_raw, n_raw, 60),
        (2, n_with_key, n_with_key, 39),
    ]


def test_external_table_outside_warehouse_is_rejected_before_writing(spark, tmp_path):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS gold")
    spark.range(4).write.saveAsTable("gold.t", path=str(tmp_path / "theirs"))
    warehouse = Warehouse(spark, tmp_path / "ours")
    with pytest.raises(ValueError, match="not one of this warehouse's tables"):
        warehouse.replace("gold", "t", spark.range(1))
    with pytest.raises(ValueError, match="not one of this warehouse's tables"):
        warehouse.append_only("gold", "t", spark.range(1).schema)
    assert spark.table("gold.t").count() == 4 and not (tmp_path / "ours").exists()


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def write_partitioned(rows, **options):
        df = create_df(spark, "year int, name string, n int", rows)
        warehouse = Warehouse(spark, tmp_path / "my tables")
        warehouse.replace("gold", "t", df, partition_by=["year", "name"], **options)
        return warehouse

    initial_warehouse = write_partitioned(
        [(2024, "a/b", 1), (2025, "007", 2), (None, "c", 3)]
    )
    (stale_file,) = (
        f for f in initial_warehouse.read("gold", "t").inputFiles() if "year=2025" in f
    )
    warehouse = write_partitioned(
        [(2025, "007", 20), (2026, "d", 4)], keep_other_partitions=True
    )
    expected = [(2024, "a/b", 1), (2025, "007", 20), (None, "c", 3), (2026, "d", 4)]
    assert_same_rows(warehouse.read("gold", "t"), expected)
    assert_same_rows(spark.table("gold.t").select("year", "name", "n"), expected)
    assert "PartitionFilters: [isnotnull(year" in get_final_plan(
        spark.table("gold.t").filter("year = 2026")
    )
    (superseded_path,) = warehouse.superseded("gold", "t")
    assert superseded_path.partition("/gold/")[2] in stale_file
    assert (
        write_partitioned([]).read("gold", "t").isEmpty()
        and spark.table("gold.t").isEmpty()
    )


def test_retention_keeps_versions_with_referenced_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, keep_versions=1)
    for partition_value in 1, 2, 2, 2:
        df = spark.sql(f"SELECT {partition_value} AS part, 0 AS n")
        warehouse.replace(
            "gold", "t", df, partition_by=["part"], keep_other_partitions=True
        )
    assert sorted(int(path.name[2:10]) for path in (tmp_path / "gold/t").iterdir()) == [
        1,
        4,
    ]
    assert_same_rows(warehouse.read("gold", "t"), [(1, 0), (2, 0)])
