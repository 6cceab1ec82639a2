"""Upsert late-arriving records into the Silver pupil table and update its indicator.

Only buckets with changed records are rewritten, and only municipalities affected by the batch are
re-aggregated. The merge is idempotent and independent of batch order. Merged records persist until
the Silver pupil table is next rebuilt from Bronze.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import lookup_join
from cartilha.plans.ingest.manifest import SOURCES, require_readable
from cartilha.plans.pupils.indicators import aggregate_network_results
from cartilha.plans.pupils.records import (
    PUPILS_TABLE,
    RECORD_COLUMNS,
    clean_pupils,
    get_pupil_table,
)
from cartilha.sources.buckets import BucketedTable
from cartilha.sources.delivery import Delivery, parse_records
from cartilha.sources.landing import open_landing
from cartilha.sources.lineage import (
    CURRENT,
    get_upstream_tables,
    get_freshness,
    get_table_versions,
)
from cartilha.sources.scratch import scratch_folder, written
from cartilha.sources.warehouse import Warehouse

INDICATOR_TABLE = ("gold", "indicador_aluno")
_MERGE_KEY = ["id_aluno", "nu_ano_avaliacao"]


def _compute_indicator(pupils: DataFrame) -> DataFrame:
    return aggregate_network_results(pupils, n_new="count_if(came_late)")


def _bucketed_pupil_table(warehouse: Warehouse) -> BucketedTable:
    return BucketedTable(warehouse, *PUPILS_TABLE.split("."), "id_aluno")


def initialise_tables(pupils: DataFrame, warehouse: Warehouse) -> None:
    """Initialise the merge targets: the bucketed table of cleaned pupils and its indicator."""
    inputs = get_table_versions(warehouse, get_upstream_tables(PUPILS_TABLE))
    silver = _bucketed_pupil_table(warehouse)
    if not silver.is_bucketed() or get_freshness(warehouse, PUPILS_TABLE) != CURRENT:
        silver.replace(
            pupils.selectExpr("*", "false AS came_late"),
            None,
            inputs | {"start": uuid4().hex},
        )
    # Both tables record the same "start" ID unless a run was interrupted between the two writes.
    inputs = warehouse.version(*PUPILS_TABLE.split(".")).inputs
    indicator_version = warehouse.version(*INDICATOR_TABLE)
    if indicator_version is None or indicator_version.inputs != inputs:
        warehouse.replace(
            *INDICATOR_TABLE, _compute_indicator(silver.find()), inputs=inputs
        )


def merge_batch(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert raw pupil records into the initialised tables and return the full indicator table."""
    silver = _bucketed_pupil_table(warehouse)
    inputs = warehouse.version(*INDICATOR_TABLE).inputs

    def materialise(df: DataFrame) -> DataFrame:
        return written(df, scratch_folder(warehouse.spark, "late-pupils"))

    batch = materialise(clean_pupils(records))
    existing = materialise(
        silver.find(silver.touched_by(batch)).join(batch, _MERGE_KEY, "left_semi")
    )
    deduplicated = clean_pupils(union_by_name([batch, existing])).selectExpr(
        "*", f"struct({', '.join(RECORD_COLUMNS)}) AS now"
    )
    previous = existing.selectExpr(
        *_MERGE_KEY, "came_late", f"struct({', '.join(RECORD_COLUMNS)}) AS before"
    )
    changes = deduplicated.join(previous, _MERGE_KEY, "left").filter(
        "NOT now <=> before"
    )
    changes = materialise(
        changes.selectExpr("now.*", "scored", "coalesce(came_late, true) AS came_late")
    )

    def apply_changes(buckets: list[int] | None) -> DataFrame:
        return (
            silver.find(buckets)
            .join(changes, _MERGE_KEY, "left_anti")
            .unionByName(changes)
        )

    if not batch.isEmpty():
        # Write the indicator first: until Silver is updated, a retry finds the same municipalities.
        affected_keys = materialise(
            union_by_name([batch, existing]).select("co_municipio").distinct()
        )
        unaffected = warehouse.read(*INDICATOR_TABLE).join(
            affected_keys, "co_municipio", "left_anti"
        )
        recomputed = _compute_indicator(
            lookup_join(
                apply_changes(None), affected_keys, ["co_municipio"], "left_semi"
            )
        )
        warehouse.replace(
            *INDICATOR_TABLE, recomputed.unionByName(unaffected), inputs=inputs
        )
        buckets = silver.touched_by(changes)
        silver.replace(apply_changes(buckets).select(*changes.columns), buckets, inputs)
    return warehouse.read(*INDICATOR_TABLE)


def pupil_batch_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the delivery's pupil files into Silver and the indicator, counting new pupils."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = SOURCES["aeeb_ts_aluno"]
    landing = open_landing(spark, data_dir)
    require_readable(landing, source)
    initialise_tables(get_pupil_table(spark, data_dir), warehouse)
    records = Delivery(landing, [source]).records().filter("reason IS NULL")
    return merge_batch(parse_records(records, source.dialect, source.layout), warehouse)
