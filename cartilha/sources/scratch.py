"""Working space that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartilha.sources.files import Location, OwnFolder

SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cartilha-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {SETTING} to a folder that all executors can reach")
    return _local_temp_dir().name


def scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a uniquely named folder under the shared root."""
    return OwnFolder(Location(spark, get_shared_root(spark)), label)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage, so every later use sees the same data."""
    sc = rows.sparkSession.sparkContext
    root = Location(rows.sparkSession, get_shared_root(rows.sparkSession)).uri()
    if not f"{sc.getCheckpointDir()}/".startswith(f"{root}/"):
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def written(rows: DataFrame, folder: Location) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike a checkpoint, it supports pruning and size stats."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
