"""Query plan helpers: size estimates, repartitioning small inputs, and avoiding recomputation."""

from pyspark.sql import DataFrame, SparkSession

# Below this many bytes on disk per core, a file has too few row groups to use the whole cluster.
NARROW_BYTES_PER_CORE = 8 * 1024 * 1024
# Below this many bytes on disk, a task's startup overhead exceeds its processing time.
MIN_BYTES_PER_TASK = 256 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for ``df``, derived from the size of the input files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, ignoring later transformations."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_if_small(
    df: DataFrame, n_bytes: int | None = None, task_bytes: int = MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition an input if its scan would leave most cores idle; large inputs are unchanged.

    Use this for rows that cost far more to process than to shuffle. ``n_bytes`` overrides
    Catalyst's estimate of the size on disk; ``task_bytes`` is the minimum input size per task.
    """
    n_bytes = estimated_bytes(df) if n_bytes is None else n_bytes
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, n_bytes // task_bytes)
    should_repartition = n_partitions > 1 and n_bytes < cores * NARROW_BYTES_PER_CORE
    return df.repartition(n_partitions) if should_repartition else df


def limit_per_partition(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of each partition without reading the rest.

    Spark plans ``limit`` as a ``LocalLimit`` followed by a ``GlobalLimit``; this drops the latter.
    """
    spark = df.sparkSession
    local_limit = df.limit(n)._jdf.logicalPlan().child()
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, local_limit), spark)


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however it is used downstream.

    Predicate pushdown inlines a projected expression everywhere the filter references it. Catalyst
    does not push a filter below the generator that produces its column, so one acts as a barrier.
    """
    computed = df.selectExpr("*", f"{expression} AS _once")
    return computed.selectExpr(
        "* EXCEPT (_once)", f"explode_outer(array(_once)) AS {name}"
    )
