"""DataFrame helpers shared by the operators. All avoid Python UDFs and task skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, struct

from cartilha.functions.sql import named
from cartilha.operators.planning import scanned_bytes, repartition_if_small
from cartilha.sources.scratch import scratch_folder, written

# Number of 64-bit words in the candidate bitmap, which caps the number of rows broadcast.
SIEVE_WORDS = 2**21
# Must match the stored key's type exactly, or joins would add a cast and an extra shuffle.
DOCUMENT_KEY = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise the rows in the shared scratch directory and clean up upstream shuffle files."""
    spark = rows.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(rows, scratch_folder(spark, label))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition only if the input files are too small to use all cores.

    Repartitioned rows are sorted so that, as in a file scan, their order is stable across retries.
    """
    repartitioned = repartition_if_small(rows, scanned_bytes(rows))
    if repartitioned is rows:
        return rows
    hashed = repartitioned.selectExpr("*", "xxhash64(string(struct(*))) AS _order")
    return hashed.sortWithinPartitions("_order").drop("_order")


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"))


def document_key(prefix: str = "") -> str:
    """Return the SQL expression for a document key. The struct makes id comparison null-safe."""
    text_hash = f"xxhash64(coalesce({prefix}text, ''))"
    return f"CAST(struct({prefix}doc_id, {text_hash}) AS {DOCUMENT_KEY})"


def deduplicate_by_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the first struct-wrapped row per key, breaking ties by row hash.

    Spark deduplicates within each task before the shuffle.
    """
    order_clause = ", ".join([*order_by, "xxhash64(string(row))"])
    ranked = rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_clause}) AS _rank"
    )
    return ranked.filter("_rank = 1").drop("_rank")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def flag_candidates(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Add a ``suspect`` flag for rows whose key is in ``lookup_keys``, allowing false positives.

    The keys are hashed into a fixed-size broadcast bitmap to avoid shuffling the rows. False
    positives increase as it fills, which adds work for the caller but never changes a result.
    """
    word_expr = f"pmod(shiftright(xxhash64({key}), 6), {SIEVE_WORDS})"
    bit_expr = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = stored(
        lookup_keys.groupBy(*named(_word=word_expr)).agg(
            *named(_bits=f"bit_or({bit_expr})")
        ),
        "sieve",
    )
    probed = rows.join(broadcast(bitmap), F.expr(f"_word = {word_expr}"), "left")
    return probed.selectExpr(
        *rows.columns, f"(coalesce(_bits, 0) & {bit_expr}) != 0 AS suspect"
    )


def with_group_totals(
    rows: DataFrame, key: str, spread_by: str, **aggregations: tuple[str, str]
) -> DataFrame:
    """Add group aggregates (sum, min or max) to each row, e.g. ``size=("sum", "1")``.

    Groups are salted by ``spread_by`` to avoid skew, so the final merge sees one row per salt.
    """
    salt_expr = f"pmod(xxhash64({spread_by}), {get_shuffle_partitions(rows)})"
    salted = rows.selectExpr("*", f"{salt_expr} AS _salt")
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *named(
            **{
                name: f"{agg_func}({expr})"
                for name, (agg_func, expr) in aggregations.items()
            }
        )
    )
    merge_exprs = {
        name: f"{agg_func}({name}) OVER (PARTITION BY {key})"
        for name, (agg_func, _) in aggregations.items()
    }
    return salted.join(
        partial_aggs.select(key, "_salt", *named(**merge_exprs)), [key, "_salt"]
    ).drop("_salt")


def with_cumulative_weight(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    key_bits: int = 64,
) -> DataFrame:
    """Add ``before``, the cumulative weight of the preceding rows in each group.

    The first ``order_by`` column must be uniformly distributed over ``key_bits`` bits. Its high
    bits split each group into balanced buckets without sampling, and each bucket's running sum is
    offset by the total of the preceding buckets.
    """
    dropped_bits = max(0, key_bits - get_shuffle_partitions(rows).bit_length() - 2)
    bucketed = rows.selectExpr(
        "*", f"shiftright({order_by[0]}, {dropped_bits}) AS _slice"
    )
    partition_clause = ", ".join(partition_by)
    bucket_keys = [*partition_by, "_slice"]
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*named(_sum=f"sum({weight})"))
        .selectExpr(
            *bucket_keys,
            f"sum(_sum) OVER (PARTITION BY {partition_clause} ORDER BY _slice) - _sum AS _sum",
        )
    )
    window_spec = f"PARTITION BY {partition_clause}, _slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    cumulative_expr = f"_sum + sum({weight}) OVER ({window_spec}) - {weight}"
    return bucketed.join(bucket_offsets, bucket_keys).selectExpr(
        *rows.columns, f"{cumulative_expr} AS before"
    )


def find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the lowest threshold such that at most ``max_rows`` rows have ``n >= threshold``."""
    # Distinct counts sum to at most the corpus size, so the histogram has O(sqrt(size)) rows.
    histogram = counts.groupBy("n").count().orderBy(desc("n")).limit(max_rows + 1)
    n_rows = 0
    for n, frequency in histogram.collect():
        n_rows += frequency
        if n_rows > max_rows:
            return n + 1
    return 0


def sample_distinct_keys(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct values of ``key``, taking those with the lowest hashes."""
    keys = rows.select(key).filter(f"{key} IS NOT NULL")
    hash_fraction = f"shiftrightunsigned(xxhash64({key}), 11) / {2**53}"
    # Downsample first so the number of rows in the final sort does not grow with the input.
    sampled = keys.filter(
        f"{hash_fraction} * {keys.count()} < {2 * max_rows + 100}"
    ).distinct()
    return sampled.orderBy(F.expr(hash_fraction), key).limit(max_rows)
