"""Tables hash-partitioned by key, so that upserts rewrite only the affected buckets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cartilha.sources.warehouse import Warehouse

SETTING = "spark.cartilha.buckets"
DEFAULT_BUCKETS = 16
_BUCKET_COLUMN_PREFIX = "bucket_of_"


class BucketedTable:
    """A warehouse table partitioned into buckets by the hash of ``key``.

    The partition column name encodes the bucket count. Unless ``n_buckets`` is given, an existing
    table keeps its bucket count and a new one uses the session's ``spark.cartilha.buckets``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        table: str,
        key: str,
        n_buckets: int | None = None,
    ):
        self._warehouse = warehouse
        self._table = (layer, table)
        default_spec = self._stored_column() or warehouse.spark.conf.get(
            SETTING, str(DEFAULT_BUCKETS)
        )
        self.n_buckets = n_buckets or int(
            default_spec.removeprefix(_BUCKET_COLUMN_PREFIX)
        )
        self._column = f"{_BUCKET_COLUMN_PREFIX}{self.n_buckets}"
        self._bucket = f"int(pmod(xxhash64({key}), {self.n_buckets}))"

    def is_bucketed(self) -> bool:
        """Return whether the table exists with the expected bucket count."""
        return self._stored_column() == self._column

    def touched_by(self, rows: DataFrame) -> list[int] | None:
        """Return the bucket IDs of the rows, or None (all buckets) if the table is not bucketed."""
        if not self.is_bucketed():
            return None
        return [
            bucket for (bucket,) in rows.selectExpr(self._bucket).distinct().collect()
        ]

    def within(self, rows: DataFrame, buckets: list[int] | None) -> DataFrame:
        """Filter any DataFrame that has the key to the given buckets. None selects all buckets."""
        bucket_expr = self._column if self._column in rows.columns else self._bucket
        bucket_ids_sql = ", ".join(map(str, buckets or ["NULL"]))
        return (
            rows
            if buckets is None
            else rows.filter(f"{bucket_expr} IN ({bucket_ids_sql})")
        )

    def find(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Read the given buckets with partition pruning, or return None if the table is missing."""
        df = self._warehouse.find(*self._table)
        return df and self.within(df, buckets).drop(
            self._stored_column() or self._column
        )

    def replace(
        self,
        rows: DataFrame,
        buckets: list[int] | None,
        inputs: Mapping[str, str | None] | None = None,
    ) -> None:
        """Overwrite the buckets with ``rows``, which may update or insert keys but not delete any."""
        if buckets == []:
            return
        bucketed_df = rows.selectExpr("*", f"{self._bucket} AS {self._column}")
        self._warehouse.replace(
            *self._table,
            bucketed_df.hint("rebalance", self._column),
            inputs=inputs,
            partition_by=[self._column],
            keep_other_partitions=buckets is not None,
        )

    def _stored_column(self) -> str | None:
        version = self._warehouse.version(*self._table)
        columns = version.partition_by if version else ()
        return next(
            (column for column in columns if column.startswith(_BUCKET_COLUMN_PREFIX)),
            None,
        )
