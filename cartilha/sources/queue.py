"""A message queue backed by Parquet files, with one row per message delivery.

The streaming jobs accept any streaming DataFrame with the columns ``message_id``, ``publish_ts``,
``payload`` and ``attrs``, so a message broker connector can replace this source.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.planning import estimated_bytes, repartition_if_small
from cartilha.sources import layouts
from cartilha.sources.files import Location, OwnFolder, file_stream

SCHEMA = layouts.to_ddl(layouts.QUEUE_MESSAGES)


class PublishError(Exception):
    """Raised when the number of messages stored differs from the number submitted."""


class Queue:
    """A message queue stored in a folder or a single archive file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Queue":
        """Open the queue in ``data_dir``."""
        return cls(spark, f"{data_dir}/queue_messages.parquet")

    def read(self) -> DataFrame:
        """Read all message deliveries so far as a batch DataFrame."""
        return repartition_if_small(self._scan())

    def stream(
        self, max_files: int | None = None, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream messages in micro-batches capped by either limit, or else sized to the cluster."""
        path = self.location.path
        if self.location.is_file():
            # File streams require a folder or a glob, so wrap a single file name in a glob.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        stream_df = (
            file_stream(self.spark, max_files, max_bytes).schema(SCHEMA).parquet(path)
        )
        return repartition_if_small(stream_df, estimated_bytes(self._scan()))

    def publish(self, messages_df: DataFrame) -> int:
        """Append the messages atomically and return their count.

        They are written to a hidden staging folder, which is renamed once the count is verified.
        """
        staging_folder = OwnFolder(self.location, "_messages")

        def verify_count(n_expected: int) -> None:
            n_stored = (
                self.spark.read.schema(SCHEMA)
                .parquet(f"{staging_folder.path}/*")
                .count()
            )
            if n_stored != n_expected:
                raise PublishError(f"stored {n_stored} of {n_expected} messages")

        n_published = staging_folder.fill(messages_df, verify_count)
        staging_folder.rename(self.location / staging_folder.path.rpartition("/_")[2])
        return n_published

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(
            self.location.path, recursiveFileLookup=True
        )
