"""Path utilities and readers for any file system that Spark supports."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartilha.functions.sql import named

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def as_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


class Location:
    """A file or folder on local disk, HDFS or an object store, accessed via Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def holds(self, path: str) -> bool:
        """Return whether ``path`` is under this folder, using only a string prefix check."""
        normalized = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            path
        ).toString()
        return any(
            candidate.startswith(f"{self.uri()}/")
            for candidate in (normalized, unquote(normalized))
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the depth of the path from the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def glob(self, pattern: str) -> dict[str, int]:
        """Return the relative paths under this folder that match a Hadoop glob, with their sizes."""
        glob_path = Location(self.spark, f"{as_glob(self.path)}/{pattern}")._path
        matches = self._fs.globStatus(glob_path) or []
        prefix = f"{self.uri()}/"
        return {
            entry.getPath().toString().removeprefix(prefix): entry.getLen()
            for entry in matches
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")


class OwnFolder(Location):
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex[:12]}")

    def fill(
        self,
        df: DataFrame,
        verify: Callable[[int], None] | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write ``df`` to this folder as Parquet and return the row count observed while writing.

        ``verify`` is called with that count. If it raises or the write fails, the folder is deleted.
        """
        observation = Observation()
        try:
            observed_df = df.observe(observation, *named(n_rows="count(*)"))
            observed_df.write.parquet(self.path, partitionBy=list(partition_by) or None)
            if verify:
                verify(observation.get["n_rows"])
        except Exception:
            self.remove()
            raise
        return observation.get["n_rows"]

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def block_reader(spark: SparkSession, block_bytes: str) -> DataFrameReader:
    """Create a reader that assigns one block of one file to each task.

    Input splits follow the config of the session that created the scan, wherever it is used later.
    The reader therefore uses a cloned session, which leaves the caller's config unchanged.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    for setting in "maxPartitionBytes", "openCostInBytes":
        cloned_session.conf().set(f"spark.sql.files.{setting}", block_bytes)
    cloned_session.conf().unset("spark.sql.files.maxPartitionNum")
    reader = spark.read
    reader._jreader = cloned_session.read()
    return reader


def file_stream(
    spark: SparkSession, max_files: int | None = None, max_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader with micro-batches limited by ``max_files`` or ``max_bytes``.

    The default limit scales with the cluster. A batch includes at least one file, however large.
    """
    if max_files is not None and max_bytes is not None:
        raise ValueError("a batch is bounded by files or by bytes, not by both")
    # Ingest newly copied files even if they have an old modification time.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    cores = spark.sparkContext.defaultParallelism
    return reader.option(
        "maxBytesPerTrigger", max_bytes or cores * BATCH_BYTES_PER_CORE
    )
