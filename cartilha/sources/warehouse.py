"""Bronze, Silver and Gold tables, stored as Parquet and registered in the Spark catalog.

Overwriting a Parquet table in place deletes the old data before the new data is committed. Instead,
a table is replaced by writing a new version next to the current one and adding a commit marker::

    ROOT/gold/indicador_uf/v00000007-3f9c.../_PUBLISHED

A failed or interrupted write leaves the previous version current, and a job can read the table
it is replacing. The marker records the version's inputs and, for a partial overwrite, which
earlier versions hold the remaining partitions.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartilha.functions.sql import identifier, literal
from cartilha.sources import catalog
from cartilha.sources.files import Location, OwnFolder
from cartilha.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
_VERSION_PATTERN = re.compile(r"v=?(\d{8})-\w+")
_BATCH_PATTERN = re.compile(r"([a-z]+)-(\d{8})")
_PUBLISHED = "_PUBLISHED"
_APPEND_ONLY = "appended"


@dataclass(frozen=True)
class WriteResult:
    """Result of a table write: the catalog name, number of rows written and table contents."""

    name: str
    n_rows: int
    rows: DataFrame


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a published write of ``n_rows``. ``parts`` maps partitions to their versions."""

    name: str
    n_rows: int | None = None
    schema: dict | None = None
    inputs: dict[str, str | None] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    parts: dict[str, str] = field(default_factory=dict)

    def folders(self) -> list[str]:
        if not self.partition_by:
            return [self.name]
        return [f"{version}/{partition}" for partition, version in self.parts.items()]


class Warehouse:
    """A three-layer warehouse under one root. ``namespaces`` maps layers to catalog namespaces.

    The last ``keep_versions`` versions written by this instance are retained for in-flight readers.
    Versions written by other instances are never deleted; :meth:`superseded` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespaces: Mapping[str, str] | None = None,
        keep_versions: int = 2,
    ):
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        self.spark = spark
        self.root = Location(spark, root)
        self.namespaces = {layer: layer for layer in LAYERS} | dict(namespaces or {})
        self.keep_versions = keep_versions
        self._written: dict[tuple[str, str], list[tuple[OwnFolder, TableVersion]]] = (
            defaultdict(list)
        )
        self._schemas: dict[tuple[str, str], StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, with unique namespaces."""
        run_id = uuid4().hex[:12]
        namespaces = {layer: f"{layer}_{run_id}" for layer in LAYERS}
        return cls(spark, scratch_folder(spark, "warehouse").path, namespaces)

    def name(self, layer: str, table: str) -> str:
        """Return the table's quoted catalog name."""
        return f"{identifier(self.namespaces[layer])}.{identifier(table)}"

    def create_layer(self, layer: str) -> None:
        """Create the layer's namespace if it does not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {identifier(self.namespaces[layer])}"
            f" LOCATION {literal((self.root / layer).uri())}"
        )

    def version(self, layer: str, table: str) -> TableVersion | None:
        """Return the table's latest published version, if any."""
        table_dir = self.root / f"{layer}/{table}"
        for _, name in reversed(self._numbered(table_dir)):
            if (marker := table_dir / f"{name}/{_PUBLISHED}").exists():
                return TableVersion(
                    **{"name": name} | json.loads(marker.read_bytes() or "{}")
                )
        return None

    def find(self, layer: str, table: str) -> DataFrame | None:
        """Read the current table, or return None if it has never been written."""
        table_dir = self.root / f"{layer}/{table}"
        version = self.version(layer, table)
        df = version and self.scan(layer, table, version)
        if not (table_dir / _APPEND_ONLY).exists():
            return df
        if version:
            df = df.drop(*version.partition_by)
            new_batch_paths = [
                batch.path for batch in self.fresh_batches(layer, table, version)
            ]
            return df.unionByName(
                self.spark.read.schema(df.schema).parquet(*new_batch_paths)
            )
        reader = self.spark.read
        if (layer, table) in self._schemas:
            reader = reader.schema(self._schemas[layer, table])
        return reader.parquet((table_dir / _APPEND_ONLY).path, recursiveFileLookup=True)

    def read(self, layer: str, table: str) -> DataFrame:
        """Read the current table, raising ``LookupError`` if it does not exist."""
        df = self.find(layer, table)
        if df is None:
            raise LookupError(f"{self.root.path} has no {layer} table {table}")
        return df

    def scan(self, layer: str, table: str, version: TableVersion) -> DataFrame:
        """Read a specific table version, with support for partition pruning."""
        table_dir = f"{self.root.path}/{layer}/{table}"
        reader = self.spark.read
        paths = [f"{table_dir}/{name}" for name in version.folders()]
        if version.schema is None:
            return reader.parquet(*paths)
        schema = StructType.fromJson(version.schema)
        if not version.parts:
            return reader.schema(schema).parquet(*paths)
        df = reader.schema(schema).option("basePath", table_dir).parquet(*paths)
        return df.select(*map(identifier, schema.names))

    def replace(
        self,
        layer: str,
        table: str,
        rows: DataFrame,
        verify: Callable[[int], None] | None = None,
        inputs: Mapping[str, str | None] | None = None,
        partition_by: Sequence[str] = (),
        keep_other_partitions: bool = False,
    ) -> WriteResult:
        """Overwrite the table's data and schema, or only the partitions present in ``rows``.

        ``verify`` runs between writing and publishing; if it raises, the table is left unchanged.
        ``inputs`` is stored with the version as lineage metadata.
        """
        table_dir = self.root / f"{layer}/{table}"
        self._claim(layer, table)
        previous = self.version(layer, table) if keep_other_partitions else None
        if previous and list(previous.partition_by) != list(partition_by):
            raise ValueError(
                f"{layer}.{table} is not partitioned by {', '.join(partition_by)}"
            )
        version_number = max(self._numbered(table_dir), default=[0])[0] + 1
        # Partition discovery only spans version directories if they also use key=value names.
        version_dir = OwnFolder(
            table_dir, f"v{'=' * bool(partition_by)}{version_number:08d}"
        )
        n_rows = version_dir.fill(rows, verify, partition_by)
        new_partitions = (
            version_dir.glob("/".join("*=*" for _ in partition_by))
            if partition_by
            else {}
        )
        partitions = (previous.parts if previous else {}) | dict.fromkeys(
            new_partitions, version_dir.name
        )
        version = TableVersion(
            version_dir.name,
            n_rows,
            rows.schema.jsonValue(),
            dict(inputs or {}),
            partition_by,
            partitions,
        )
        (version_dir / "_publishing").write_bytes(json.dumps(asdict(version)).encode())
        (version_dir / "_publishing").rename(version_dir / _PUBLISHED)
        self._register(layer, table, rows.schema, version)

        history = self._written[layer, table]
        history.append((version_dir, version))
        in_use = {
            n
            for _, v in history[-self.keep_versions :]
            for n in (v.name, *v.parts.values())
        }
        for entry in [entry for entry in history if entry[0].name not in in_use]:
            history.remove(entry)
            entry[0].remove()
        log.info("wrote %d rows to %s", n_rows, self.name(layer, table))
        return WriteResult(
            self.name(layer, table), n_rows, self.scan(layer, table, version)
        )

    def append_only(self, layer: str, table: str, schema: StructType) -> Location:
        """Create an append-only table if it does not exist and return its append directory."""
        self._claim(layer, table)
        append_dir = self.root / f"{layer}/{table}/{_APPEND_ONLY}"
        append_dir.make_folder()
        self._schemas[layer, table] = schema
        self._register(layer, table, schema, self.version(layer, table))
        return append_dir

    def append_batch(
        self,
        layer: str,
        table: str,
        rows: DataFrame,
        batch_id: int,
        writer: str = "batch",
    ) -> int:
        """Atomically add a batch to an append-only table and return the batch's row count.

        Each ``writer`` uses its own increasing batch IDs. Writes are idempotent per writer and ID.
        """
        append_dir = self.root / f"{layer}/{table}/{_APPEND_ONLY}"
        version = self.version(layer, table)
        if self.has_batch(layer, table, batch_id, writer):
            # Still evaluate the batch: a stream only updates its state as rows are consumed.
            return rows.count()
        staging_dir = OwnFolder(append_dir, "_staged")
        n_rows = staging_dir.fill(rows)
        staging_dir.rename(append_dir / f"{writer}-{batch_id:08d}")
        if version:
            self._register(layer, table, rows.schema, version)
        self.spark.catalog.refreshTable(self.name(layer, table))
        return n_rows

    def has_batch(self, layer: str, table: str, batch_id: int, writer: str) -> bool:
        """Return whether the batch is stored, either as appended or compacted into a version."""
        batch_name = f"{writer}-{batch_id:08d}"
        version = self.version(layer, table)
        if version and batch_name <= version.inputs.get(writer, ""):
            return True
        return (self.root / f"{layer}/{table}/{_APPEND_ONLY}/{batch_name}").exists()

    def fresh_batches(
        self, layer: str, table: str, version: TableVersion | None
    ) -> list[Location]:
        """List appended batches not in ``version``, whose inputs name each writer's last batch."""
        append_dir = self.root / f"{layer}/{table}/{_APPEND_ONLY}"
        last_batches = version.inputs if version else {}
        matches = filter(None, map(_BATCH_PATTERN.fullmatch, append_dir.names()))
        return [
            append_dir / match[0]
            for match in matches
            if match[0] > last_batches.get(match[1], "")
        ]

    def superseded(self, layer: str, table: str) -> list[str]:
        """List directories the current table no longer references, for an operator to clean up."""
        table_dir = self.root / f"{layer}/{table}"
        version = self.version(layer, table)
        if version is None:
            return []
        version_names, candidates = [name for _, name in self._numbered(table_dir)], []
        for name in version_names[: version_names.index(version.name)]:
            partition_glob = "/".join([name, *("*=*" for _ in version.partition_by)])
            candidates += (
                table_dir.glob(partition_glob)
                if name in version.parts.values()
                else [name]
            )
        candidates += table_dir.glob(f"{_APPEND_ONLY}/[a-z]*")
        in_use = {
            f"{_APPEND_ONLY}/{batch.name}"
            for batch in self.fresh_batches(layer, table, version)
        }
        return [
            f"{table_dir.path}/{name}"
            for name in sorted({*candidates} - in_use - {*version.folders()})
        ]

    def progress_folder(self, layer: str, table: str) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        checkpoint_dir = self.root / f"_progress/{layer}/{table}"
        append_dir = self.root / f"{layer}/{table}/{_APPEND_ONLY}"
        if not checkpoint_dir.exists() and append_dir.exists():
            # Batch IDs would restart at 0, so new batches would be skipped as duplicates.
            if append_dir.names() or self.version(layer, table):
                raise RuntimeError(
                    f"{layer}.{table} has rows, but {checkpoint_dir.path} is missing"
                )
        return checkpoint_dir.path

    @staticmethod
    def _numbered(table_dir: Location) -> list[tuple[int, str]]:
        return sorted(
            (int(m[1]), m[0])
            for m in map(_VERSION_PATTERN.fullmatch, table_dir.names())
            if m
        )

    def _claim(self, layer: str, table: str) -> None:
        """Raise if the catalog name refers to a table stored outside its warehouse directory."""
        name = self.name(layer, table)
        if self.spark.catalog.tableExists(name):
            location = catalog.get_external_location(self.spark, name)
            if not (location and (self.root / f"{layer}/{table}").holds(location)):
                raise ValueError(
                    f"{name} is not one of this warehouse's tables; rename or drop it"
                )

    def _register(
        self, layer: str, table: str, schema: StructType, version: TableVersion | None
    ) -> None:
        self.create_layer(layer)
        name = self.name(layer, table)
        table_dir = self.root / f"{layer}/{table}"
        if version is None:
            catalog.point(self.spark, name, schema, f"{table_dir.uri()}/{_APPEND_ONLY}")
        elif (table_dir / _APPEND_ONLY).exists():
            new_batch_dirs = [
                f"{_APPEND_ONLY}/{b.name}"
                for b in self.fresh_batches(layer, table, version)
            ]
            data_schema = StructType(
                [f for f in schema if f.name not in version.partition_by]
            )
            data_dirs = ",".join(version.folders() + new_batch_dirs or [version.name])
            catalog.point(
                self.spark, name, data_schema, f"{table_dir.uri()}/{{{data_dirs}}}"
            )
        elif version.partition_by:
            partition_uris = {
                part: f"{table_dir.uri()}/{v}/{part}"
                for part, v in version.parts.items()
            }
            version_uri = f"{table_dir.uri()}/{version.name}"
            catalog.set_partition_locations(
                self.spark,
                name,
                schema,
                version_uri,
                version.partition_by,
                partition_uris,
            )
        else:
            catalog.point(self.spark, name, schema, f"{table_dir.uri()}/{version.name}")
