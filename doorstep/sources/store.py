"""Versioned table storage in the output folder, used to pass data between pipeline stages."""

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import DoorstepError, MissingTableError
from doorstep.sources import folders
from doorstep.sources.batch_tables import KeyedTable, PartitionSpec
from doorstep.sources.scratch import make_scratch_folder

_VERSION_PREFIX = "version_"
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class TableLayout:
    """Metadata for an updatable table: its :class:`KeyedTable` arguments and provenance."""

    keys: list[str]
    live: str = "true"
    partition: PartitionSpec | None = None
    origin: dict = field(default_factory=dict)


class Store:
    """Named, versioned Parquet tables under one root folder.

    Replacing a table writes ``<name>/version_<n>`` alongside the earlier versions, and readers
    use the latest version with a ``_SUCCESS`` marker. A failed write therefore leaves the
    previous version active, and nothing is ever deleted. Updates to a version are stored in
    ``<name>/updates_<n>`` and are visible to all readers.

    Without a ``root``, tables are written to a scratch folder that is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else make_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def replace(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return the stored data."""
        return self._write(self._next_path(name), df, partition_by)

    def replace_updatable(
        self, name: str, df: DataFrame, layout: TableLayout
    ) -> DataFrame:
        """Like :meth:`replace`, but the table accepts upserts through :meth:`updatable`."""
        path = self._next_path(name)
        schema = df.schema.toNullable()
        partition_by = ()
        folders.write_json_atomic(
            self.spark, f"{path}/{_LAYOUT_FILE}", [schema.toDDL(), asdict(layout)]
        )
        if layout.partition:
            partition_by = (layout.partition.name,)
            df = df.withColumn(layout.partition.name, F.expr(layout.partition.sql))
            if layout.partition.gather:
                df = df.hint("rebalance", *partition_by)
            df = df.sortWithinPartitions(*partition_by, *layout.keys)
        return self._write(path, df, partition_by, "append").select(*schema.names)

    def has(self, name: str) -> bool:
        """Return whether table ``name`` has at least one committed version."""
        return self.version(name) is not None

    def version(self, name: str) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        success_markers = (
            (n, self.path(f"{name}/{_VERSION_PREFIX}{n}/_SUCCESS"))
            for n in self._versions(name)
        )
        return next(
            (n for n, marker in success_markers if folders.exists(self.spark, marker)),
            None,
        )

    def beside(self, name: str, prefix: str) -> str:
        """Return ``<name>/<prefix><n>`` for current version n, or raise if the table is missing."""
        if (version := self.version(name)) is None:
            raise MissingTableError(
                f"Table {name} was not found in {self.root}; run the stage that writes it first."
            )
        return f"{name}/{prefix}{version}"

    def current_path(self, name: str) -> str:
        """Return the path of the current version's base data, which excludes updates."""
        return self.path(self.beside(name, _VERSION_PREFIX))

    def read(self, name: str) -> DataFrame:
        """Read the current version of table ``name`` with all updates applied."""
        path = self.current_path(name)
        if folders.exists(self.spark, f"{path}/{_LAYOUT_FILE}"):
            return self.updatable(name)[0].read()
        return self.spark.read.parquet(path)

    def updatable(self, name: str) -> tuple[KeyedTable, dict]:
        """Return the current version of a :meth:`replace_updatable` table and its provenance."""
        path = self.current_path(name)
        if (
            metadata := folders.read_json(self.spark, f"{path}/{_LAYOUT_FILE}")
        ) is None:
            raise DoorstepError(
                f"{path} takes no updates; run the stage that writes it again."
            )
        schema = metadata[0]
        layout = TableLayout(**metadata[1])
        partition = layout.partition and PartitionSpec(*layout.partition)
        updates_name = self.beside(name, "updates_")
        table = KeyedTable(
            self, updates_name, schema, layout.keys, layout.live, path, partition
        )
        return table, layout.origin

    def _write(
        self,
        path: str,
        df: DataFrame,
        partition_by: tuple[str, ...],
        mode: str = "error",
    ) -> DataFrame:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode(mode).partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _versions(self, name: str) -> list[int]:
        """List all version numbers, including uncommitted ones, newest first."""
        return folders.list_child_numbers(self.spark, self.path(name), _VERSION_PREFIX)[
            ::-1
        ]

    def _next_path(self, name: str) -> str:
        return self.path(
            f"{name}/{_VERSION_PREFIX}{max(self._versions(name), default=0) + 1}"
        )
