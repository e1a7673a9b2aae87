"""Tables loaded incrementally in numbered batches, from later exports or streaming micro-batches.

Each batch is written to a hidden staging folder and committed by an atomic rename. Existing
batches are never rewritten, so every update is idempotent. Like a streaming checkpoint, this
requires a file system with atomic renames and a single writer per table.

Batches use tiered compaction. After n batches a row has been rewritten about log n times, and a
reader scans about log n tiers of a few folders each. The initial load is never rewritten.
"""

import math
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.errors import DoorstepError
from doorstep.sources import folders
from doorstep.sources.key_filter import prefilter_for_join, null_safe_anti_join

if TYPE_CHECKING:
    from doorstep.sources.store import Store

# Number of parts in one tier that are compacted into a single part in the next tier.
MERGE_AFTER_BATCHES = 16

_BATCH_PREFIX = "batch="
_TIER_PREFIX = "_tier_"
_MERGED_PREFIX = "merged_"


class PartitionSpec(NamedTuple):
    """Partition column for the initial load, with data type ``kind`` and expression ``sql``.

    ``gather`` shuffles by that column first, for when every task would write to every partition.
    """

    name: str
    kind: str
    sql: str
    gather: bool


class AppendTable:
    """An append-only table made up of an optional initial load and incremental batches.

    The initial load can be stored separately at ``base`` and partitioned by ``partition``.
    """

    def __init__(
        self,
        store: "Store",
        name: str,
        schema: StructType | str,
        base: str | None = None,
        partition: PartitionSpec | None = None,
    ):
        self._spark = store.spark
        self._folder = store.path(name)
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._schema = parsed_schema.toNullable()
        self._partition = partition
        self._base = base or f"{self._folder}/first_load"
        self._own_tiers: list[list[int]] | None = None

    def load_once(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load, unless one already exists."""
        if not folders.exists(self._spark, self._base):
            self._publish(self._base, df.to(self._schema))

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` unless it exists, and return the stored batch."""
        if not self.has(batch_id):
            # There is only one writer, so it can list the folder once and cache the result.
            self._own_tiers = tiers = self._tiers()
            if tiers[0] and batch_id < (last_id := tiers[0][-1]):
                raise DoorstepError(
                    f"Batch {batch_id} cannot follow {last_id} in {self._folder}."
                )
            self._publish(self._path(0, batch_id), df.to(self._schema))
            tiers[0].append(batch_id)
            self._merge_full_tiers(batch_id)
        return self.batch(batch_id)

    def has(self, batch_id: int) -> bool:
        """Return whether batch ``batch_id`` has been committed."""
        return folders.exists(self._spark, self._path(0, batch_id))

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._tiers()[0])

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan([self._path(0, batch_id)])

    def first_load(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the initial load, optionally limited to the given ``partitions``."""
        paths = [self._base] if folders.exists(self._spark, self._base) else []
        if self._partition is None:
            return self._scan(paths)
        name, data_type, *_ = self._partition
        df = self._scan(paths, f"{name} {data_type}")
        return (
            df if partitions is None else df.filter(F.col(name).isin(partitions))
        ).drop(name)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ``before``."""
        return self.read_numbered(before).drop("batch")

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but with a ``batch`` column that is null for the initial load."""
        return self._combine(self.first_load(), before)

    def read_matching(
        self, keys_df: DataFrame, *keys: str, before: int | None = None
    ) -> DataFrame:
        """Read the rows whose ``keys`` appear in ``keys_df``.

        Partitions are pruned to those that ``keys_df`` maps to. IDs and timestamps mostly increase
        as a table grows, so a range filter on the last key also lets the scan skip old row groups.
        Non-matching rows are filtered out map-side, before any shuffle.
        """
        range_key = keys[-1]
        *bounds, partitions = keys_df.selectExpr(
            f"string(min({range_key}))",
            f"string(max({range_key}))",
            f"collect_set({self._partition.sql})" if self._partition else "NULL",
        ).first()
        low, high = (
            F.lit(bound).cast(self._schema[range_key].dataType) for bound in bounds
        )
        df = self._combine(
            prefilter_for_join(self.first_load(partitions), keys_df, keys), before
        )
        return (
            df.filter(F.col(range_key).between(low, high))
            .join(keys_df.select(*keys).distinct(), list(keys), "left_semi")
            .select(*self._schema.names)
        )

    def read_stream(self) -> DataFrame:
        """Read the batches as a streaming DataFrame."""
        return self._spark.readStream.schema(self._schema).parquet(
            f"{self._folder}/{_BATCH_PREFIX}*"
        )

    def _combine(self, initial_df: DataFrame, before: int | None) -> DataFrame:
        base_df = initial_df.withColumn("batch", F.lit(None).cast("bigint"))
        parts = self._parts(before)
        return self._apply(base_df, self._read_parts(parts)) if any(parts) else base_df

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return base_df.unionByName(changes_df)

    def _condense(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows to retain in a compacted part, rebalanced to avoid small files."""
        return changes_df.hint("rebalance", "batch")

    def _merge_full_tiers(self, batch_id: int) -> None:
        tiers = self._own_tiers
        for tier in range(len(tiers)):
            if len(pending_parts := self._parts(None)[tier]) < MERGE_AFTER_BATCHES:
                return
            compacted_df = self._condense(
                self._read_parts([*[[]] * tier, pending_parts])
            )
            self._publish(self._path(tier + 1, batch_id), compacted_df)
            if tier + 1 == len(tiers):
                tiers.append([])
            tiers[tier + 1].append(batch_id)

    def _path(self, tier: int, last_batch_id: int) -> str:
        prefix = f"{_TIER_PREFIX}{tier}/{_MERGED_PREFIX}" if tier else _BATCH_PREFIX
        return f"{self._folder}/{prefix}{last_batch_id}"

    def _tiers(self) -> list[list[int]]:
        """Return the last batch ID of each part, grouped by tier."""
        if self._own_tiers is not None:
            return self._own_tiers
        compacted_tiers = (
            folders.list_child_numbers(
                self._spark, f"{self._folder}/{_TIER_PREFIX}{tier}", _MERGED_PREFIX
            )
            for tier in folders.list_child_numbers(
                self._spark, self._folder, _TIER_PREFIX
            )
        )
        return [
            folders.list_child_numbers(self._spark, self._folder, _BATCH_PREFIX),
            *compacted_tiers,
        ]

    def _parts(self, before: int | None) -> list[list[int]]:
        """Return the fewest parts that cover all batches prior to ``before``, grouped by tier."""
        parts = []
        last_covered_id = -math.inf
        limit = math.inf if before is None else before
        for end_ids in reversed(self._tiers()):
            parts.insert(
                0,
                end_ids[
                    bisect_right(end_ids, last_covered_id) : bisect_left(end_ids, limit)
                ],
            )
            last_covered_id = max([last_covered_id, *parts[0]])
        return parts

    def _read_parts(self, parts: list[list[int]]) -> DataFrame:
        batch_paths, *compacted_paths = (
            [self._path(tier, n) for n in end_ids] for tier, end_ids in enumerate(parts)
        )
        df = self._scan(batch_paths, "batch bigint", basePath=self._folder)
        if any(compacted_paths):
            df = df.unionByName(self._scan(sum(compacted_paths, []), "batch bigint"))
        return df

    def _scan(
        self, paths: Sequence[str], *extra_fields: str, **options: str
    ) -> DataFrame:
        schema = ", ".join([self._schema.toDDL(), *extra_fields])
        return self._spark.read.schema(schema).options(**options).parquet(*paths)

    def _publish(self, path: str, df: DataFrame) -> None:
        staging_path = f"{path.rpartition('/')[0]}/_draft_{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        folders.rename(self._spark, staging_path, path)


class KeyedTable(AppendTable):
    """A merge-on-read table that applies batches as upserts, keeping the latest row per key.

    Keys must be unique within a batch. A row that fails the SQL predicate ``live`` is a tombstone.
    """

    def __init__(
        self,
        store: "Store",
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        live: str = "true",
        base: str | None = None,
        partition: PartitionSpec | None = None,
    ):
        super().__init__(store, name, schema, base, partition)
        self._keys, self._live = list(keys), live

    def updated_rows(self) -> DataFrame:
        """Return the current rows for keys upserted since the initial load."""
        return self._combine(self._scan([]), before=None).drop("batch")

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
        ranked_df = changes_df.withColumn("age", F.row_number().over(recency_window))
        return ranked_df.filter("age = 1").drop("age")

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = null_safe_anti_join(base_df, changes_df, self._keys)
        return unchanged_df.unionByName(self._latest(changes_df).filter(self._live))

    def _condense(self, changes_df: DataFrame) -> DataFrame:
        return self._latest(changes_df)
