"""A merge-on-read table whose upsert cost is proportional to the number of changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from holdlog.operators.joins import semi_join, lower_bound_predicate
from holdlog.operators.versions import keep_max_per_key
from holdlog.schemas import BIGINT, BOOLEAN, build_schema
from holdlog.storage.table import Table
from holdlog.storage.workspace import materialize


class KeyedTable:
    """A table of rows grouped by key. Upserts append, and reads return the latest rows for each key.

    Every `Table.merge_after` upserts, the table is compacted in key order, dropping superseded rows.
    The first key column should increase over time, so that lookups can skip older data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.columns = schema.names
        self._keys = keys
        self._changes = Table(
            spark, path, build_schema(schema, _version=BIGINT, _removed=BOOLEAN)
        )

    @property
    def version(self) -> int | None:
        """The version of the latest upsert, or None if there has been none."""
        return self._changes.version

    def has(self, version: int) -> bool:
        """Return whether this version is already committed."""
        return self._changes.has(version)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._newest(self._changes.read()).select(*self.columns)

    def look_up(
        self, keys_df: DataFrame, before: int, key_range: Column | None = None
    ) -> DataFrame:
        """Return the rows matching `keys_df` in the snapshot preceding version `before`.

        `keys_df` contains a subset of the key columns. `key_range` is a predicate on key columns that prunes
        the scan; by default the scan starts at the minimum of the first column of `keys_df`,
        which must not be null. The scan is materialized eagerly, so the result is cheap to reuse.
        """
        changes = self._changes.read(before)
        if self._changes.commits(before):
            in_range = changes.where(
                lower_bound_predicate(keys_df.columns[0], keys_df)
                if key_range is None
                else key_range
            )
            changes = self._newest(materialize(semi_join(in_range, keys_df)))
        return changes.select(*self.columns)

    def upserted(self, version: int) -> DataFrame:
        """Return the rows upserted in `version`, which must be the latest version."""
        changes = self._changes.read_last_write()
        return changes.where((col("_version") == version) & ~col("_removed")).select(
            *self.columns
        )

    def upsert(
        self, updates: DataFrame, version: int, is_removal: Column | None = None
    ) -> None:
        """Upsert `updates`, replacing all rows with matching keys, unless `version` is already committed.

        Rows matching `is_removal` are tombstones: they delete the existing rows for their key and are hidden from reads.
        """
        if self.has(version):
            return
        commits = self._changes.commits()
        if len(commits) >= self._changes.merge_after:
            # Including the partition ID lets the sort split a skewed key across tasks.
            sorted_rows = self._newest(self._changes.read()).orderBy(
                *self._keys, spark_partition_id()
            )
            self._changes.merge(commits, sorted_rows)
        is_tombstone = lit(False) if is_removal is None else is_removal
        self._changes.append(
            updates.withColumns(
                {"_version": lit(version).cast("bigint"), "_removed": is_tombstone}
            ),
            version,
        )

    def free_unused(self, retention_seconds: float) -> list[str]:
        """See `Table.free_unused`."""
        return self._changes.free_unused(retention_seconds)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return keep_max_per_key(changes, self._keys, "_version").where(~col("_removed"))
