"""The history table: large commits partitioned by week, followed by small recent appends."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from holdlog import schemas
from holdlog.functions.weeks import iso_week_columns
from holdlog.storage.commits import Commit
from holdlog.storage.table import Table
from holdlog.storage.workspace import materialize

# Index tables inside the history's folder, maintained by `storage.fingerprints`.
SUMMARY, CONFIRMED = "_summary", "_confirmed"

_WEEK_SCHEMA = schemas.build_schema(iso_year=schemas.INT, iso_week=schemas.INT)


class HistoryTable(Table):
    """The table of logged versions, one row per fingerprint.

    The `_imported` column flags rows imported from a legacy log, whose timestamps are final. The
    flag is preserved across rewrites and is exposed only by `read_with_files`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            schemas.build_schema(schemas.HISTORY, _imported=schemas.BOOLEAN),
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "HistoryTable":
        history = cls(spark, path)
        if history.version is None:
            raise FileNotFoundError(f"there is no stored history at {path}")
        return history

    def create_if_missing(self) -> None:
        if self.version is None:
            self.start_from(self.read())

    def start_from(self, versions: DataFrame) -> None:
        if self.version is not None:
            raise FileExistsError(f"there is a history at {self.folder.path} already")
        self.replace(versions.withColumn("_imported", lit(True)))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        super().append(rows.withColumn("_imported", lit(False)), version)

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        return super().read_commits(commits).drop("_imported")

    def read_after(self, version: int | None) -> DataFrame:
        """Read all rows inserted or updated after `version`, plus unchanged rows rewritten with them."""
        return self.read_commits(self.commits_after(version))

    def amend(self, updates: DataFrame, zone: str | None = None) -> None:
        """Update rows, rewriting only the files that contain them. Do nothing if `updates` is empty.

        `updates` has one row per `hash_row`, with its `_file` and the columns to set. If `zone` is given and
        the history is partitioned by week, the new files are partitioned too.
        """
        files = [row._file for row in updates.select("_file").distinct().collect()]
        if not files:
            return
        columns = updates.drop("hash_row", "_file").columns
        new_values = materialize(
            updates.select("hash_row", struct(*columns).alias("new"))
        )
        update_exprs = {
            name: when(isnull("new"), col(name)).otherwise(col("new")[name])
            for name in columns
        }
        existing_rows = self.read_with_files(self.commits()).where(
            col("_file").isin(files)
        )
        updated_rows = existing_rows.join(new_values, "hash_row", "left").withColumns(
            update_exprs
        )
        if zone is not None and self.arranged_and_loose()[0]:
            self.revise(
                files, _rebalance_by_week(updated_rows, zone), _WEEK_SCHEMA.names
            )
        else:
            self.revise(files, updated_rows)

    def arranged_and_loose(self) -> tuple[list[Commit], list[Commit]]:
        """Return the leading commits that are partitioned by ISO week, and the remaining commits."""
        commits = self.commits()
        partitioned = list(takewhile(self._has_week_folders, commits))
        return partitioned, commits[len(partitioned) :]

    def arrange_loose_writes(self, zone: str) -> None:
        """Compact the commits since the last merge into a single commit partitioned by week."""
        commits = self.commits()
        unmerged = commits[
            len(list(takewhile(lambda commit: commit.is_merged, commits))) :
        ]
        if unmerged:
            self.merge(
                unmerged,
                _rebalance_by_week(self.read_with_files(unmerged), zone),
                _WEEK_SCHEMA.names,
            )

    def read_by_week(self, zone: str) -> DataFrame:
        """Read the history with `iso_year` and `iso_week` columns, which support partition pruning.

        `zone` must match the time zone used to partition the history.
        """
        partitioned, unpartitioned = self.arranged_and_loose()
        recent = self.read_commits(unpartitioned).withColumns(
            iso_week_columns(col("modified_epoch"), zone)
        )
        if not partitioned:
            return recent
        # Without this option, partition discovery fails across multiple root paths.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        by_week = reader.schema(
            schemas.build_schema(schemas.HISTORY, _WEEK_SCHEMA)
        ).parquet(*map(self.path_of, partitioned))
        return self._in_use(by_week).drop("_file").unionByName(recent)

    def _unused(self, retention_seconds: float) -> list[str]:
        indexes = {
            name: Table(self.spark, f"{self.folder.path}/{name}")
            for name in (SUMMARY, CONFIRMED)
        }
        unused_index_paths = [
            f"{name}/{entry}"
            for name, index in indexes.items()
            for entry in index._unused(retention_seconds)
        ]
        return super()._unused(retention_seconds) + unused_index_paths

    def _has_week_folders(self, commit: Commit) -> bool:
        return commit.is_merged or any(
            name.startswith("iso_year=")
            for name in self.folder.child(commit.name).names()
        )


def _rebalance_by_week(df: DataFrame, zone: str) -> DataFrame:
    """Rebalance by ISO week, so that a small week gets one file and a large one is split across tasks."""
    with_week = df.withColumns(iso_week_columns(col("modified_epoch"), zone))
    return with_week.hint("rebalance", *_WEEK_SCHEMA.names).sortWithinPartitions(
        *_WEEK_SCHEMA.names, "modified_epoch"
    )
