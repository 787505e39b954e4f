"""Per-job state that tracks the versions a job has processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from holdlog.operators.versions import timestamped_versions, filter_not_null
from holdlog.schemas import BIGINT, build_schema
from holdlog.storage.keyed import KeyedTable


class VersionLedger(KeyedTable):
    """All versions seen so far, keyed by hold.

    Superseded versions are retained, since a timestamp correction can make them current again.
    Duplicates resolve to the earliest timestamp, because corrections only move timestamps earlier.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(
            spark, path, build_schema(schema, former_epoch=BIGINT), ["hold_id"]
        )
        self._fixed = [name for name in schema.names if name != "modified_epoch"]

    def add(self, versions: DataFrame, update_id: int) -> None:
        """Upsert the versions that have a hold ID and a timestamp, unless `update_id` is already committed."""
        if self.has(update_id):
            return
        incoming = timestamped_versions(versions).select(*self._fixed, "modified_epoch")
        existing = self.look_up(incoming.select("hold_id"), before=update_id)
        combined = existing.withColumn(
            "former_epoch", col("modified_epoch")
        ).unionByName(incoming, allowMissingColumns=True)
        min_timestamps = [
            F.min(name).alias(name) for name in ("modified_epoch", "former_epoch")
        ]
        self.upsert(combined.groupBy(*self._fixed).agg(*min_timestamps), update_id)

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return all versions of the holds affected by the last update, before and after that update."""
        affected = self.upserted(self.version)
        before = filter_not_null(affected, "former_epoch").withColumn(
            "modified_epoch", col("former_epoch")
        )
        return before.drop("former_epoch"), affected.drop("former_epoch")
