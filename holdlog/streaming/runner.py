"""Shared streaming helpers for file sources, triggers and checkpointing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdlog.schemas import CHANGES, select_fields
from holdlog.storage.keyed import KeyedTable
from holdlog.storage.workspace import temporary_work

FIVE_MINUTES = 300


def read_inbox(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving in the `inbox` directory as a stream."""
    # By default Spark would ignore a file that is a week older than the newest one it has seen.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(inbox)


def read_changes(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Stream versions from `inbox` with a `change` column: 1 for an insert (the default), -1 for a retraction."""
    changes = read_inbox(spark, inbox, select_fields(CHANGES, *schema.names, "change"))
    return changes.withColumn("change", coalesce("change", lit(1)))


def start_batch_query(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `on_batch` on a micro-batch every `interval_seconds`; if None, process all available data and stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_work():
            on_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_upsert_query(
    aggregate: DataFrame, table: KeyedTable, folder: str, interval_seconds: int | None
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregate by upserting the rows updated in each micro-batch."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be fully evaluated so that Spark commits it to the state store.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(updates, batch_id)

    return start_batch_query(
        aggregate, upsert_batch, folder, interval_seconds, "update"
    )
