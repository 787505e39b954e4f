"""Rolling 24-hour counts per pickup location, computed from a stream of hold versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from holdlog.functions.holds import is_transfer
from holdlog.functions.numbers import sum_if
from holdlog.operators.routes import PICKUP_COLUMN, ROUTE_COLUMNS
from holdlog.schemas import BIGINT, HISTORY, STRING, build_schema, select_fields
from holdlog.storage.keyed import KeyedTable
from holdlog.streaming.runner import FIVE_MINUTES, read_changes, start_upsert_query

INPUT = select_fields(HISTORY, "modified_epoch", *ROUTE_COLUMNS)

_SCHEMA = build_schema(
    window_start_epoch=BIGINT,
    pickup_location_code=STRING,
    versions=BIGINT,
    transfers=BIGINT,
)


def start(
    spark: SparkSession,
    inbox: str,
    folder: str,
    interval_seconds: int | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that counts the versions arriving in `inbox`. State grows by four rows a day per location."""
    counts = compute_rolling_counts(read_changes(spark, inbox, INPUT))
    return start_upsert_query(
        counts, _open_table(spark, folder), folder, interval_seconds
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current counts, including windows that are still open."""
    return _open_table(spark, folder).read().where(col("versions") > 0)


def compute_rolling_counts(changes: DataFrame) -> DataFrame:
    """Count `versions` and `transfers` per location over 24-hour windows that slide every six hours."""
    window = F.window(timestamp_seconds("modified_epoch"), "24 hours", "6 hours")
    return (
        changes.withColumn("window", window)
        .groupBy(
            unix_seconds("window.start").alias("window_start_epoch"), PICKUP_COLUMN
        )
        .agg(
            F.sum("change").alias("versions"),
            sum_if(is_transfer(), "change").alias("transfers"),
        )
    )


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/shelf_arrivals",
        _SCHEMA,
        ["window_start_epoch", PICKUP_COLUMN],
    )
