"""Transit time of each hold's first trip to the pickup shelf, computed from a stream of polls.

The state is one row per hold that was ever in transit. Observations of ready holds are only appended to a log.
When late data moves a departure earlier, only the observations after that departure are reread.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, least, lit
from pyspark.sql.streaming import StreamingQuery

from holdlog.functions.holds import IN_TRANSIT_STATUS, is_ready
from holdlog.operators.joins import join_by_key
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import keep_first_per_key
from holdlog.schemas import BIGINT, POLLS, STRING, build_schema, select_fields
from holdlog.storage.keyed import KeyedTable
from holdlog.storage.table import Table
from holdlog.storage.workspace import materialize
from holdlog.streaming.runner import FIVE_MINUTES, read_inbox, start_batch_query

INPUT = select_fields(POLLS, "run_epoch", "id", "status", PICKUP_COLUMN)

_SIGHTINGS = build_schema(
    hold_id=BIGINT, run_epoch=BIGINT, status=STRING, pickup_location_code=STRING
)
_TRIPS = build_schema(
    hold_id=BIGINT,
    departed_epoch=BIGINT,
    pickup_location_code=STRING,
    arrived_epoch=BIGINT,
)


def start(
    spark: SparkSession,
    inbox: str,
    folder: str,
    interval_seconds: int | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that matches departures to arrivals in the polls streamed from `inbox`."""
    observation_log = Table(spark, f"{folder}/sightings", _SIGHTINGS)
    trips = _open_table(spark, folder)

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        observation_log.append_batch(polls.withColumnRenamed("id", "hold_id"), batch_id)
        observations = observation_log.read_last_write()
        departures = materialize(
            _get_first_departures(
                trips.look_up(observations.select("hold_id"), before=batch_id),
                observations,
            )
        )
        (min_new_departure,) = (
            departures.where("is_new").agg(F.min("departed_epoch")).first()
        )
        if min_new_departure is not None:
            # Unless there is late data, predicate pushdown on this bound skips every Parquet file.
            observations = observations.union(
                observation_log.read(before=batch_id).where(
                    col("run_epoch") > min_new_departure
                )
            )
        trips.upsert(
            _find_changed_trips(departures, observations.where(is_ready())), batch_id
        )

    polls = read_inbox(spark, inbox, INPUT).where(
        (col("status") == IN_TRANSIT_STATUS) | is_ready()
    )
    return start_batch_query(polls, process_batch, folder, interval_seconds)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recorded trips; `arrived_epoch` and `transit_seconds` are null while a hold is in transit."""
    return (
        _open_table(spark, folder)
        .read()
        .withColumn("transit_seconds", col("arrived_epoch") - col("departed_epoch"))
    )


def _get_first_departures(
    stored_trips: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each hold's earliest departure, flagged `is_new` if it predates the stored one or none is stored."""
    in_transit = observations.where(col("status") == IN_TRANSIT_STATUS)
    candidates = in_transit.select(
        "hold_id",
        col("run_epoch").alias("departed_epoch"),
        PICKUP_COLUMN,
        lit(True).alias("is_new"),
    )
    combined = stored_trips.withColumn("is_new", lit(False)).unionByName(
        candidates, allowMissingColumns=True
    )
    return keep_first_per_key(combined, ["hold_id"], "departed_epoch", "is_new")


def _find_changed_trips(departures: DataFrame, ready_polls: DataFrame) -> DataFrame:
    is_after_departure = col("run_epoch") > col("departed_epoch")
    candidates = join_by_key(
        ready_polls.select("hold_id", "run_epoch"),
        departures,
        ["hold_id"],
        "inner",
        is_after_departure,
    )
    arrivals = candidates.groupBy("hold_id").agg(
        F.min("run_epoch").alias("first_ready")
    )
    earliest_arrival = least("arrived_epoch", "first_ready")
    return (
        departures.join(arrivals, "hold_id", "left")
        .where(col("is_new") | ~equal_null(earliest_arrival, "arrived_epoch"))
        .withColumn("arrived_epoch", earliest_arrival)
    )


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/transit_times", _TRIPS, ["hold_id"])
