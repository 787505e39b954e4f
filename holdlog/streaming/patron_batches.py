"""Sessionize a stream of versions into batches of holds per patron and pickup location.

Time is bucketed into slots as wide as the session gap, so all arrivals in a slot belong to one patron
batch. Sessionization then runs on slots instead of individual arrivals, which limits skew: even a patron
with a huge number of holds contributes only six rows per day to a window partition.

An existing batch is updated incrementally, however long it has been open: only the incoming holds are
looked up in its earlier arrivals. It is fully recomputed only when a late row merges it with another batch
or one of its versions is retracted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from holdlog.functions.clock import SECONDS_PER_HOUR, time_bucket
from holdlog.operators.joins import join_by_key, lower_bound_predicate
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import filter_not_null
from holdlog.schemas import BIGINT, HISTORY, build_schema, select_fields
from holdlog.storage.keyed import KeyedTable
from holdlog.storage.table import Table
from holdlog.storage.workspace import materialize
from holdlog.streaming.runner import FIVE_MINUTES, read_changes, start_batch_query

GAP_SECONDS = 4 * SECONDS_PER_HOUR

INPUT = select_fields(
    HISTORY, "patron_record_id", PICKUP_COLUMN, "modified_epoch", "hold_id"
)

_SHELF = ("patron_record_id", PICKUP_COLUMN)
_BATCH = (*_SHELF, "batch_no")
_BATCHES = build_schema(
    select_fields(HISTORY, *_SHELF),
    first_epoch=BIGINT,
    last_epoch=BIGINT,
    versions=BIGINT,
    distinct_holds=BIGINT,
)


def start(
    spark: SparkSession,
    inbox: str,
    folder: str,
    interval_seconds: int | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that creates, extends, merges or splits patron batches as versions arrive in `inbox`."""
    arrivals = Table(
        spark, f"{folder}/arrivals", build_schema(INPUT, slot=BIGINT, change=BIGINT)
    )
    batches = _open_table(spark, folder)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        arrivals.append_batch(
            _compute_net_changes(
                changes.withColumn("slot", time_bucket("modified_epoch", GAP_SECONDS))
            ),
            batch_id,
        )
        incoming = arrivals.read_last_write()
        prior_arrivals = arrivals.read(before=batch_id)
        within_gap = (
            col("last_epoch")
            >= incoming.agg(F.min("modified_epoch") - GAP_SECONDS).scalar()
        )
        existing_batches = batches.look_up(
            incoming.select(*_SHELF), before=batch_id, key_range=within_gap
        )
        parts = materialize(_find_affected_parts(existing_batches, incoming))
        affected = parts.where(~col("is_new"))
        if not affected.where("needs_recount").isEmpty():
            incoming = materialize(
                _compute_net_changes(
                    incoming.unionByName(
                        _within(prior_arrivals, affected.where("needs_recount"))
                    )
                )
            )
            parts = materialize(
                _find_affected_parts(affected.where(~col("needs_recount")), incoming)
            )
        superseded_keys = affected.select(*_SHELF, "last_epoch")
        upserts = _merge_batch_parts(parts, incoming, prior_arrivals).unionByName(
            superseded_keys, allowMissingColumns=True
        )
        batches.upsert(upserts, batch_id, is_removal=col("versions").isNull())

    valid_changes = filter_not_null(
        read_changes(spark, inbox, INPUT), *_SHELF, "modified_epoch"
    )
    return start_batch_query(valid_changes, process_batch, folder, interval_seconds)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read all patron batches, including those that are still open."""
    return _open_table(spark, folder).read()


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*INPUT.names, "slot")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )


def _find_affected_parts(existing_batches: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the slots with new arrivals and the existing batches they affect, each with its `batch_no`.

    `stored_span` is the time range covered by the existing parts of that batch.
    """
    slots = incoming.groupBy(*_SHELF, "slot").agg(
        F.min("modified_epoch").alias("first_epoch"),
        F.max("modified_epoch").alias("last_epoch"),
        F.sum("change").alias("versions"),
        bool_or(col("change") < 0).alias("retracts"),
        lit(True).alias("is_new"),
    )
    shelf_window = Window.partitionBy(*_SHELF).orderBy("first_epoch", "is_new")
    batch_window = Window.partitionBy(*_BATCH)
    session_end = (
        F.max("last_epoch").over(
            shelf_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + GAP_SECONDS
    )
    is_continuation = col("continues")
    is_existing = ~col("is_new")
    return (
        existing_batches.select(*_BATCHES.names, lit(False).alias("is_new"))
        .unionByName(slots, allowMissingColumns=True)
        .withColumn("continues", (col("first_epoch") <= session_end).eqNullSafe(True))
        .withColumn("batch_no", count_if(~is_continuation).over(shelf_window))
        .withColumn("is_continued", lead(is_continuation).over(shelf_window))
        .where(col("is_new") | is_continuation | col("is_continued"))
        .withColumn(
            "needs_recount",
            (count_if(is_existing).over(batch_window) > 1)
            | bool_or("retracts").over(batch_window),
        )
        .withColumn(
            "stored_span",
            F.max(when(is_existing, struct("first_epoch", "last_epoch"))).over(
                batch_window
            ),
        )
    )


def _within(prior_arrivals: DataFrame, existing_batches: DataFrame) -> DataFrame:
    """Return the prior arrivals that belong to the given batches."""
    slots = sequence(
        time_bucket("first_epoch", GAP_SECONDS), time_bucket("last_epoch", GAP_SECONDS)
    )
    batch_slots = materialize(
        existing_batches.select(*_SHELF, explode(slots).alias("slot"))
    )
    return join_by_key(
        prior_arrivals.where(lower_bound_predicate("slot", batch_slots)),
        batch_slots,
        batch_slots.columns,
        "left_semi",
    )


def _merge_batch_parts(
    parts: DataFrame, incoming: DataFrame, prior_arrivals: DataFrame
) -> DataFrame:
    """Aggregate the parts into batches. Each batch has at most one existing part."""
    slots = parts.where("is_new").select(*_BATCH, "slot", "stored_span.*")
    batched_arrivals = join_by_key(
        filter_not_null(incoming, "hold_id"), slots, [*_SHELF, "slot"], "inner"
    )
    holds = materialize(
        batched_arrivals.select(
            *_BATCH, "hold_id", "first_epoch", "last_epoch"
        ).distinct()
    )
    new_holds = holds.join(
        _repeats(filter_not_null(holds, "first_epoch"), prior_arrivals),
        [*_BATCH, "hold_id"],
        "left_anti",
    )
    return (
        parts.unionByName(
            new_holds.select(*_BATCH, lit(1).alias("distinct_holds")),
            allowMissingColumns=True,
        )
        .groupBy(*_BATCH)
        .agg(
            F.min("first_epoch").alias("first_epoch"),
            F.max("last_epoch").alias("last_epoch"),
            F.sum("versions").alias("versions"),
            zeroifnull(F.sum("distinct_holds")).alias("distinct_holds"),
        )
    )


def _repeats(holds: DataFrame, prior_arrivals: DataFrame) -> DataFrame:
    """Return the incoming holds already counted in their existing batch.

    Hold IDs increase over time, so Parquet data skipping prunes older arrivals.
    """
    batch_starts = holds.withColumnRenamed("first_epoch", "modified_epoch")
    recent = prior_arrivals.where(
        lower_bound_predicate("hold_id", holds)
        & lower_bound_predicate("modified_epoch", batch_starts)
    )
    is_in_batch = col("modified_epoch").between(col("first_epoch"), col("last_epoch"))
    matched = join_by_key(recent, holds, [*_SHELF, "hold_id"], "inner", is_in_batch)
    return (
        matched.groupBy(*_BATCH, "hold_id")
        .agg(F.sum("change").alias("versions"))
        .where(col("versions") > 0)
    )


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/patron_batches", _BATCHES, ["last_epoch", *_SHELF]
    )
