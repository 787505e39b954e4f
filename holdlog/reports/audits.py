"""Data quality checks that validate the reports' assumptions about history, poll and source data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lag,
    lit,
    lpad,
    size,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from holdlog.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_seconds,
    local_date,
    micros_after,
)
from holdlog.functions.holds import row_fingerprint, is_item, is_ready, request_key_text
from holdlog.functions.numbers import sum_if
from holdlog.functions.weeks import iso_year, previous_monday, monday_week, week_label
from holdlog.operators.joins import join_by_key
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.snapshot import GROUP_CODE_COLUMN
from holdlog.operators.versions import timestamped_versions, filter_not_null
from holdlog.sources.dataset import Catalog

_INT32_RANGE = (-(2**31), 2**31 - 1)


def run_history_checks(history: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per check with the number of history rows that fail it."""
    violation_counts = (
        _count_row_violations(history)
        .unionByName(_count_tied_versions(history), allowMissingColumns=True)
        .unionByName(
            _count_orphaned_references(history, records), allowMissingColumns=True
        )
    )
    return (
        violation_counts.agg(
            *(F.sum(name).alias(name) for name in violation_counts.columns)
        )
        .unpivot("total_rows", None, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )


def _count_row_violations(history: DataFrame) -> DataFrame:
    expected_key = request_key_text(col("placed_epoch"), col("hold_id"))
    stored_key = col("local_hold_id").cast("string")
    failure_conditions = {
        "hold_id_null": col("hold_id").isNull(),
        "modified_null": col("modified_epoch").isNull(),
        "not_ready": ~is_ready().eqNullSafe(True),
        "placed_after_modified": col("placed_epoch") > col("modified_epoch"),
        "local_id_mismatch": expected_key.isNotNull()
        & ~stored_key.eqNullSafe(expected_key),
        "bad_hash": ~col("hash_row").rlike(r"\A[0-9a-f]{32}\z"),
    }
    counts = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return history.agg(count("*").alias("total_rows"), *counts)


def _count_tied_versions(history: DataFrame) -> DataFrame:
    version_counts = (
        timestamped_versions(history).groupBy("hold_id", "modified_epoch").count()
    )
    return version_counts.agg(sum_if(col("count") > 1, "count").alias("tied_version"))


def _count_orphaned_references(history: DataFrame, records: DataFrame) -> DataFrame:
    """Count references missing from `records`, aggregating by id first so frequent patrons don't skew the join."""
    checks = {"record_unknown": "record_id", "patron_unknown": "patron_record_id"}
    return (
        history.unpivot([], list(checks.values()), "column", "id")
        .groupBy("column", "id")
        .count()
        .join(records, "id", "left_anti")
        .agg(
            *(
                sum_if(col("column") == column, "count").alias(name)
                for name, column in checks.items()
            )
        )
    )


def run_poll_checks(
    polls: DataFrame, runs: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return one row per run with its completion state and counts for detecting duplicate or late rows."""
    is_late = (
        micros_after(col("received_at"), col("run_epoch"))
        > late_after_seconds * MICROS_PER_SECOND
    )
    metrics = {
        "delivered_rows": F.sum("count"),
        "distinct_holds": count("*"),
        "ready_holds": count_if("is_ready"),
        "late_holds": count_if("is_late"),
    }
    run_metrics = (
        polls.groupBy(
            "run_epoch", "id", is_ready().alias("is_ready"), is_late.alias("is_late")
        )
        .count()
        .groupBy("run_epoch")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    state = when(col("finished_epoch").isNull(), "broken").otherwise("finished")
    return run_metrics.join(
        runs.withColumn("run_state", state), "run_epoch", "full"
    ).select(
        "run_epoch",
        coalesce("run_state", lit("unlogged")).alias("run_state"),
        *(zeroifnull(name).alias(name) for name in metrics),
        (col("run_epoch") - lag("run_epoch").over(Window.orderBy("run_epoch"))).alias(
            "gap_seconds"
        ),
        (col("finished_epoch") - col("run_epoch")).alias("duration_seconds"),
    )


def find_invalid_ready_holds(
    holds: DataFrame, catalog: Catalog, locations: DataFrame
) -> DataFrame:
    """Return ready holds that a refresh would drop (`is_dropped`) or log with incomplete data, with `reasons`."""
    lookups = {
        "has_record": catalog.records.select(
            col("id").alias("record_id"), "record_type_code"
        ),
        "has_patron": catalog.records.select(col("id").alias("patron_record_id")),
        "has_item": catalog.items.select("record_id", GROUP_CODE_COLUMN),
        "has_group": _get_distinct_codes(catalog.groups, GROUP_CODE_COLUMN),
        "has_pickup": _get_distinct_codes(locations, PICKUP_COLUMN),
    }
    flagged_holds = ready_holds = holds.where(is_ready())
    for flag, lookup in lookups.items():
        join_key = lookup.columns[0]
        typical_rows = ready_holds if join_key in ready_holds.columns else flagged_holds
        flagged_holds = join_by_key(
            flagged_holds,
            lookup.withColumn(flag, lit(True)),
            [join_key],
            "left",
            typical_rows=typical_rows,
        )
    flagged_holds = flagged_holds.fillna(False, list(lookups))
    failure_conditions = {
        "record_missing": ~col("has_record"),
        "patron_missing": ~col("has_patron"),
        "not_an_item": col("has_record") & ~is_item().eqNullSafe(True),
        "item_missing": is_item() & ~col("has_item"),
        "group_unknown": is_item() & col("has_item") & ~col("has_group"),
        "pickup_unknown": ~col("has_pickup"),
        "placed_missing": col("placed_gmt").isNull(),
        "epoch_overflow": _overflows_int32("placed_gmt")
        | _overflows_int32("expires_gmt"),
    }
    reasons = array_compact(
        array(
            *(
                when(condition, reason)
                for reason, condition in failure_conditions.items()
            )
        )
    )
    is_dropped = (
        failure_conditions["record_missing"] | failure_conditions["patron_missing"]
    )
    holds_with_reasons = flagged_holds.select(
        *holds.columns, reasons.alias("reasons"), is_dropped.alias("is_dropped")
    )
    return holds_with_reasons.where(size("reasons") > 0)


def _get_distinct_codes(df: DataFrame, output_column: str) -> DataFrame:
    return (
        filter_not_null(df, "code").select(col("code").alias(output_column)).distinct()
    )


def _overflows_int32(timestamp_column: str) -> Column:
    return ~epoch_seconds(col(timestamp_column)).between(*_INT32_RANGE)


def unlogged_item_changes(
    holds: DataFrame, records: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Find ready holds whose item location or check-in group has changed since they were logged.

    The fingerprint only covers hold columns, so a refresh never captures these changes.
    """
    live_items = items.join(
        records.where(is_item()), col("id") == col("record_id"), "left_semi"
    ).select(
        "record_id",
        col("location_code").alias("live_location_code"),
        col(GROUP_CODE_COLUMN).alias("live_group_code"),
    )
    logged_versions = history.select(
        "hash_row",
        "modified_epoch",
        col("item_location_code").alias("logged_location_code"),
        col(GROUP_CODE_COLUMN).alias("logged_group_code"),
    )
    location_columns = ("logged_location_code", "live_location_code")
    group_code_columns = ("logged_group_code", "live_group_code")
    return (
        holds.where(is_ready())
        .select(
            row_fingerprint().alias("hash_row"), col("id").alias("hold_id"), "record_id"
        )
        .join(logged_versions, "hash_row")
        .transform(join_by_key, live_items, ["record_id"], "inner", typical_rows=holds)
        .where(~(equal_null(*location_columns) & equal_null(*group_code_columns)))
        .select(
            "hold_id",
            "record_id",
            "modified_epoch",
            *location_columns,
            *group_code_columns,
        )
    )


def compare_week_labels(history: DataFrame, zone: str) -> DataFrame:
    """Return each logged date's Monday-based and ISO week numbers, and the label of a weekly export run that day."""
    date = col("local_date")
    monday = previous_monday(date)
    return (
        filter_not_null(history, "modified_epoch")
        .groupBy(local_date(col("modified_epoch"), zone).alias("local_date"))
        .agg(count("*").alias("versions"))
        .withColumns(
            {
                "monday_week": lpad(monday_week(date).cast("string"), 2, "0"),
                "iso_year": iso_year(date),
                "iso_week": weekofyear(date),
                "weeks_differ": monday_week(date) != weekofyear(date),
                "last_monday": monday,
                "file_label": week_label(year(monday), weekofyear(monday)),
            }
        )
    )
