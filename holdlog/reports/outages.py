"""Detect outages of the scheduled refresh using only the history table."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, least, lit, min_by, pmod

from holdlog.functions.clock import SECONDS_PER_HOUR, local_epoch_hour, time_bucket
from holdlog.operators.timeline import Timeline
from holdlog.operators.versions import filter_not_null
from holdlog.storage.workspace import checkpoint, materialize

# The probability of seeing no versions by chance when this many are expected is about 2e-9.
MIN_MISSED_VERSIONS = 20
# Distinguishes outages from holidays: only after an outage does the next run log a large backlog.
MIN_BACKLOG_RATIO = 0.25

_HOURS_PER_WEEK = 168


def detect_likely_outages(
    history: DataFrame, zone: str, min_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return the gaps (see `find_refresh_gaps`) that are likely outages, with their `expected_versions`.

    `expected_versions` sums the average volume by local weekday and hour over the gap's whole hours, so
    quiet nights carry little weight regardless of library size. The backlog must also reach
    `MIN_BACKLOG_RATIO` of the expected volume or the daily average, whichever is smaller.
    """
    modified_epoch = col("modified_epoch")
    runs = materialize(_count_versions_per_run(history))
    by_hour = runs.groupBy(
        pmod(local_epoch_hour(modified_epoch, zone), lit(_HOURS_PER_WEEK))
    ).agg(F.sum("count"))
    hourly_counts, (span_seconds,) = (
        dict(by_hour.collect()),
        runs.agg(F.max(modified_epoch) - F.min(modified_epoch)).first(),
    )
    weeks = max((span_seconds or 0) / (_HOURS_PER_WEEK * SECONDS_PER_HOUR), 1)
    prefix_sums = [
        0,
        *accumulate(hourly_counts.get(hour, 0) for hour in range(_HOURS_PER_WEEK)),
    ]

    def count_versions_before(hour: Column) -> Column:
        within_week = get(
            lit(prefix_sums), pmod(hour, lit(_HOURS_PER_WEEK)).cast("int")
        )
        return floor(hour / _HOURS_PER_WEEK) * prefix_sums[-1] + within_week

    start_hour, end_hour = (
        local_epoch_hour(col(name), zone)
        for name in ("silent_since_epoch", "resumed_epoch")
    )
    expected = col("expected_versions")
    daily_mean = lit(prefix_sums[-1] / weeks / 7)
    return (
        _find_gaps_between_runs(runs, min_seconds)
        .withColumn(
            "expected_versions",
            (count_versions_before(end_hour) - count_versions_before(start_hour + 1))
            / weeks,
        )
        .where(expected >= MIN_MISSED_VERSIONS)
        .where(col("backlog") >= MIN_BACKLOG_RATIO * least(expected, daily_mean))
    )


def find_refresh_gaps(history: DataFrame, min_seconds: int) -> DataFrame:
    """Return gaps of at least `min_seconds` between consecutive run timestamps. `backlog` is the number of
    versions logged by the first run after the gap. Holds that arrived and left within the gap are not captured.
    """
    return _find_gaps_between_runs(_count_versions_per_run(history), min_seconds)


def _count_versions_per_run(history: DataFrame) -> DataFrame:
    return filter_not_null(history, "modified_epoch").groupBy("modified_epoch").count()


def _find_gaps_between_runs(runs: DataFrame, min_seconds: int) -> DataFrame:
    """Find gaps from the first and last run of each `min_seconds` bucket, as no such gap fits inside one."""
    if min_seconds < 1:
        raise ValueError(f"a gap lasts at least 1 second, not {min_seconds}")
    buckets = checkpoint(
        runs.groupBy(time_bucket("modified_epoch", min_seconds).alias("slot")).agg(
            F.min("modified_epoch").alias("resumed_epoch"),
            F.max("modified_epoch").alias("last_epoch"),
            min_by("count", "modified_epoch").alias("backlog"),
        )
    )
    return (
        Timeline(buckets, [], ["slot"])
        .with_previous(buckets, "silent_since_epoch", col("last_epoch"))
        .withColumn("gap_seconds", col("resumed_epoch") - col("silent_since_epoch"))
        .where(col("gap_seconds") >= min_seconds)
        .select("silent_since_epoch", "resumed_epoch", "gap_seconds", "backlog")
    )
