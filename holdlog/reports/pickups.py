"""Workload reports for each pickup location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
    weekday,
    when,
    year,
)

from holdlog.functions.clock import local_date, local_hour
from holdlog.functions.numbers import sum_if
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import (
    keep_first_per_key,
    latest_versions,
    timestamped_versions,
    filter_not_null,
)
from holdlog.storage.workspace import checkpoint

# 2^14 registers give a standard error of 0.8%, in at most 8 KB per sketch.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def count_arrivals_by_hour(history: DataFrame, zone: str) -> DataFrame:
    """Count first arrivals of holds by pickup location, local weekday and hour."""
    modified_epoch = col("modified_epoch")
    return (
        keep_first_per_key(
            timestamped_versions(history), ["hold_id"], "modified_epoch", "hash_row"
        )
        .groupBy(
            PICKUP_COLUMN,
            (weekday(local_date(modified_epoch, zone)) + 1).alias("iso_weekday"),
            local_hour(modified_epoch, zone).alias("local_hour"),
        )
        .agg(count("*").alias("arrivals"))
        .withColumn(
            "share",
            col("arrivals") / F.sum("arrivals").over(Window.partitionBy(PICKUP_COLUMN)),
        )
    )


def detect_volume_anomalies(
    history: DataFrame, zone: str, lookback_weeks: int = 8, z_threshold: int = 3
) -> DataFrame:
    """Return the days on which a location logged an unusually high or low number of versions.

    The baseline is the mean for the same weekday over the previous `lookback_weeks` weeks. Counts are
    assumed to be approximately Poisson, with variance equal to the mean plus one.
    """
    daily_counts = checkpoint(
        filter_not_null(history, "modified_epoch", PICKUP_COLUMN)
        .groupBy(PICKUP_COLUMN, local_date(col("modified_epoch"), zone).alias("day"))
        .agg(count("*").alias("logged"))
    )
    first_day = daily_counts.agg(date_add(F.min("day"), 7 * lookback_weeks)).scalar()
    last_day = daily_counts.agg(F.max("day")).scalar()
    is_same_day = col("weeks_later") == 0
    residual = col("versions") - col("expected")
    # Explode each count to its own day and to the later days whose baseline includes it. A day with
    # no rows has an actual and expected count of 0, so it can be skipped.
    return (
        daily_counts.withColumn(
            "weeks_later", explode(sequence(lit(0), lit(lookback_weeks)))
        )
        .groupBy(
            PICKUP_COLUMN, date_add("day", 7 * col("weeks_later")).alias("local_date")
        )
        .agg(
            sum_if(is_same_day, "logged").alias("versions"),
            (sum_if(~is_same_day, "logged") / lookback_weeks).alias("expected"),
        )
        .where(col("local_date").between(first_day, last_day))
        .where(residual * residual > z_threshold**2 * (col("expected") + 1))
        .withColumn("direction", when(residual > 0, "high").otherwise("low"))
    )


def compute_interlibrary_share(history: DataFrame, zone: str) -> DataFrame:
    """Compute the share of interlibrary loans and consortium requests in filled holds by month and location."""
    is_interlibrary_loan = col("is_ill") == 1
    is_consortium = col("is_ir") == 1
    return (
        latest_versions(history)
        .groupBy(
            trunc(local_date(col("modified_epoch"), zone), "month").alias(
                "month_start"
            ),
            PICKUP_COLUMN,
        )
        .agg(
            count("*").alias("versions"),
            count_if(is_interlibrary_loan).alias("ill_versions"),
            count_if(is_consortium).alias("ir_versions"),
            count_if(col("is_ir_converted_request") == 1).alias("converted_versions"),
            count_distinct("ir_pickup_location_code").alias("other_libraries"),
            (count_if(is_interlibrary_loan | is_consortium) / count("*")).alias(
                "outside_share"
            ),
        )
    )


def estimate_distinct_counts(history: DataFrame, zone: str) -> DataFrame:
    """Estimate distinct patrons and records per location, by month and overall (period 'all').

    The history is read once into monthly HyperLogLog sketches, which are merged for the total.
    """
    month = trunc(local_date(col("modified_epoch"), zone), "month")
    id_columns = {"patrons": "patron_record_id", "records": "record_id"}
    sketches = [
        hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in id_columns.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns
    ]
    periods = array(
        format_string("%04d-%02d", year("month"), F.month("month")), lit("all")
    )
    return (
        filter_not_null(history, "modified_epoch", PICKUP_COLUMN)
        .groupBy(PICKUP_COLUMN, month.alias("month"))
        .agg(count("*").alias("versions"), *sketches)
        .withColumn("period", explode(periods))
        .groupBy(PICKUP_COLUMN, "period")
        .agg(F.sum("versions").alias("versions"), *estimates)
    )


def estimate_wait_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile wait time in seconds for each location."""
    wait_seconds = col("modified_epoch") - col("placed_epoch")
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    quantiles = percentile_approx(
        wait_seconds, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_not_null(latest_versions(history), "placed_epoch")
        .groupBy(PICKUP_COLUMN)
        .agg(
            count("*").alias("versions"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_frequent_patrons(
    history: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Return the (patron, location) pairs that account for at least 1 / `support_denominator` of all versions.

    The counts are exact: partial aggregation combines rows for hot keys before the shuffle.
    """
    versions = filter_not_null(history, "patron_record_id", PICKUP_COLUMN)
    return (
        versions.groupBy("patron_record_id", PICKUP_COLUMN)
        .agg(count("*").alias("estimated_versions"))
        .withColumn("total_versions", versions.agg(count("*")).scalar())
        .where(col("estimated_versions") * support_denominator >= col("total_versions"))
    )
