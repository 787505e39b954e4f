"""Compute exact percentiles without collecting all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from holdlog.functions.numbers import sum_if


def summarize(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Summarize an integer column per key: `present` (non-null) and `missing` (null) counts, `min`,
    `median`, `p90`, `max` and `mean`.

    Percentiles use the nearest-rank method. They are computed from a histogram, so each window
    partition has only one row per distinct value.
    """
    histogram = df.groupBy(*keys, value.alias("value")).agg(count("*").alias("times"))
    is_present = col("value").isNotNull()
    non_null_count = F.sum(when(is_present, col("times")))
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": non_null_count.over(cumulative_window),
            "total": non_null_count.over(total_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, col("value")))

    exact_sum = F.sum(col("value").cast("decimal(19,0)") * col("times"))
    return cumulative.groupBy(*keys).agg(
        sum_if(is_present, "times").alias("present"),
        sum_if(~is_present, "times").alias("missing"),
        F.min("value").alias("min"),
        percentile(50).alias("median"),
        percentile(90).alias("p90"),
        F.max("value").alias("max"),
        (exact_sum.cast("double") / non_null_count).alias("mean"),
    )
