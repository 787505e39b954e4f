"""Detect hot keys that cause data skew.

Adaptive query execution does not detect them reliably: it measures compressed bytes, and a hot
key's rows are often so similar that they compress to almost nothing. The key columns are sampled
instead. Sampling affects only how work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, xxhash64

SAMPLE_FRACTION = 0.01
MIN_SAMPLES = 10


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more rows than an average shuffle partition, or None if there are none.

    Eagerly runs a Spark job. It collects fewer keys than there are shuffle partitions.
    """
    key_hash = xxhash64(struct(*keys))
    # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    samples_per_partition = counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(rows)
    hot_keys = counts.where(
        col("count") > greatest(samples_per_partition, lit(MIN_SAMPLES))
    ).collect()
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
