"""Skew-aware joins.

A side within Spark's broadcast threshold is broadcast, which makes skew harmless. Above the threshold,
hot keys are salted and their few matching rows on the other side are replicated for each salt value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from holdlog.operators.hot_keys import find_hot_keys, get_shuffle_partitions


def join_by_key(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Join on null-safe equality of `keys` and any extra `conditions`. Join keys appear once in the output.

    `other` should have few rows per key, and `how` must be 'inner' or a left join type. If `rows` is expensive
    to compute, pass `typical_rows` with a similar key distribution to be sampled instead.
    """
    typical_rows = rows if typical_rows is None else typical_rows
    is_hot_key = (
        None if is_broadcastable(other) else find_hot_keys_if_large(typical_rows, keys)
    )
    if is_hot_key is not None:
        num_salts = when(is_hot_key, get_shuffle_partitions(rows)).otherwise(1)
        # Derive the salt from the partition id so that a retried task assigns the same value.
        rows = rows.withColumn("_lane", spark_partition_id() % num_salts)
        other = other.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
        keys = [*keys, "_lane"]
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(
        other.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    ).drop("_lane", *aliases.values())


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in `keys`, joining on all columns of `keys`."""
    return join_by_key(rows, keys.distinct(), keys.columns, "left_semi")


def lower_bound_predicate(column: str, rows: DataFrame) -> Column:
    """Return a predicate that `column` is at least its minimum in `rows`, for Parquet row group pruning.

    The minimum is collected eagerly, because a subquery that Spark merges with another is not pushed down to the scan.
    """
    (min_value,) = rows.agg(F.min(column).cast("string")).first()
    return col(column) >= lit(min_value).cast(rows.schema[column].dataType)


def find_hot_keys_if_large(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Like `find_hot_keys`, but skip sampling and return None if `rows` is small enough for a single task."""
    return None if is_broadcastable(rows) else find_hot_keys(rows, keys)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within Spark's auto-broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().analyzed().stats().sizeInBytes() <= threshold
