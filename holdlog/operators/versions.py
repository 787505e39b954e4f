"""Filtering and deduplication of logged hold versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from holdlog.operators.joins import find_hot_keys_if_large, join_by_key


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def timestamped_versions(history: DataFrame) -> DataFrame:
    """Return versions with both a hold ID and a timestamp, which are needed to order a hold's history."""
    return filter_not_null(history, "hold_id", "modified_epoch")


def latest_versions(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the versions with the latest timestamp per hold and `extra_keys`, including ties."""
    return keep_max_per_key(
        timestamped_versions(history), ["hold_id", *extra_keys], "modified_epoch"
    )


def keep_max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep rows with the per-key maximum of a non-null `column`, including ties. Null is a valid key.

    A window needs only one shuffle, but it sends all tied rows of a key to one task. Hot keys are
    therefore handled separately: an aggregation reduces them before the shuffle, and a join
    distributes their rows across tasks.
    """
    is_hot = find_hot_keys_if_large(df, keys)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(column)))
    non_hot_df = df if is_hot is None else df.where(~is_hot)
    top_ranked_df = (
        non_hot_df.withColumn("_place", rank).where(col("_place") == 1).drop("_place")
    )
    if is_hot is None:
        return top_ranked_df
    hot_df = df.where(is_hot)
    max_df = hot_df.groupBy(*keys).agg(F.max(column).alias("_greatest"))
    is_max = col(column) >= col("_greatest")
    return top_ranked_df.unionByName(
        join_by_key(hot_df, max_df, keys, "left_semi", is_max, typical_rows=df)
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given sort order.

    Spark optimizes this filter into a window group limit that also runs before the shuffle, so each
    task shuffles only one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
