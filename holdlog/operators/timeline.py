"""Skew-tolerant window aggregations over each key's preceding rows.

A window partitioned by key sorts all of that key's rows in one task. To avoid this, each hot key is
split into range buckets of roughly equal size (the `stretch` column) using sampled boundaries. The
window runs per bucket, and one carry-forward row per bucket holds the aggregate of the earlier
buckets. Sampling only affects partitioning, never the result. Without hot keys, a plain window is used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from holdlog.operators.hot_keys import find_hot_keys, get_shuffle_partitions
from holdlog.storage.workspace import checkpoint

VERSION_ORDER = ("modified_epoch", "hash_row")
MIN_STRETCH_ROWS = 1_000

_SAMPLES_PER_STRETCH = 20
_STRETCHES_PER_TASK = 4

# Caps the sample size, the boundary list sent to every task and the number of carry-forward rows.
_MAX_STRETCHES = 10_000


class Timeline:
    """A per-key row ordering for window aggregations. The `order` columns must be unique within a key.

    Bucket boundaries are sampled from `typical_rows`, which should be cheap to scan and have a
    distribution similar to the DataFrames passed to the methods.
    """

    def __init__(
        self,
        typical_rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = VERSION_ORDER,
    ) -> None:
        self.keys = keys
        self.order = order
        self.cut_count = 0
        self._is_hot = find_hot_keys(typical_rows, keys)
        if self._is_hot is not None:
            self._cuts = checkpoint(self._sample_cuts(typical_rows.where(self._is_hot)))
            self.cut_count = self._cuts.count()

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column `name` with the last non-null `value` in the key's preceding rows, if any."""
        sort_key = when(col(name).isNotNull(), struct(*self.order))
        return self._look_back(
            rows.withColumn(name, value), name, _last_non_null, max_by(name, sort_key)
        )

    def with_total_before(
        self, rows: DataFrame, name: str, amount: Column
    ) -> DataFrame:
        """Add column `name` with the running sum of `amount` over the key's preceding rows (0 for the first row)."""
        totals_df = self._look_back(
            rows.withColumn(name, amount), name, F.sum, F.sum(name)
        )
        return totals_df.withColumn(name, zeroifnull(name))

    def with_stretch(self, rows: DataFrame) -> DataFrame:
        """Add the bucket index `stretch`, which increases in row order for hot keys and is 0 for other keys."""
        rows = rows.withColumn("stretch", lit(0))
        if not self.cut_count:
            return rows
        boundaries = self._cuts.agg(sort_array(collect_list("cut"))).scalar()
        sort_key = when(self._is_hot, struct(*self.keys, *self.order))
        bucketed_df = rows.withColumns({"_cuts": boundaries, "_position": sort_key})
        # Binary search for the number of boundaries at or before each row.
        for power in reversed(range(self.cut_count.bit_length())):
            candidate = col("stretch") + 2**power
            reaches_boundary = col("_position") >= get("_cuts", candidate - 1)
            bucketed_df = bucketed_df.withColumn(
                "stretch", when(reaches_boundary, candidate).otherwise(col("stretch"))
            )
        return bucketed_df.drop("_cuts", "_position")

    def _look_back(
        self,
        rows: DataFrame,
        name: str,
        agg_func: Callable[[str], Column],
        bucket_agg: Column,
    ) -> DataFrame:
        if not self.cut_count:
            return rows.withColumn(
                name, agg_func(name).over(_preceding_rows_window(self.keys, self.order))
            )
        bucketed_df = self.with_stretch(rows).withColumn("_is_own", lit(True))
        carry_forward_df = (
            bucketed_df.where(self._is_hot)
            .groupBy(*self.keys, "stretch")
            .agg(bucket_agg.alias(name))
            .withColumn(
                name,
                agg_func(name).over(_preceding_rows_window(self.keys, ["stretch"])),
            )
            .withColumn("_is_own", lit(False))
        )
        bucket_window = _preceding_rows_window(
            [*self.keys, "stretch"], ["_is_own", *self.order]
        )
        return (
            bucketed_df.unionByName(carry_forward_df, allowMissingColumns=True)
            .withColumn(name, agg_func(name).over(bucket_window))
            .where("_is_own")
            .select(*rows.columns)
        )

    def _sample_cuts(self, rows: DataFrame) -> DataFrame:
        num_buckets = min(
            get_shuffle_partitions(rows) * _STRETCHES_PER_TASK, _MAX_STRETCHES
        )
        rows_per_bucket = max(MIN_STRETCH_ROWS, rows.count() / num_buckets)
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return (
            rows.select(*self.keys, *self.order)
            .sample(fraction=_SAMPLES_PER_STRETCH / rows_per_bucket, seed=0)
            .withColumn("_ends_stretch", row_number % _SAMPLES_PER_STRETCH == 0)
            .where("_ends_stretch")
            .select(struct(*self.keys, *self.order).alias("cut"))
        )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(column: str) -> Column:
    return last(column, ignorenulls=True)
