"""Bin packing for items with small integer sizes."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from holdlog.operators.joins import join_by_key
from holdlog.operators.timeline import Timeline
from holdlog.storage.workspace import materialize

_PLACEMENT_SCHEMA = (
    "size bigint, first_item bigint, end_item bigint, per_bin bigint, first_bin bigint"
)


def pack_bins(items: DataFrame, capacity: int) -> DataFrame:
    """Assign each `item` to a numbered `bin`, using few bins and keeping each bin's total `size` within `capacity`.

    Runs first-fit decreasing on the item counts per size; there are at most `capacity` distinct sizes.
    Each item's bin is then derived from its index among the items of the same size.
    """
    items = materialize(items)
    size_counts = Counter(dict(items.groupBy("size").count().collect()))
    if not all(1 <= size <= capacity for size in size_counts):
        raise ValueError(f"sizes must be from 1 to {capacity}")
    placements = items.sparkSession.createDataFrame(
        list(_first_fit(size_counts, capacity)), _PLACEMENT_SCHEMA
    )
    numbered = Timeline(items, ["size"], ["item"]).with_total_before(
        items, "item_no", lit(1)
    )
    item_no = col("item_no")
    is_in_range = (item_no >= col("first_item")) & (item_no < col("end_item"))
    assigned = join_by_key(numbered, placements, ["size"], "inner", is_in_range)
    bin_no = col("first_bin") + floor((item_no - col("first_item")) / col("per_bin"))
    return assigned.select("item", bin_no.alias("bin"))


def _first_fit(
    size_counts: Counter[int], capacity: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield `_PLACEMENT_SCHEMA` rows, repeating each packing pattern while enough items remain."""
    remaining, first_bin = size_counts.copy(), 0
    while remaining:
        free_capacity, pattern = capacity, Counter()
        for size in sorted(remaining, reverse=True):
            pattern[size] = min(remaining[size], free_capacity // size)
            free_capacity -= size * pattern[size]
        pattern = +pattern
        num_bins = min(remaining[size] // per_bin for size, per_bin in pattern.items())
        for size, per_bin in pattern.items():
            first_item = size_counts[size] - remaining[size]
            yield size, first_item, first_item + num_bins * per_bin, per_bin, first_bin
            remaining[size] -= num_bins * per_bin
        remaining, first_bin = +remaining, first_bin + num_bins
