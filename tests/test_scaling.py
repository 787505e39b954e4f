"""Scalability tests for skew handling, column pruning, predicate pushdown and shuffle avoidance."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    equal_null,
    floor,
    lit,
    nullif,
    sign,
    spark_partition_id,
    when,
)

from holdlog.operators.joins import join_by_key
from holdlog.operators.snapshot import (
    prune_catalog,
    ready_versions,
    filter_new_versions,
)
from holdlog.operators.versions import latest_versions
from holdlog.plans import holds, refresh, routes, shelves
from holdlog.sources.dataset import Dataset
from holdlog.storage.workspace import materialize
from tests.compare import assert_rows_equal, get_physical_plan

NUM_ROWS = 60_000


@pytest.fixture
def unaided(configure):
    """Disable automatic broadcast joins and AQE so Spark does not mitigate skew itself."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
        }
    )


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(0, NUM_ROWS, numPartitions=24).withColumn("key", key)


def get_max_partition_share(df):
    partition_sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def find_table_scans(table, df):
    return re.findall(
        rf"Location: [^\n]*/{table}\.parquet\].*?ReadSchema: [^\n]*",
        get_physical_plan(df),
        re.DOTALL,
    )


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_distributes_hot_key_across_partitions(spark, unaided, hot_key, how):
    left_df = make_skewed_df(spark, hot_key)
    right_df = spark.range(NUM_ROWS).select(
        nullif(floor(col("id") / 2), lit(0)).alias("key"), col("id").alias("n")
    )
    joined_df = join_by_key(left_df, right_df, ["key"], how)
    expected_df = left_df.join(
        right_df.withColumnRenamed("key", "same_key"),
        equal_null("key", "same_key"),
        how,
    )
    assert_rows_equal(joined_df, expected_df.drop("same_key").collect())
    assert get_max_partition_share(joined_df) < 0.15


def test_latest_versions_distributes_hot_key_ties_across_partitions(spark, unaided):
    history_df = make_skewed_df(spark, 7).select(
        col("key").alias("hold_id"), sign("id").alias("modified_epoch")
    )
    latest_df = latest_versions(history_df)
    assert latest_df.count() == NUM_ROWS - 1
    assert get_max_partition_share(latest_df) < 0.15


@pytest.mark.parametrize(
    "query",
    [refresh.ready_snapshot, routes.route_counts_week, holds.group_name_enrichment],
)
def test_query_respects_broadcast_threshold(spark, unaided, odd_dir, query):
    assert "Broadcast" not in get_physical_plan(query(spark, odd_dir))


def test_weekly_report_prunes_columns_and_pushes_down_week_filter(spark, sample_dir):
    scans = find_table_scans(
        "hold_history", routes.route_counts_iso_week(spark, sample_dir)
    )
    assert all("GreaterThanOrEqual(modified_epoch" in scan for scan in scans)
    columns = {
        name for scan in scans for name in re.findall(r"(\w+):(?:bigint|string)", scan)
    }
    assert columns == {
        "hold_id",
        "modified_epoch",
        "s_location_code",
        "pickup_location_code",
    }


def unseen_in_sample(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    return filter_new_versions(ready_versions(dataset.holds, lit(0)), dataset.history)


@pytest.mark.parametrize(
    ("query", "table"),
    [(unseen_in_sample, "holds"), (shelves.shelf_stays, "hold_polls")],
)
def test_ready_status_filter_is_pushed_down(spark, sample_dir, query, table):
    scans = find_table_scans(table, query(spark, sample_dir))
    assert scans and all("In(status, [b,i,j])" in scan for scan in scans)


def test_small_refresh_scans_only_hash_column_of_history(spark, sample_dir):
    new_versions_df = unseen_in_sample(spark, sample_dir)
    (scan,) = find_table_scans("hold_history", new_versions_df)
    assert scan.endswith("struct<hash_row:string>")
    assert "hashpartitioning(hash_row" not in get_physical_plan(new_versions_df)


def test_small_batch_prunes_large_catalog_tables_without_shuffle(
    spark, configure, large_sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    dataset = Dataset(spark, large_sample_dir)
    pruned_catalog = prune_catalog(
        dataset.catalog, materialize(ready_versions(dataset.holds, lit(0)).limit(20))
    )
    for df in (pruned_catalog.records, pruned_catalog.items):
        assert 0 < len(df.collect()) <= 40
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(df)
        assert "SortMergeJoin" not in get_physical_plan(df)


def test_latest_versions_uses_one_scan_and_one_shuffle_without_hot_keys(
    spark, unaided, sample_dir
):
    latest_df = latest_versions(Dataset(spark, sample_dir).history)
    assert len(find_table_scans("hold_history", latest_df)) == 1
    assert get_physical_plan(latest_df).count("hashpartitioning(") == 1
