"""Queries for the delivery network between locations."""

from pyspark.sql import DataFrame, SparkSession

from holdlog.reports import network
from holdlog.sources.dataset import Dataset


def location_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holds that each location sends, receives and fills locally."""
    data = Dataset(spark, data_dir)
    return network.compute_flow_balance(data.history, data.locations)


def top_sources_per_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three source locations for each pickup location by transfer count."""
    return network.get_top_sources(Dataset(spark, data_dir).history)


def location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank to estimate where items accumulate over time."""
    return network.location_rank(Dataset(spark, data_dir).history)


def delivery_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path hop counts between locations along the busiest routes."""
    return network.compute_delivery_hops(Dataset(spark, data_dir).history)


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into zones by connecting each one to its top transfer partner."""
    return network.compute_delivery_zones(Dataset(spark, data_dir).history)
