"""Graph analysis of the delivery network between locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from holdlog.functions.numbers import sum_if
from holdlog.operators import graph
from holdlog.operators.locations import with_location_name
from holdlog.operators.routes import (
    PICKUP_COLUMN,
    SOURCE_COLUMN,
    unpivot_route_endpoints,
    transfer_counts,
)
from holdlog.operators.versions import filter_not_null
from holdlog.storage.workspace import materialize


def compute_flow_balance(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the holds each location sends, receives and fills locally, and compute its net inflow."""
    is_pickup = col("code_role") == "pickup"
    is_transfer = col("other_code") != col("code")
    flows = {
        "sent": ~is_pickup & is_transfer,
        "received": is_pickup & is_transfer,
        "filled_locally": is_pickup & ~is_transfer,
        "unknown_source": is_pickup & col("other_code").isNull(),
    }
    balance = (
        filter_not_null(unpivot_route_endpoints(history), "code")
        .where(is_pickup | col("other_code").isNotNull())
        .groupBy("code")
        .agg(
            *(
                sum_if(condition, "versions").alias(name)
                for name, condition in flows.items()
            )
        )
    )
    net_inflow = (col("received") - col("sent")).alias("net_inflow")
    return with_location_name(balance, locations, "code", "name").select(
        "code", "name", *flows, net_inflow
    )


def get_top_sources(history: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top sources for each pickup location, with their share of its inbound transfers."""
    transfers = materialize(transfer_counts(history))
    reversed_edges = transfers.withColumnsRenamed(
        {PICKUP_COLUMN: "src", SOURCE_COLUMN: "dst", "counted": "weight"}
    )
    totals = reversed_edges.groupBy("src").agg(F.sum("weight").alias("total"))
    return (
        graph.top_edges_by_weight(reversed_edges, limit)
        .join(totals, "src")
        .select(
            col("src").alias(PICKUP_COLUMN),
            col("place").alias("source_rank"),
            col("dst").alias(SOURCE_COLUMN),
            col("weight").alias("counted"),
            (col("weight") / col("total")).alias("share"),
        )
    )


def location_rank(history: DataFrame) -> DataFrame:
    """Compute PageRank on the transfer graph to identify candidate sorting hubs."""
    return graph.page_rank(_build_transfer_graph(history)).select(
        col("node").alias("code"),
        "score",
        col("weight_in").alias("transfers_in"),
        col("weight_out").alias("transfers_out"),
    )


def compute_delivery_hops(
    history: DataFrame, routes_per_location: int = 3
) -> DataFrame:
    """Compute the minimum hops between locations if vans serve only each location's busiest routes."""
    top_routes = graph.top_edges_by_weight(
        _build_transfer_graph(history), routes_per_location
    )
    column_mapping = {"src": "from_code", "dst": "to_code", "first_stop": "next_code"}
    return graph.shortest_paths(top_routes).withColumnsRenamed(column_mapping)


def compute_delivery_zones(history: DataFrame) -> DataFrame:
    """Cluster locations into zones by linking each to the neighbour it exchanges the most items with."""
    members = graph.cluster_by_heaviest_neighbour(
        graph.to_undirected(_build_transfer_graph(history))
    )
    zones = members.groupBy("root").agg(
        F.min("node").alias("zone_code"), count("*").alias("zone_size")
    )
    return members.join(zones, "root").select(
        col("node").alias("code"),
        col("partner").alias("partner_code"),
        "zone_code",
        "zone_size",
    )


def _build_transfer_graph(history: DataFrame) -> DataFrame:
    return transfer_counts(history).withColumnsRenamed(
        {SOURCE_COLUMN: "src", PICKUP_COLUMN: "dst", "counted": "weight"}
    )
