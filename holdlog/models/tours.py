"""Weekly van tour planning for the logged transfers.

Every tour starts and ends at the depot, which is the busiest site. Sites that exchange many items share
a tour, senders before receivers, so those items are delivered directly. All other items are handed over once,
at the depot. Small clusters and sites that exchange items only with the depot are bin-packed into shared tours.
A site keeps its tour and position from week to week and is skipped when it has nothing to send or receive.
If travel times are provided, stops are reordered to reduce driving time without increasing handovers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    trim,
    when,
    zeroifnull,
)

from holdlog.operators import graph
from holdlog.operators.locations import normalize_code, with_location_name
from holdlog.operators.packing import pack_bins
from holdlog.operators.routes import PICKUP_COLUMN, SOURCE_COLUMN, weekly_volumes
from holdlog.operators.stop_order import optimize_stop_orders
from holdlog.storage.workspace import materialize

VAN_CAPACITY = 400

_TOUR_KEYS = ("week_start", "tour_code")
_QUANTITY_COLUMNS = ("loaded", "unloaded", "handed_over")


def plan_tours(
    history: DataFrame,
    locations: DataFrame,
    zone: str,
    max_stops: int = 12,
    van_capacity: int = VAN_CAPACITY,
    travel_times: DataFrame | None = None,
) -> DataFrame:
    """Return one row per week, tour and stop. Each tour starts and ends at the depot.

    `loaded` and `unloaded` count the items handled at the stop, and `on_board` is the load on departure.
    `handed_over` counts the loaded items that will change vans at the depot. `trips` is the number of
    times a van holding `van_capacity` items must drive the tour that week.
    """
    if max_stops < 1 or van_capacity < 1:
        raise ValueError("max_stops and van_capacity must be at least 1")
    volumes = materialize(site_volumes(history, locations, zone))
    edges = materialize(
        volumes.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    busiest_site = (
        graph.weighted_degrees(edges)
        .orderBy((col("weight_in") + col("weight_out")).desc(), "node")
        .first()
    )
    depot = lit(busiest_site and busiest_site["node"]).cast("string")
    assignments = _assign_tour_stops(edges, depot, max_stops)
    if travel_times is not None:
        assignments = _optimize_stop_order(
            assignments, edges, _min_drive_times(travel_times), depot
        )
    stop_loads = _aggregate_stop_loads(
        volumes, assignments, depot, last_place=max_stops + 1
    )
    tour_window = Window.partitionBy(*_TOUR_KEYS).orderBy("place")
    trips = ceil(F.max("on_board").over(Window.partitionBy(*_TOUR_KEYS)) / van_capacity)
    return (
        with_location_name(stop_loads, locations, "code", "name")
        .withColumn("stop_no", row_number().over(tour_window))
        .withColumn(
            "on_board", F.sum(col("loaded") - col("unloaded")).over(tour_window)
        )
        .select(
            *_TOUR_KEYS,
            "stop_no",
            "code",
            "name",
            *_QUANTITY_COLUMNS,
            "on_board",
            trips.alias("trips")
        )
    )


def with_drive_minutes(plan: DataFrame, travel_times: DataFrame) -> DataFrame:
    """Add `minutes`, the shortest listed drive time from the previous stop, falling back to the reverse direction.

    The value is 0 at a tour's first stop and null if neither direction is listed.
    """
    legs = _min_drive_times(travel_times).toDF("previous", "code", "minutes")
    previous_stop = lag("code").over(Window.partitionBy(*_TOUR_KEYS).orderBy("stop_no"))
    minutes = when(col("stop_no") == 1, 0).otherwise(col("minutes")).alias("minutes")
    return (
        plan.withColumn("previous", previous_stop)
        .join(legs, ["previous", "code"], "left")
        .select(*plan.columns, minutes)
    )


def median_van_capacity(vans: DataFrame) -> int | None:
    """Return the median capacity of the vans in service, or None if there are none."""
    return (
        vans.where(col("capacity") > 0)
        .agg(percentile_approx("capacity", 0.5))
        .first()[0]
    )


def site_volumes(history: DataFrame, locations: DataFrame, zone: str) -> DataFrame:
    """Return the weekly number of items (`weight`) transferred from one site (`src`) to another (`dst`).

    Codes map to the same site if they differ only in case or padding, or share a name, such as a branch
    and its pickup window. The code that sorts first is the site's canonical code.
    """
    named_locations = locations.where(trim("name") != "").select(
        normalize_code("code").alias("code"), "name"
    )
    canonical_codes = named_locations.groupBy("name").agg(F.min("code").alias("site"))
    site_lookup = (
        named_locations.join(canonical_codes, "name")
        .groupBy("code")
        .agg(F.min("site").alias("site"))
    )
    volumes = weekly_volumes(history, zone)
    for endpoint, column in {"src": SOURCE_COLUMN, "dst": PICKUP_COLUMN}.items():
        joined = volumes.withColumn("code", normalize_code(column)).join(
            site_lookup, "code", "left"
        )
        volumes = joined.withColumn(endpoint, coalesce("site", "code")).drop(
            "code", "site"
        )
    transfers = volumes.where(col("src") != col("dst"))
    return transfers.groupBy("week_start", "src", "dst").agg(
        F.sum("counted").alias("weight")
    )


def _assign_tour_stops(edges: DataFrame, depot: Column, max_stops: int) -> DataFrame:
    """Assign each non-depot site (`node`) a `tour_code` and a 1-based position (`place`) on that tour."""
    non_depot_edges = edges.where((col("src") != depot) & (col("dst") != depot))
    clusters = graph.bounded_clusters(graph.to_undirected(non_depot_edges), max_stops)
    sites = graph.weighted_degrees(edges).select("node").where(col("node") != depot)
    clustered_sites = materialize(
        sites.join(clusters, "node", "left").withColumn(
            "item", coalesce("cluster", "node")
        )
    )
    bins = pack_bins(
        clustered_sites.groupBy("item").agg(count("*").alias("size")), max_stops
    )
    tour_code = F.min("node").over(Window.partitionBy("bin")).alias("tour_code")
    tours = materialize(clustered_sites.join(bins, "item").select("node", tour_code))
    intra_tour_edges = non_depot_edges.join(tours.toDF("src", "tour"), "src").join(
        tours.toDF("dst", "tour"), ["dst", "tour"]
    )
    net_outflow = zeroifnull(col("weight_out") - col("weight_in"))
    position = (
        row_number()
        .over(Window.partitionBy("tour_code").orderBy(net_outflow.desc(), "node"))
        .alias("place")
    )
    return materialize(
        tours.join(graph.weighted_degrees(intra_tour_edges), "node", "left").select(
            "node", "tour_code", position
        )
    )


def _min_drive_times(travel_times: DataFrame) -> DataFrame:
    """Return the minimum `minutes` from `src` to `dst`, falling back to the reverse direction."""
    valid_times = travel_times.where(col("minutes") > 0)
    endpoints = [normalize_code("from_code"), normalize_code("to_code")]
    legs = valid_times.select(*endpoints, "minutes", lit(None)).union(
        valid_times.select(*reversed(endpoints), lit(None), "minutes")
    )
    min_minutes = coalesce(F.min("there"), F.min("back")).alias("minutes")
    return (
        legs.toDF("src", "dst", "there", "back").groupBy("src", "dst").agg(min_minutes)
    )


def _optimize_stop_order(
    assignments: DataFrame, edges: DataFrame, drive_times: DataFrame, depot: Column
) -> DataFrame:
    """Reorder each tour's stops to reduce driving time. Sites beyond a tour's known legs keep their position."""
    stops = assignments.union(assignments.select(depot, "tour_code", lit(0)).distinct())
    non_depot_edges = edges.where(
        (col("src") != depot) & (col("dst") != depot)
    ).withColumnRenamed("weight", "items")
    legs = (
        drive_times.join(non_depot_edges, ["src", "dst"], "full")
        .join(stops.toDF("src", "tour_code", "start"), "src")
        .join(stops.toDF("dst", "tour_code", "end"), ["dst", "tour_code"])
    )
    reordered = assignments.join(
        materialize(optimize_stop_orders(legs)), ["tour_code", "place"], "left"
    )
    return reordered.select(
        "node", "tour_code", coalesce("new_place", "place").alias("place")
    )


def _aggregate_stop_loads(
    volumes: DataFrame, assignments: DataFrame, depot: Column, last_place: int
) -> DataFrame:
    """Sum the items loaded, unloaded and handed over per week, tour and stop."""
    item_count, zero = col("weight"), lit(0)
    is_direct = (col("src_tour") == col("dst_tour")) & (
        col("src_place") < col("dst_place")
    )
    via_depot_count = when(is_direct, zero).otherwise(item_count)
    handover_count = when(col("dst") != depot, via_depot_count).otherwise(zero)

    def build_stop(
        tour_column: str, position: Column, code: Column, **counts: Column
    ) -> Column:
        quantities = (counts.get(name, zero).alias(name) for name in _QUANTITY_COLUMNS)
        return struct(
            col(tour_column).alias("tour_code"),
            position.alias("place"),
            code.alias("code"),
            *quantities
        )

    stops = [
        build_stop("src_tour", lit(0), depot),
        build_stop(
            "src_tour",
            col("src_place"),
            col("src"),
            loaded=item_count,
            handed_over=handover_count,
        ),
        build_stop("src_tour", lit(last_place), depot, unloaded=via_depot_count),
        build_stop("dst_tour", lit(0), depot, loaded=via_depot_count),
        build_stop("dst_tour", col("dst_place"), col("dst"), unloaded=item_count),
        build_stop("dst_tour", lit(last_place), depot),
    ]
    return (
        volumes.join(assignments.toDF("src", "src_tour", "src_place"), "src", "left")
        .join(assignments.toDF("dst", "dst_tour", "dst_place"), "dst", "left")
        .select("week_start", inline(array(*stops)))
        .where(col("tour_code").isNotNull())
        .groupBy(*_TOUR_KEYS, "place", "code")
        .agg(*(F.sum(name).alias(name) for name in _QUANTITY_COLUMNS))
    )
