"""Tests that van tours cover every transfer within their stop and capacity limits."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from holdlog.models.tours import plan_tours, site_volumes, with_drive_minutes
from holdlog.operators.packing import pack_bins
from holdlog.operators.stop_order import optimize_stop_orders
from holdlog.plans.models import courier_tours
from holdlog.schemas import HISTORY, LOCATIONS, TRAVEL_TIMES
from holdlog.sources.dataset import Dataset
from tests.builders import ZONE, make_df, local_epoch, version
from tests.compare import assert_rows_equal


def make_history(spark, volumes):
    routes = [route for route, item_count in volumes.items() for _ in range(item_count)]
    modified_epoch = local_epoch("2025-01-07")
    return make_df(
        spark,
        HISTORY,
        [
            version(hold_id, modified_epoch, *route)
            for hold_id, route in enumerate(routes)
        ],
    )


def test_small_network_matches_hand_computed_plan(spark):
    volumes = {
        ("hub", "a"): 9,
        ("y", "hub"): 8,
        ("b", "a"): 5,
        ("x", "y"): 4,
        ("a", "x"): 1,
    }
    plan_df = plan_tours(
        make_history(spark, volumes),
        make_df(spark, LOCATIONS, []),
        ZONE,
        max_stops=2,
        van_capacity=10,
    )
    assert_rows_equal(
        plan_df.drop("week_start", "name"),
        [
            ("a", 1, "hub", 9, 0, 0, 9, 2),
            ("a", 2, "b", 5, 0, 0, 14, 2),
            ("a", 3, "a", 1, 14, 1, 1, 2),
            ("a", 4, "hub", 0, 1, 0, 0, 2),
            ("x", 1, "hub", 1, 0, 0, 1, 1),
            ("x", 2, "x", 4, 1, 0, 4, 1),
            ("x", 3, "y", 8, 4, 0, 8, 1),
            ("x", 4, "hub", 0, 8, 0, 0, 1),
        ],
    )


def test_sites_with_only_depot_transfers_share_one_tour(spark):
    volumes = {("hub", f"spoke{index}"): 1 for index in range(12)}
    plan_df = plan_tours(
        make_history(spark, volumes), make_df(spark, LOCATIONS, []), ZONE
    )
    assert_rows_equal(plan_df.groupBy("tour_code").count(), [("spoke0", 14)])


def test_bin_packing_uses_first_fit_decreasing(spark):
    sizes = dict(enumerate([7, 7, 7, 5, 5, 3, 3, 3, 2, 2, 2, 2, 1, 1]))
    bin_loads = Counter()
    for item, bin_no in pack_bins(
        make_df(spark, "item bigint, size bigint", sizes.items()), 10
    ).collect():
        bin_loads[bin_no] += sizes[item]
    assert list(bin_loads.values()) == [10] * 5


def test_leg_uses_shortest_travel_time_and_falls_back_to_reverse_direction(spark):
    stops = [
        (None, "a", stop_no, code)
        for stop_no, code in enumerate(["hub", "a", "b", "hub"], 1)
    ]
    travel_times = [
        ("hub", "a", 9),
        ("hub", "a", 5),
        ("hub", "a", 0),
        ("a", "hub", 2),
        ("b", "a", 7),
        ("a", "b", None),
    ]
    plan_df = make_df(
        spark, "week_start date, tour_code string, stop_no int, code string", stops
    )
    timed_plan_df = with_drive_minutes(
        plan_df, make_df(spark, TRAVEL_TIMES, travel_times)
    )
    assert_rows_equal(
        timed_plan_df.select("stop_no", "minutes"), [(1, 0), (2, 5), (3, 7), (4, None)]
    )


@pytest.mark.parametrize(
    ("transfer", "stops", "minutes"), [(("c", "b"), "cab", 4), (("b", "c"), "bac", 8)]
)
def test_stops_follow_ring_in_direction_that_avoids_handovers(
    spark, transfer, stops, minutes
):
    ring = ["hub", "c", "a", "b"]
    travel_times = [
        (ring[index - step], ring[index], cost)
        for index in range(4)
        for step, cost in [(1, 1), (2, 30), (3, 2)]
    ]
    travel_times_df = make_df(spark, TRAVEL_TIMES, travel_times)
    history_df = make_history(
        spark, {("hub", site): 3 for site in "abc"} | {transfer: 1}
    )
    plan_df = plan_tours(
        history_df, make_df(spark, LOCATIONS, []), ZONE, travel_times=travel_times_df
    )
    timed_plan_pdf = (
        with_drive_minutes(plan_df, travel_times_df).toPandas().sort_values("stop_no")
    )
    assert list(timed_plan_pdf.code) == ["hub", *stops, "hub"]
    assert (timed_plan_pdf.minutes.sum(), timed_plan_pdf.handed_over.sum()) == (
        minutes,
        0,
    )


def test_reordering_reduces_travel_time_without_adding_handovers(spark):
    rng = random.Random(0)
    legs = {
        (str(size), start, end): (
            rng.randrange(9) if start and end else None,
            rng.randint(1, 60),
        )
        for size in range(1, 13)
        for start, end in permutations(range(size + 1), 2)
    }

    def compute_costs(tour, order):
        handovers = sum(
            legs[tour, later, earlier][0] for earlier, later in combinations(order, 2)
        )
        return handovers, sum(
            legs[tour, start, end][1] for start, end in pairwise([0, *order, 0])
        )

    rows = [(*leg, *metrics) for leg, metrics in legs.items()] + [
        ("untimed", 2, 1, 5, None),
        ("depot", 0, 0, None, 1),
    ]
    optimized_df = optimize_stop_orders(
        make_df(
            spark,
            "tour_code string, start int, end int, items bigint, minutes int",
            rows,
        )
    )
    stop_orders = (
        optimized_df.toPandas()
        .sort_values("new_place")
        .groupby("tour_code")
        .place.agg(list)
        .to_dict()
    )
    assert stop_orders.pop("untimed") == [2, 1]
    assert len(stop_orders) == 12
    for tour, order in stop_orders.items():
        assert sorted(order) == list(range(1, int(tour) + 1))
        (handovers, minutes), (handovers_before, minutes_before) = compute_costs(
            tour, order
        ), compute_costs(tour, sorted(order))
        assert handovers <= handovers_before
        assert minutes <= (0.8 if len(order) > 6 else 1) * minutes_before


def test_site_volumes_exclude_transfers_within_a_site(spark):
    locations_df = make_df(
        spark, LOCATIONS, [("a", "Main"), ("aw", "Main"), ("b", ""), ("c", "")]
    )
    history_df = make_history(
        spark,
        {("a", "aw"): 1, ("a", "A "): 1, ("aw", "b"): 2, ("b", "c"): 3, ("b", None): 1},
    )
    week_start = dt.date(2025, 1, 6)
    assert_rows_equal(
        site_volumes(history_df, locations_df, ZONE),
        [(week_start, "a", "b", 2), (week_start, "b", "c", 3)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_every_item_is_loaded_at_its_source_and_unloaded_at_its_pickup(
    spark, request, folder
):
    dataset = Dataset(spark, request.getfixturevalue(folder))
    volumes_pdf = site_volumes(dataset.history, dataset.locations, ZONE).toPandas()
    plan_pdf = plan_tours(
        dataset.history, dataset.locations, ZONE, max_stops=8, van_capacity=20
    ).toPandas()
    tours = plan_pdf.sort_values("stop_no").groupby(["week_start", "tour_code"])
    (depot,) = {*tours.code.first(), *tours.code.last()}
    assert tours.size().max() <= 8 + 2
    assert (tours.on_board.last() == 0).all()
    assert plan_pdf.on_board.between(0, 20 * plan_pdf.trips).all()
    for site_col, count_col in {"src": "loaded", "dst": "unloaded"}.items():
        expected = (
            volumes_pdf[volumes_pdf[site_col] != depot]
            .groupby(["week_start", site_col])
            .weight.sum()
        )
        actual = plan_pdf[
            (plan_pdf.code != depot) & (plan_pdf[count_col] > 0)
        ].set_index(["week_start", "code"])[count_col]
        assert actual.index.is_unique
        assert actual.to_dict() == expected.to_dict()
    non_depot_volume = volumes_pdf[
        (volumes_pdf.src != depot) & (volumes_pdf.dst != depot)
    ].weight.sum()
    assert plan_pdf.handed_over.sum() < 0.9 * non_depot_volume


def test_small_sites_share_tours_and_plan_outperforms_naive_baselines(
    spark, large_sample_dir
):
    plan_pdf = courier_tours(spark, large_sample_dir).toPandas()
    min_tours = math.ceil((plan_pdf.code.nunique() - 1) / 12)
    assert plan_pdf.tour_code.nunique() <= min_tours + 1

    # Compare with two naive baselines: one tour per site, and tours of twelve sites ordered by code.
    dataset = Dataset(spark, large_sample_dir)
    depot = plan_pdf[plan_pdf.stop_no == 1].code.iloc[0]
    volumes_pdf = site_volumes(dataset.history, dataset.locations, ZONE).toPandas()
    non_depot_pdf = volumes_pdf[(volumes_pdf.src != depot) & (volumes_pdf.dst != depot)]
    position_by_code = {
        code: index for index, code in enumerate(sorted(set(plan_pdf.code) - {depot}))
    }
    src_pos = non_depot_pdf.src.map(position_by_code)
    dst_pos = non_depot_pdf.dst.map(position_by_code)
    assert len(plan_pdf) < 0.5 * 3 * (plan_pdf.code != depot).sum()
    assert (
        plan_pdf.handed_over.sum()
        < 0.8
        * non_depot_pdf.weight[
            (src_pos // 12 != dst_pos // 12) | (src_pos > dst_pos)
        ].sum()
    )
