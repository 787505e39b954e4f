"""Optimize the stop order of many short tours by local search, one task per tour."""

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def optimize_stop_orders(legs: DataFrame) -> DataFrame:
    """Map each `tour_code` and `place` to a `new_place`, without increasing drive time or item handovers.

    `legs` has one row per tour and pair of stop positions (`start`, `end`), where 0 is the depot, with the
    demand in `items` and the drive time in `minutes`. Items need a handover if their destination is visited
    before their origin. Missing drive times default to the tour's maximum. The number of stops per tour is
    bounded, which bounds the work per task. The result is a local optimum, not necessarily a global one.
    """

    # The search functions are nested so that they are serialized by value and shipped to the executors.
    def optimize_tour(tour: pa.Table) -> pa.Table:
        leg_indices = tour["start"].to_numpy(), tour["end"].to_numpy()
        positions = np.arange(np.max(leg_indices) + 1)
        max_minutes = tour["minutes"].fill_null(0).to_numpy().max()
        minutes, items = (
            np.full((len(positions), len(positions)), value, np.int64)
            for value in (max_minutes, 0)
        )
        minutes[leg_indices], items[leg_indices] = tour["minutes"].fill_null(
            max_minutes
        ), tour["items"].fill_null(0)

        moves = [positions]
        for from_pos, to_pos in permutations(positions[1:], 2):
            moves.append(np.insert(np.delete(positions, from_pos), to_pos, from_pos))
        for first, last in combinations(positions[1:], 2):
            moves.append(
                np.where(
                    (first <= positions) & (positions <= last),
                    first + last - positions,
                    positions,
                )
            )
        moves = np.array(moves)
        earlier, later = np.triu_indices(len(positions), 1)

        def select_best_order(orders: np.ndarray, max_handovers: int) -> np.ndarray:
            """Return the first order that minimizes excess over `max_handovers`, then drive time, then handovers."""
            handovers = items[orders[:, later], orders[:, earlier]].sum(axis=1)
            drive_minutes = minutes[orders, np.roll(orders, -1, axis=1)].sum(axis=1)
            return orders[
                np.lexsort(
                    [handovers, drive_minutes, np.maximum(handovers, max_handovers)]
                )[0]
            ]

        def run_local_search(order: np.ndarray, max_handovers: int) -> np.ndarray:
            while (
                (best_neighbour := select_best_order(order[moves], max_handovers))
                != order
            ).any():
                order = best_neighbour
            return order

        max_handovers = items[later, earlier].sum()
        # Minimizing handovers first often leaves slack for a faster tour than searching from the input order finds.
        initial_orders = positions, run_local_search(positions, 0)
        order = select_best_order(
            np.array(
                [run_local_search(initial, max_handovers) for initial in initial_orders]
            ),
            max_handovers,
        )
        tour_codes = pa.repeat(tour["tour_code"][0], len(positions) - 1)
        return pa.table(
            {"tour_code": tour_codes, "place": order[1:], "new_place": positions[1:]}
        )

    return legs.groupBy("tour_code").applyInArrow(
        optimize_tour, "tour_code string, place bigint, new_place bigint"
    )
