"""Weekly hold volume forecasts per route.

Most routes carry less than one hold a week, which is too sparse for a per-route trend. Instead, the trend
is fitted to network-wide weekly totals and allocated to routes by their share of the volume.
"""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, datediff, inline, lit, struct

from holdlog.functions.numbers import integer_divide, sum_if
from holdlog.operators.routes import ROUTE_COLUMNS, weekly_volumes
from holdlog.storage.workspace import checkpoint

# Half-life of the exponentially decaying weights used to fit the trend.
_HALF_LIFE_WEEKS = 6


def forecast_route_volume(
    history: DataFrame,
    first_week: dt.date,
    zone: str,
    weeks_ahead: int = 4,
    training_weeks: int = 52,
) -> DataFrame:
    """Return `forecast` and `actual` holds per route and week, starting at `first_week`, which must be a Monday.

    Trains only on the preceding `training_weeks`. Routes not seen in that period get no forecast.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    volumes = checkpoint(
        weekly_volumes(history, zone)
        .withColumn(
            "week_no", integer_divide(datediff("week_start", lit(first_week)), 7)
        )
        .where(col("week_no").between(-training_weeks, weeks_ahead - 1))
    )
    is_training = col("week_no") < 0
    totals_by_week = dict(
        volumes.where(is_training).groupBy("week_no").sum("counted").collect()
    )
    training_totals = np.array(
        [totals_by_week.get(week_no, 0) for week_no in range(-training_weeks, 0)],
        dtype=float,
    )
    route_share = sum_if(is_training, "counted") / max(
        float(training_totals.sum()), 1.0
    )
    forecasts = [
        struct(
            lit(first_week + dt.timedelta(weeks=week_no)).alias("week_start"),
            sum_if(col("week_no") == week_no, "counted").alias("actual"),
            (route_share * total).alias("forecast"),
        )
        for week_no, total in enumerate(_extrapolate(training_totals, weeks_ahead))
    ]
    routes = volumes.groupBy(*ROUTE_COLUMNS).agg(
        bool_or(is_training).alias("is_known"), array(*forecasts).alias("weeks")
    )
    return routes.where("is_known").select(*ROUTE_COLUMNS, inline("weeks"))


def _extrapolate(weekly_totals: np.ndarray, weeks_ahead: int) -> list[float]:
    """Extrapolate weekly totals with a linear fit weighted toward recent weeks."""
    week_offsets = np.arange(-len(weekly_totals), 0)
    weights = 2.0 ** (week_offsets / _HALF_LIFE_WEEKS)
    coefficients = np.polyfit(
        week_offsets,
        weekly_totals,
        deg=min(1, len(weekly_totals) - 1),
        w=np.sqrt(weights),
    )
    return np.polyval(coefficients, np.arange(weeks_ahead)).clip(min=0).tolist()
