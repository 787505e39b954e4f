"""Predict how many days a patron will wait for a hold.

ln(1 + days) is modelled as a global mean plus one effect per factor. Each factor is fitted to the
residuals of the previous ones, and effects estimated from few holds are shrunk toward zero.
Effects are stored as DataFrames, so a factor can have as many levels as there are records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    xxhash64,
    zeroifnull,
)

from holdlog.functions.holds import days_waited, is_transfer
from holdlog.operators.joins import join_by_key
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import latest_versions
from holdlog.storage.workspace import materialize

# Factors in fitting order, mapped to the number of holds at which a level's effect is shrunk by half.
# The highest-cardinality factor comes last, so the training rows are never joined to its effects.
_SHRINKAGE_BY_FACTOR = {"kind": 2, "journey": 20, "record_id": 3}


def predict_wait_days(history: DataFrame, train_before: int) -> DataFrame:
    """Train on the latest versions timestamped before `train_before` and predict waits for the later ones."""
    is_training = col("modified_epoch") < train_before
    target = log1p("wait_days").alias("target")
    training = materialize(
        _build_wait_features(history)
        .where(is_training)
        .select(target, *_SHRINKAGE_BY_FACTOR)
    )
    (mean,) = training.agg(zeroifnull(avg("target"))).first()
    effects: dict[str, DataFrame] = {}
    for factor, shrinkage in _SHRINKAGE_BY_FACTOR.items():
        effect = F.sum(col("target") - col("estimate")) / (count("*") + shrinkage)
        estimated = _with_estimate(training, mean, effects)
        effects[factor] = materialize(
            estimated.groupBy(factor).agg(effect.alias("effect"))
        )
    predictions = _with_estimate(
        _build_wait_features(history.where(~is_training)), mean, effects
    )
    return predictions.select(
        "hash_row",
        "wait_days",
        greatest(expm1("estimate"), lit(0.0)).alias("predicted_days"),
    )


def _build_wait_features(history: DataFrame) -> DataFrame:
    """Return `wait_days` and the factor levels for each latest version with a valid wait time."""
    return (
        latest_versions(history)
        .where(col("placed_epoch") <= col("modified_epoch"))
        .select(
            "hash_row",
            days_waited().alias("wait_days"),
            _factor_level_hash(
                "status",
                "record_type_code",
                "delay_days",
                "is_ir",
                "is_ill",
                is_transfer(),
            ).alias("kind"),
            _factor_level_hash("agency_code_num", PICKUP_COLUMN).alias("journey"),
            "record_id",
        )
    )


def _factor_level_hash(*columns: Column | str) -> Column:
    """Hash the columns into one factor level. Hashing each column first preserves the position of nulls."""
    return xxhash64(*(xxhash64(column) for column in columns))


def _with_estimate(
    features: DataFrame, mean: float, effects: dict[str, DataFrame]
) -> DataFrame:
    """Add the `estimate` of ln(1 + days). Levels unseen in training have zero effect."""
    estimated = features.withColumn("estimate", lit(mean))
    for factor, level_effects in effects.items():
        joined = join_by_key(
            estimated, level_effects, [factor], "left", typical_rows=features
        )
        estimated = joined.withColumn(
            "estimate", col("estimate") + zeroifnull("effect")
        ).drop("effect")
    return estimated
