"""Imputation of an item's source location when its check-in terminal does not identify it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct

from holdlog.operators.joins import join_by_key
from holdlog.operators.routes import PICKUP_COLUMN, SOURCE_COLUMN
from holdlog.operators.versions import latest_versions
from holdlog.storage.workspace import materialize

_FEATURE_COLUMNS = ("item_location_code", "agency_code_num", PICKUP_COLUMN)

# Pseudocount added to the denominator so that a single observation does not give 100% confidence.
_CONFIDENCE_SMOOTHING = 2


def infer_sources(history: DataFrame, train_before: int) -> DataFrame:
    """Return a `predicted_source` and its `confidence` for each current version outside the training set.

    Trains on versions modified before `train_before` that have a source. Each feature predicts the most
    common source for its value, and the prediction with the highest confidence is used. If all feature
    values are unseen, falls back to the most common source overall. With no training data, the prediction
    is null and the confidence is 0.
    """
    current = latest_versions(history)
    is_training = (col("modified_epoch") < train_before) & col(
        SOURCE_COLUMN
    ).isNotNull()
    counts = materialize(
        current.where(is_training)
        .groupBy(SOURCE_COLUMN, *_FEATURE_COLUMNS)
        .agg(count("*").alias("versions"))
    )
    predictions = current.where(~is_training)
    for feature in _FEATURE_COLUMNS:
        source_lookup = _most_common_source_by_feature(counts, feature).toDF(
            feature, f"by_{feature}"
        )
        predictions = join_by_key(
            predictions, source_lookup, [feature], "left", typical_rows=history
        )
    best = coalesce(
        greatest(*(f"by_{feature}" for feature in _FEATURE_COLUMNS)),
        _most_common_source_by_feature(counts).scalar(),
    )
    confidence = coalesce("best.confidence", lit(0.0)).alias("confidence")
    return predictions.withColumn("best", best).select(
        "hash_row", SOURCE_COLUMN, "best.predicted_source", confidence
    )


def _most_common_source_by_feature(counts: DataFrame, *features: str) -> DataFrame:
    """Return a `guess` struct per feature value: the most common source, with its smoothed share as confidence."""
    confidence = F.max("versions") / (F.sum("versions") + _CONFIDENCE_SMOOTHING)
    top_source = F.max(struct("versions", SOURCE_COLUMN))[SOURCE_COLUMN]
    return (
        counts.groupBy(*features, SOURCE_COLUMN)
        .agg(F.sum("versions").alias("versions"))
        .groupBy(*features)
        .agg(
            struct(
                confidence.alias("confidence"), top_source.alias("predicted_source")
            ).alias("guess")
        )
    )
