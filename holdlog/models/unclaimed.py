"""Scoring the risk that a hold is still on the shelf after its pickup deadline."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    unix_seconds,
)

from holdlog.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_after,
    time_bucket,
)
from holdlog.operators.joins import join_by_key
from holdlog.operators.polls import ready_poll_rows, poll_calendar, ready_observations
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import keep_first_per_key
from holdlog.storage.workspace import checkpoint

MAX_ITERATIONS = 1_000

_HASHED_FEATURES = 1_024

# L2 penalty, divided by the training set size so that regularization weakens with more data.
_PRIOR_STRENGTH = 10.0


def predict_unclaimed(
    polls: DataFrame, runs: DataFrame, train_before: int
) -> DataFrame:
    """Train on holds due before `train_before` and predict the `risk` of each later hold.

    The logistic regression uses only features known when a hold first appeared on the shelf.
    """
    features = _feature_columns()
    is_training = col("due_epoch") < train_before
    outcomes = deadline_outcomes(polls, runs).withColumns(features)
    holds = checkpoint(outcomes.select("hold_id", "unclaimed", "due_epoch", *features))
    training_size = holds.where(is_training).count()
    if not training_size:
        return holds.select("hold_id", "unclaimed", lit(0.5).alias("risk"))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    hashed = hasher.transform(holds)
    penalty = _PRIOR_STRENGTH / training_size
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(
        hashed.where(is_training).withColumn("label", col("unclaimed").cast("double"))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression did not converge in {MAX_ITERATIONS} iterations"
        )
    risk = vector_to_array(col("probability"))[1]
    return model.transform(hashed.where(~is_training)).select(
        "hold_id", "unclaimed", risk.alias("risk")
    )


def deadline_outcomes(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each hold's first ready row with `due_epoch` (the first completed poll after its deadline)
    and `unclaimed` (whether that poll still shows it as ready).

    Excludes holds that were overdue when first seen or have no poll after their deadline.
    """
    hold_columns = [
        "status",
        PICKUP_COLUMN,
        "placed_gmt",
        "expires_gmt",
        "is_frozen",
        "is_ir",
        "is_ill",
    ]
    ready_holds = ready_poll_rows(polls, runs).select(
        col("id").alias("hold_id"), "run_epoch", *hold_columns
    )
    unclaimed_flags = (
        ready_observations(polls)
        .toDF("hold_id", "due_epoch")
        .withColumn("unclaimed", lit(True))
    )
    return (
        keep_first_per_key(ready_holds, ["hold_id"], "run_epoch")
        .withColumn("deadline", unix_seconds("expires_gmt"))
        .where(col("deadline") >= col("run_epoch"))
        .transform(_with_due_poll, runs)
        .join(unclaimed_flags, ["hold_id", "due_epoch"], "left")
        .fillna({"unclaimed": False})
    )


def _with_due_poll(holds: DataFrame, runs: DataFrame) -> DataFrame:
    """Range-join each deadline to the poll interval containing it, using hourly buckets as the join key."""
    hours = sequence(
        time_bucket("previous_run_epoch", SECONDS_PER_HOUR),
        time_bucket("run_epoch", SECONDS_PER_HOUR),
    )
    due_epoch = col("run_epoch").alias("due_epoch")
    poll_intervals = poll_calendar(runs).select(
        "previous_run_epoch", due_epoch, explode(hours).alias("hour")
    )
    bucketed_holds = holds.withColumn("hour", time_bucket("deadline", SECONDS_PER_HOUR))
    in_interval = (col("previous_run_epoch") <= col("deadline")) & (
        col("deadline") < col("due_epoch")
    )
    return join_by_key(
        bucketed_holds, poll_intervals, ["hour"], "inner", in_interval
    ).select(*holds.columns, "due_epoch")


def _feature_columns() -> dict[str, Column]:
    run_epoch = col("run_epoch")
    return {
        "age": _log_days(-micros_after(col("placed_gmt"), run_epoch)),
        "time_left": _log_days(micros_after(col("expires_gmt"), run_epoch)),
        "is_age_unknown": col("placed_gmt").isNull(),
        **{
            name: col(name)
            for name in ("status", PICKUP_COLUMN, "is_frozen", "is_ir", "is_ill")
        },
    }


def _log_days(micros: Column) -> Column:
    """Convert microseconds to log1p(days), clamping days to [0, 365] to handle invalid or missing dates."""
    return log1p(
        least(
            greatest(micros / (SECONDS_PER_DAY * MICROS_PER_SECOND), lit(0.0)),
            lit(365.0),
        )
    )
