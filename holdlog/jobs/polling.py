"""Archive snapshots of the hold table for the streams and reports that compare consecutive runs."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from holdlog.jobs.runlog import logged_run
from holdlog.schemas import POLL_RUNS
from holdlog.storage.table import Table


@logged_run("poll")
def archive_poll(
    holds: DataFrame, polls_dir: str, runs_path: str, run_epoch: int
) -> None:
    """Append all `holds` as poll `run_epoch` to a plain Parquet directory that can serve as a streaming source.

    The run is registered first and marked as finished last. If it fails partway, any rows already written
    remain, but holds missing from the partial poll are not treated as deleted.
    """
    runs = Table(holds.sparkSession, runs_path, POLL_RUNS)
    previous_runs = runs.read()
    if not previous_runs.where(col("run_epoch") == run_epoch).isEmpty():
        raise ValueError(
            f"there is a poll stamped {run_epoch} already; a retry needs a new stamp"
        )
    run = holds.sparkSession.range(run_epoch, run_epoch + 1, numPartitions=1).toDF(
        "run_epoch"
    )
    runs.append(run.to(POLL_RUNS))
    timestamp_columns = [
        lit(run_epoch).cast("bigint").alias("run_epoch"),
        current_timestamp().alias("received_at"),
    ]
    holds.select(*timestamp_columns, "*").write.parquet(polls_dir, mode="append")
    finished_run = run.withColumn("finished_epoch", lit(int(time.time())))
    # Overwrite the whole (small) table to avoid accumulating one file per run.
    runs.replace(previous_runs.unionByName(finished_run).hint("rebalance"))
