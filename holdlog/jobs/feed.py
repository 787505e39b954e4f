"""Change feed of logged versions for downstream streaming jobs.

An inbox has the history's columns plus `change`: 1 inserts a version, and -1 retracts an earlier insert.
A timestamp correction retracts the version at the old timestamp and inserts it at the new one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from holdlog.jobs.runlog import logged_run
from holdlog.operators.joins import lower_bound_predicate
from holdlog.schemas import CHANGES
from holdlog.storage.commits import CommitLog
from holdlog.storage.files import Folder
from holdlog.storage.history import HistoryTable
from holdlog.storage.workspace import materialize


def export_new_writes(spark: SparkSession, history_path: str, inbox: str) -> None:
    """Export the rows written to the history table since the last successful feed run."""
    history = HistoryTable.existing(spark, history_path)
    commit_log = CommitLog(Folder(spark, f"{inbox}/_fed"))
    feed_versions(history.read_after(commit_log.bookmark()), inbox)
    commit_log.set_bookmark(history.version)


@logged_run("version feed")
def feed_versions(history: DataFrame, inbox: str, since: int | None = None) -> None:
    """Sync the versions in `history` to the `inbox` directory, optionally only those with `modified_epoch >= since`.

    Changes are computed against the inbox's existing contents, so each is written exactly once even if a
    previous run was interrupted.
    """
    spark = history.sparkSession
    modified_epoch = col("modified_epoch")
    Folder(spark, inbox).create()
    versions = history if since is None else history.where(modified_epoch >= since)
    # Corrections only move timestamps earlier, so the Parquet scan can skip older delivered rows.
    delivered = (
        spark.read.schema(CHANGES)
        .parquet(inbox)
        .where(
            lower_bound_predicate("modified_epoch", versions) | modified_epoch.isNull()
        )
    )
    negated_delivered = delivered.select(
        "hash_row", modified_epoch, -coalesce("change", lit(1))
    )
    deltas = versions.select("hash_row", modified_epoch, lit(1).alias("change")).union(
        negated_delivered
    )
    net_deltas = (
        deltas.groupBy("hash_row", modified_epoch)
        .agg(F.sum("change").cast("int").alias("change"))
        .where("change != 0")
    )
    changes = materialize(
        versions.drop("modified_epoch")
        .join(net_deltas, "hash_row")
        .select(*CHANGES.names)
    )
    if not changes.isEmpty():
        changes.write.parquet(inbox, mode="append")
