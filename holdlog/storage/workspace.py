"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdlog.storage.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="holdlog-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    root = get_checkpoint_root(spark)
    stack = _cleanup_stack.get()
    if stack is None:
        return f"{root}/{label}-{uuid.uuid4().hex}"
    return f"{root}/{stack.enter_context(Folder(spark, root).scratch())}/{label}"


@contextmanager
def temporary_work() -> Iterator[None]:
    """On exit, delete the paths that `make_temp_path` returned within this context."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the checkpoint directory, truncating the lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, enabling pruning and accurate size statistics for joins.

    By contrast, `checkpoint` retains Spark's size estimate. In an iterative self-join, the number of
    digits in that estimate would double with every iteration.
    """
    path = make_temp_path(rows.sparkSession, "intermediate")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
