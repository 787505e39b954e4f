"""Read text files while preserving line order."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    monotonically_increasing_id,
    struct,
    when,
)

from holdlog.storage.files import Folder
from holdlog.storage.workspace import checkpoint

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder's files in name order, as `line_no` (1-based) and `line`.

    Only LF terminates a line. Each task numbers its own file split, and the numbers are then offset by
    the row counts of the preceding splits. Spark's reader strips a leading BOM (U+FEFF), so it is restored.
    """
    text_df = spark.read.schema("line string").text(path, lineSep="\n")
    lines = checkpoint(
        text_df.select(
            "line",
            col("_metadata.file_name")
            .isin(_find_files_with_bom(text_df))
            .alias("is_marked"),
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
        )
    )
    splits = lines.groupBy("split").agg(
        count("*").alias("size"), F.max("position").alias("end")
    )
    last_line_no = F.sum("size").over(Window.orderBy("split"))
    offsets = splits.withColumn("shift", last_line_no - col("end"))
    is_first_line = (col("split.file_block_start") == 0) & (
        col("position") == col("end") - col("size") + 1
    )
    line = concat(
        when(col("is_marked") & is_first_line, _BYTE_ORDER_MARK).otherwise(""), "line"
    ).alias("line")
    return lines.join(offsets, "split").select(
        (col("position") + col("shift")).alias("line_no"), line
    )


def _find_files_with_bom(text_df: DataFrame) -> list[str]:
    bom = _BYTE_ORDER_MARK.encode()
    files = [uri.rpartition("/") for uri in text_df.inputFiles()]
    spark = text_df.sparkSession
    return [
        name
        for folder, _, name in files
        if Folder(spark, unquote(folder)).read(unquote(name), len(bom)) == bom
    ]
