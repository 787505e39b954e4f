"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    struct,
)

from holdlog.llm.bloom import BlockedBloom
from holdlog.operators.joins import join_by_key
from holdlog.storage.workspace import materialize

# Typical maximum Parquet row group size (read by a single task), and the minimum input size worth a task.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 1 << 20


def repartition_for_cores(df: DataFrame) -> DataFrame:
    """Repartition a stored table into more files if its layout would leave at least half of the cores idle.

    Text processing costs far more per byte than reading, and Spark cannot split a row group. A table with
    enough files or bytes is returned as is, so a large corpus is never copied. Row contents are unchanged.
    """
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    n_scan_tasks = max(len(df.inputFiles()), size_bytes // _ROW_GROUP_BYTES, 1)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        materialize(df.repartition(n_partitions))
        if n_partitions >= 2 * n_scan_tasks
        else df
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the operators expect, plus any `extra_cols`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_cols,
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions. Select `row.*` to unpack them."""
    return struct("*").alias("row")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\t-\r ]+")), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Nulls are treated as empty."""
    return regexp_replace(coalesce(text, lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising `ValueError` rather than truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def prefilter_by_doc_id(df: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `target_ids`, plus Bloom filter false positives, to reduce a later join's shuffle."""
    return BlockedBloom.of(target_ids, "doc_id").split(df, "doc_id")[0]


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, text_key_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return the rows of `docs` flagged as `kept`, with all columns, deduplicated by ID and text key.

    `keep_flags` holds `doc_id`, `text_key` and `kept` for every row. Texts that the Bloom filter shows to be
    unaffected are not shuffled.
    """
    keys = ["doc_id", "text_key"]
    key_stats = keep_flags.groupBy(*keys).agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected = materialize(
        key_stats.where(~col("kept") | (col("rows") > 1)).drop("rows")
    )
    candidates, unaffected = BlockedBloom.of(affected, "doc_id").split(
        select_id_and_text(docs, row_struct()), "doc_id"
    )
    keyed = candidates.select(
        "doc_id", text_key_fn(col("text")).alias("text_key"), "row"
    )
    flagged = join_by_key(keyed, affected, keys, "left", typical_rows=keep_flags)
    retained = flagged.where(coalesce("kept", lit(True)))
    deduplicated = retained.groupBy(*keys).agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")
