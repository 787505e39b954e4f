"""Pseudonymize ids with salted hashes."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, sha2

_PSEUDONYM_COLUMNS = {
    "version_key": "hash_row",
    "hold_key": "hold_id",
    "record_key": "record_id",
    "patron_key": "patron_record_id",
}

# Allowlist of published columns, so that new history columns are private by default.
_PUBLIC_COLUMNS = (
    "record_type_code",
    "status",
    "s_location_code",
    "pickup_location_code",
    "placed_epoch",
    "modified_epoch",
)


def pseudonymize(history: DataFrame, salt: str) -> DataFrame:
    """Return the public columns and a salted SHA-256 hash of each id. Null ids stay null."""
    if not salt:
        raise ValueError("the salt must not be empty")
    # Use a scalar subquery, because a literal would leak the salt into query plans and Spark's logs.
    salt_subquery = history.sparkSession.createDataFrame(
        pa.table({"salt": [salt]})
    ).scalar()
    hashed_ids = [
        sha2(concat(salt_subquery, col(column).cast("string")), 256).alias(alias)
        for alias, column in _PSEUDONYM_COLUMNS.items()
    ]
    return history.select(*hashed_ids, *_PUBLIC_COLUMNS)
