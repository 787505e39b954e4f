"""Transform source holds into history rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from holdlog import schemas
from holdlog.functions.clock import epoch_seconds
from holdlog.functions.holds import (
    RowFormat,
    row_fingerprint,
    is_item,
    is_ready,
    request_key,
)
from holdlog.operators.joins import is_broadcastable, join_by_key
from holdlog.operators.versions import filter_not_null
from holdlog.sources.dataset import Catalog
from holdlog.storage.workspace import materialize

GROUP_CODE_COLUMN = "checkin_statistics_group_code_num"

_FLAG_COLUMNS = ("is_frozen", "is_ir", "is_ill", "is_ir_converted_request")

# Initial values for history columns that a refresh does not read from the source.
_INITIAL_VALUES = {
    "checkin_statistics_group_name": None,
    "is_deleted": 0,
    "deleted_epoch": None,
}


def ready_versions(
    holds: DataFrame, modified_epoch: Column, row_format: RowFormat = RowFormat()
) -> DataFrame:
    """Return the ready holds with the history columns that need no lookup, including `hash_row`."""
    placed_epoch = epoch_seconds(col("placed_gmt"))
    version_columns = [
        row_fingerprint(row_format).alias("hash_row"),
        modified_epoch.cast("bigint").alias("modified_epoch"),
    ]
    hashed = holds.where(is_ready()).select(*schemas.HOLDS.names, *version_columns)
    versions = hashed.withColumns(
        {
            "hold_id": col("id"),
            "local_hold_id": request_key(placed_epoch, col("id")),
            "placed_epoch": placed_epoch,
            "expires_epoch": epoch_seconds(col("expires_gmt")),
            **{flag: col(flag).cast("int") for flag in _FLAG_COLUMNS},
        }
    )
    return versions.select(
        *(name for name in schemas.HISTORY.names if name in versions.columns)
    )


def polled_versions(polls: DataFrame, row_format: RowFormat = RowFormat()) -> DataFrame:
    """Return one version per distinct ready state in the polls, timestamped with the first run that saw it.

    Most polls repeat the previous one, so rows are deduplicated before hashing.
    """
    states = polls.groupBy(*row_format.columns.names).agg(
        F.min("run_epoch").alias("run_epoch")
    )
    return ready_versions(states, col("run_epoch"), row_format)


def filter_new_versions(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Return the versions whose fingerprint is not in the history.

    A direct anti-join would have to shuffle or broadcast all of the history's fingerprints.
    Semi-joining first means Spark only has to scan the history when the run is small.
    """
    existing_hashes = history.select("hash_row").join(
        versions.select("hash_row"), "hash_row", "left_semi"
    )
    return versions.join(existing_hashes, "hash_row", "left_anti")


def enrich_from_catalog(
    versions: DataFrame, catalog: Catalog, typical_rows: DataFrame
) -> DataFrame:
    """Add record, patron and item columns. Versions with an unknown record or patron are dropped.

    `typical_rows` is sampled to detect skew in the record and patron join keys.
    """
    records = catalog.records.withColumnRenamed("id", "record_id")
    patrons = catalog.records.select("id", "record_num").toDF(
        "patron_record_id", "patron_record_num"
    )
    items = catalog.items.select(
        "record_id",
        col("location_code").alias("item_location_code"),
        col("agency_code_num").cast("bigint"),
        GROUP_CODE_COLUMN,
    )
    return (
        join_by_key(
            versions, records, ["record_id"], "inner", typical_rows=typical_rows
        )
        .transform(
            join_by_key,
            patrons,
            ["patron_record_id"],
            "inner",
            typical_rows=typical_rows,
        )
        .transform(
            join_by_key,
            items,
            ["record_id"],
            "left",
            is_item(),
            typical_rows=typical_rows,
        )
    )


def ready_snapshot(
    holds: DataFrame,
    catalog: Catalog,
    run_epoch: int,
    row_format: RowFormat = RowFormat(),
) -> DataFrame:
    """Return one run's enriched ready holds, with a row for each catalog entry of the item's terminal."""
    ready = ready_versions(holds, lit(run_epoch), row_format)
    versions = enrich_from_catalog(ready, catalog, typical_rows=ready)
    columns = [name for name in schemas.HISTORY.names if name not in _INITIAL_VALUES]
    return join_by_key(
        versions, _terminal_locations(catalog), [GROUP_CODE_COLUMN], "left"
    ).select(*columns)


def build_history_rows(versions: DataFrame, catalog: Catalog) -> DataFrame:
    """Enrich materialized `versions` into full history rows. Duplicate terminals resolve to the smallest location code.

    A large catalog is first pruned to the referenced records, which needs no shuffle if there are few of them.
    """
    if not (is_broadcastable(catalog.records) and is_broadcastable(catalog.items)):
        pruned = prune_catalog(catalog, versions)
        catalog = Catalog(materialize(pruned.records), pruned.items, pruned.groups)
    source_locations = (
        _terminal_locations(catalog)
        .groupBy(GROUP_CODE_COLUMN)
        .agg(F.min("s_location_code").alias("s_location_code"))
    )
    default_columns = {
        name: lit(value).cast(schemas.HISTORY[name].dataType)
        for name, value in _INITIAL_VALUES.items()
    }
    return (
        enrich_from_catalog(versions, catalog, typical_rows=versions)
        .transform(join_by_key, source_locations, [GROUP_CODE_COLUMN], "left")
        .withColumns(default_columns)
        .select(*schemas.HISTORY.names)
    )


def prune_catalog(catalog: Catalog, versions: DataFrame) -> Catalog:
    """Filter the catalog to the records, patrons and items referenced by `versions`."""
    ids = versions.select(
        explode(array("record_id", "patron_record_id")).alias("id")
    ).distinct()
    items = catalog.items.join(
        versions.select("record_id").distinct(), "record_id", "left_semi"
    )
    return Catalog(catalog.records.join(ids, "id", "left_semi"), items, catalog.groups)


def new_history_rows(
    holds: DataFrame,
    catalog: Catalog,
    history: DataFrame,
    run_epoch: int,
    row_format: RowFormat = RowFormat(),
) -> DataFrame:
    """Return the rows that a refresh at `run_epoch` appends to the history."""
    new_versions = filter_new_versions(
        ready_versions(holds, lit(run_epoch), row_format), history
    )
    return build_history_rows(materialize(new_versions), catalog)


def _terminal_locations(catalog: Catalog) -> DataFrame:
    return (
        filter_not_null(catalog.groups, "code")
        .select("code", "location_code")
        .toDF(GROUP_CODE_COLUMN, "s_location_code")
    )
