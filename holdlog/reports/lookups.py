"""Data quality checks for the location and terminal lookup tables, with counts of affected holds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    lit,
    sort_array,
    when,
)

from holdlog.functions.numbers import sum_if
from holdlog.operators.locations import (
    get_valid_locations,
    normalize_code,
    parse_location_lines,
)
from holdlog.operators.routes import unpivot_route_endpoints
from holdlog.operators.snapshot import GROUP_CODE_COLUMN
from holdlog.operators.versions import filter_not_null


def find_unmatched_codes(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Return codes with no location name, suggesting any known code that differs only in case or padding."""
    normalized_code = normalize_code("code")
    suggestions = locations.groupBy(normalized_code.alias("folded")).agg(
        F.min("code").alias("suggested_code")
    )
    reason = (
        when(col("code").isNull(), "null_code")
        .when(col("is_listed").isNull(), "unknown_code")
        .otherwise("null_name")
    )
    return (
        unpivot_route_endpoints(history)
        .groupBy("code_role", "code")
        .agg(F.sum("versions").alias("versions"))
        .join(locations.withColumn("is_listed", lit(True)), "code", "left")
        .where(col("name").isNull())
        .withColumns(
            {
                "reason": reason,
                "folded": when(col("is_listed").isNull(), normalized_code),
            }
        )
        .join(suggestions, "folded", "left")
        .select("code_role", "code", "reason", "versions", "suggested_code")
    )


def find_duplicate_group_codes(
    groups: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Return duplicate terminal codes with the number of items and versions that reference each."""
    duplicates = (
        filter_not_null(groups, "code")
        .groupBy("code", "location_code")
        .count()
        .groupBy("code")
        .agg(
            F.sum("count").alias("listings"),
            sort_array(collect_list("location_code")).alias("location_codes"),
            (count("*") > 1).alias("is_ambiguous"),
        )
        .where(col("listings") > 1)
    )
    for name, referencing_df in {"item_count": items, "version_count": history}.items():
        usage_counts = referencing_df.groupBy(col(GROUP_CODE_COLUMN).alias("code")).agg(
            count("*").alias(name)
        )
        duplicates = duplicates.join(usage_counts, "code", "left").fillna({name: 0})
    return duplicates


def compute_reload_impact(
    lines: DataFrame, locations: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the codes that loading `lines` would add, remove or rename, with counts of affected holds."""
    old = locations.select(
        "code", col("name").alias("old_name"), lit(True).alias("in_old")
    )
    new = get_valid_locations(parse_location_lines(lines)).select(
        "code", col("name").alias("new_name"), lit(True).alias("in_new")
    )
    change_type = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "removed")
        .when(~equal_null("old_name", "new_name"), "renamed")
    )
    diff = old.join(new, "code", "full").select(
        "code", change_type.alias("change_type"), "old_name", "new_name"
    )
    role_aggs = [
        sum_if(col("code_role") == role, "versions").alias(f"as_{role}")
        for role in ("source", "pickup")
    ]
    usage_counts = unpivot_route_endpoints(history).groupBy("code").agg(*role_aggs)
    return (
        filter_not_null(diff, "change_type")
        .join(usage_counts, "code", "left")
        .fillna(0, ["as_source", "as_pickup"])
    )
