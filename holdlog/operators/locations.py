"""Parse the location lookup table from raw lines and resolve location codes to names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    trim,
    when,
)

from holdlog.operators.joins import join_by_key


def parse_location_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered, tab-separated lines into `code` and `name`, and validate each line.

    `rejection` is 'empty_code', 'repeated_code' if an earlier line has the same code, or null for a valid
    line. Fields after the second are dropped, and whitespace is not trimmed.
    """
    fields = split(regexp_replace("line", r"\r\z", ""), "\t")
    parsed = lines.withColumns(
        {"code": _unquote(get(fields, 0)), "name": _unquote(get(fields, 1))}
    )
    first_lines = parsed.groupBy("code").agg(F.min("line_no").alias("first_line_no"))
    rejection = (
        when(col("code") == "", "empty_code")
        .when(col("line_no") > col("first_line_no"), "repeated_code")
        .alias("rejection")
    )
    return join_by_key(parsed, first_lines, ["code"], "inner").select(
        "line_no", "line", "code", "name", rejection
    )


def get_valid_locations(parsed_lines: DataFrame) -> DataFrame:
    """Return the `code` and `name` of each valid line."""
    return parsed_lines.where(col("rejection").isNull()).select("code", "name")


def with_location_name(
    df: DataFrame, locations: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    """Add `name_column` with the location name for `code_column`, or null if there is no exact match.

    Intended for aggregated data, which is not skewed by location.
    """
    lookup = locations.select(
        col("code").alias(code_column), col("name").alias(name_column)
    )
    return df.join(lookup, code_column, "left").select(*df.columns, name_column)


def normalize_code(code_column: str) -> Column:
    """Trim the code and lowercase its ASCII letters."""
    return translate(trim(code_column), ascii_uppercase, ascii_lowercase)


def _unquote(field: Column) -> Column:
    is_quoted = (length(field) >= 2) & field.startswith('"') & field.endswith('"')
    unquoted = substring(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
