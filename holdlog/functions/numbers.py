"""Integer arithmetic and aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def sum_if(condition: Column, value_column: str) -> Column:
    """Sum `value_column` over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_column))), lit(0))
