"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdlog.plans import audits, holds, models, network, refresh, routes, shelves

Query = Callable[..., DataFrame]


def queries_by_name() -> dict[str, Query]:
    """Return this package's functions whose first parameters are `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in (routes, holds, shelves, network, audits, models, refresh)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_query_parameters(query: Query) -> dict[str, type]:
    """Return the names and types of a query's parameters after `spark` and `data_dir`."""
    return {
        name: parameter.annotation
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
