"""General-purpose column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, isnotnull, lit


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal. Constant folding parses it once, at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def is_one_of(col_name: str, values: Iterable[str]) -> Column:
    """Check whether a column equals any of ``values``. Null input returns false, not null."""
    return isnotnull(col_name) & col(col_name).isin(list(values))


def prevent_inlining(value: Column) -> Column:
    """Wrap a top-level column so the optimizer does not inline it into later filters or lambdas."""
    return explode(array(value))
