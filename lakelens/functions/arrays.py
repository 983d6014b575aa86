"""Expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lower,
    sort_array,
    transform,
    trim,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `func`.

    Spark otherwise re-evaluates an expression referenced in an array lambda for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def name_set(names: Column | str) -> Column:
    """Trim, lowercase, deduplicate and sort an array of names, dropping null and blank entries."""
    normalized = transform(names, lambda name: lower(trim(name)))
    distinct_names = sort_array(
        array_distinct(F.filter(normalized, lambda name: name != ""))
    )
    return coalesce(distinct_names, array())
