"""Row-level data quality rules. A rule is a named condition that fails when it evaluates to false or null."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, when


def passes_rules(rules: Mapping[str, Column]) -> Column:
    """Return a non-null boolean column indicating whether the row passes all rules."""
    return reduce(and_, rules.values()).eqNullSafe(True)


def find_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that fail any rule, with the names of those rules listed alphabetically in `failed_rules`."""
    failed_rules = [when(~rules[name].eqNullSafe(True), name) for name in sorted(rules)]
    return df.filter(~passes_rules(rules)).withColumn(
        "failed_rules", array_compact(array(*failed_rules))
    )


def drop_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given string columns is null or empty."""
    return df.filter(reduce(and_, (col(column) != "" for column in columns)))
