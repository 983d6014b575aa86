"""Top-k selection over a whole table or per group.

Spark optimizes a literal filter on `row_number` into a limit that every task applies before the shuffle (for
limits up to `spark.sql.optimizer.windowGroupLimitThreshold`), so a skewed group shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from lakelens.operators.ordered import with_row_numbers

# Default value of `spark.sql.optimizer.windowGroupLimitThreshold`.
MAX_PUSHDOWN_LIMIT = 1000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `rank_col`."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def top_per_group_with_limit(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit_col: str,
) -> DataFrame:
    """Like `top_per_group`, but read each group's k, which may be arbitrarily large, from `limit_col`."""
    small_k_df = top_per_group(
        df.filter(col(limit_col) <= MAX_PUSHDOWN_LIMIT),
        group_cols,
        order_by,
        MAX_PUSHDOWN_LIMIT,
    )
    large_k_df = with_row_numbers(
        df.filter(col(limit_col) > MAX_PUSHDOWN_LIMIT), group_cols, order_by, "rank"
    )
    return small_k_df.unionByName(large_k_df).filter(col("rank") <= col(limit_col))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by `recency_cols` descending with nulls last."""
    return first_per_key(df, keys, [desc_nulls_last(column) for column in recency_cols])


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows of the table, with a 1-based rank in `rank_col`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )
