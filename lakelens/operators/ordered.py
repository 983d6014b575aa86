"""Row numbers and running totals over groups of any size.

A plain window function sorts a whole group in one task. These operators split each group into ordered blocks,
process each block independently, and then offset its results by the total of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from lakelens.sources.storage import materialize

BLOCK_BITS = 14


def counter_block(counter_col: Column | str) -> Column:
    """Return the block ID for rows ordered by a counter. Each block covers 16,384 consecutive values."""
    return shiftright(counter_col, BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add per-group running `sums` and `maxima` through the current row, named by key. `order_by` must have no ties.

    `block` must be non-decreasing in the sort order. It defaults to Spark's range partition ID. Range boundaries
    are sampled, so the partitioned rows are materialized to ensure that retried tasks see the same blocks.
    """
    if block is None:
        partitioned_df = df.repartitionByRange(*group_cols, *order_by)
        df = materialize(partitioned_df.withColumn("_block", spark_partition_id()))
    else:
        df = df.withColumn("_block", block)
    # A struct join key also matches groups whose key columns are null.
    block_key = struct(*group_cols, "_block").alias("_slot")
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    offset_cols = {
        f"_before_{name}": (F.sum if name in sums else F.max)(name).over(
            preceding_blocks
        )
        for name in aggregates
    }
    offsets = (
        df.groupBy(*group_cols, "_block")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(block_key, *(value.alias(name) for name, value in offset_cols.items()))
        .dropna(how="all", subset=list(offset_cols))
    )
    running_window = (
        Window.partitionBy("_slot")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.select("*", block_key)
        .withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .join(offsets, "_slot", "left")
        .withColumns(
            {name: col(name) + coalesce(f"_before_{name}", lit(0)) for name in sums}
        )
        .withColumns({name: greatest(name, f"_before_{name}") for name in maxima})
        .drop("_slot", "_block", *offset_cols)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add a single running sum. See `with_running_aggregates`."""
    return with_running_aggregates(
        df, group_cols, order_by, {output_col: value}, {}, block
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group, or across the whole DataFrame if `group_cols` is empty."""
    return with_running_total(df, group_cols, order_by, lit(1), output_col, block)


def collect_ordered_list(
    df: DataFrame, group_col: str, counter_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group, with its values collected into an array ordered by `counter_col`.

    Blocks are sorted independently and then concatenated. Use this when the array itself is the desired output.
    """
    blocks = df.groupBy(group_col, counter_block(counter_col).alias("block")).agg(
        sort_array(collect_list(struct(counter_col, value_col)))[value_col].alias(
            "part"
        )
    )
    parts = sort_array(collect_list(struct("block", "part")))["part"]
    return blocks.groupBy(group_col).agg(flatten(parts).alias(output_col))
