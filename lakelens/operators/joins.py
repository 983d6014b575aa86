"""Joins that stay parallel when join keys are skewed.

Use `lookup` when skew is possible, `salted_lookup` when it is expected, and `tiled_join` for many-to-many
joins. Pass a table that is usually small through `broadcast_if_small` first, or through `store_for_join` if
it is expensive to compute.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lakelens.sources.storage import materialize, materialize_with_count

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
BITMAP_WORDS = MAX_BROADCAST_BYTES // 16
ROWS_PER_SALT = 5000
# More salts than this would only create more tasks than any cluster can run concurrently.
TOTAL_SALTS = 1_000_000
TILE_COLUMNS = ("left_part", "right_part")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if mismatched_keys := [key for key in keys if row_types[key] != table_types[key]]:
        raise TypeError(
            f"The keys {mismatched_keys} must have the same type on both sides, or they hash differently"
        )
    return xxhash64(*keys).alias("_key_hash")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle,
    and a table just grouped by the same keys is not reshuffled. Adding a derived join key forces that
    shuffle. Spark still broadcasts the table if its measured size is small enough.
    """
    key_hash = _key_hash(rows, table, keys)
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def count_rows_per_key(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the row count per key as `n_rows`."""
    return rows.groupBy(*keys).agg(count("*").alias("n_rows"))


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a salted `lookup` for rows known to be skewed, at the cost of an extra pass over their keys.

    Each hot key's rows are spread across as many tasks as needed by hashing `row_id`, and only the lookup rows
    for those keys are replicated. Each salt covers `ROWS_PER_SALT` rows, or `1 / TOTAL_SALTS` of all hot-key rows
    if that is larger, so the broadcast list of hot keys never exceeds `TOTAL_SALTS` entries.

    Pass `sizes` (see `count_rows_per_key`) to skip the extra pass. It only affects salting, so estimates suffice.
    """
    key_hash = _key_hash(rows, table, keys)
    observation = Observation()
    hot_keys = (
        (sizes or count_rows_per_key(rows, keys))
        .filter(col("n_rows") > ROWS_PER_SALT)
        .select(key_hash, "n_rows")
    )
    hot_keys = materialize(
        hot_keys.observe(observation, F.sum("n_rows").alias("n_rows"))
    )
    if not observation.get["n_rows"]:
        return lookup(rows, table, keys, how)
    rows_per_salt = max(ROWS_PER_SALT, observation.get["n_rows"] / TOTAL_SALTS)
    salt_counts = hot_keys.groupBy("_key_hash").agg(
        ceil(F.sum("n_rows") / rows_per_salt).alias("_n_salts")
    )
    salt_counts = broadcast(salt_counts.filter("_n_salts > 1"))
    n_salts = coalesce("_n_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(salt_counts, "_key_hash", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    salted_rows = with_salt(rows, pmod(xxhash64(row_id), n_salts))
    replicated_table = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def lookup_with_nulls(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe `lookup`, in which null keys match each other."""
    key_struct = struct(*keys).alias("_key")
    return (
        rows.select("*", key_struct)
        .join(table.select("*", key_struct).drop(*keys), "_key", how)
        .drop("_key")
    )


def with_group_total(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the per-group sum of `value_col` without moving each group into one partition, as a window would."""
    rows = materialize(rows)
    return lookup_with_nulls(
        rows,
        broadcast_if_small(rows.groupBy(*group_cols).agg(F.sum(value_col).alias(name))),
        group_cols,
    )


def _total_bytes() -> Column:
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0)).alias("n_bytes")


def _fits_in_bytes(rows: DataFrame, max_bytes: int) -> bool:
    return rows.agg(_total_bytes()).first().n_bytes <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure `rows` and add a broadcast hint if they fit in `max_bytes`; otherwise return them unchanged."""
    return broadcast(rows) if _fits_in_bytes(rows, max_bytes) else rows


def store_for_join(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Like `broadcast_if_small`, but compute `rows` only once by measuring them during materialization."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, _total_bytes()))
    return (
        broadcast(materialized)
        if observation.get["n_bytes"] <= max_bytes
        else materialized
    )


def build_key_filter(
    wanted: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that semi-joins rows to `wanted` on all of its columns, avoiding a full shuffle.

    If the keys are too large to broadcast, they are hashed into a fixed-size bitmap. The bitmap is broadcast
    instead and filters out most unmatched rows before the exact join.
    """
    keys = wanted.columns
    if _fits_in_bytes(wanted, max_bytes):
        return lambda rows: rows.join(broadcast(wanted), keys, "left_semi")
    word_idx = pmod(xxhash64(*keys), BITMAP_WORDS).alias("_word")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(*keys), 64))
    bitmap = broadcast(
        materialize(wanted.groupBy(word_idx).agg(bit_or(bit_mask).alias("_bits")))
    )

    def filter_rows(rows: DataFrame) -> DataFrame:
        candidates = (
            rows.select("*", word_idx)
            .join(bitmap, "_word")
            .filter(col("_bits").bitwiseAND(bit_mask) != 0)
        )
        # Including a bitmap column in the join key prevents Spark from running the exact join first.
        exact_keys = wanted.select("*", word_idx).join(bitmap, "_word")
        return candidates.join(exact_keys, [*keys, "_bits"], "left_semi").select(
            rows.columns
        )

    return filter_rows


def assign_join_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    tile_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Split a many-to-many join on `key` into tiles of at most roughly `tile_size` rows from each side.

    Adds `TILE_COLUMNS` to both DataFrames. Larger keys are split into parts by row ID hash, and each part is
    replicated for every part of the other side, so every pair of rows appears in exactly one tile.
    Both DataFrames are read twice.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    hot_keys, n_hot_keys = materialize_with_count(
        tagged_keys.groupBy(key)
        .agg(
            ceil(count_if("is_left") / tile_size).alias("n_left_part"),
            ceil(count_if(~col("is_left")) / tile_size).alias("n_right_part"),
        )
        .filter("n_left_part > 1 or n_right_part > 1")
    )
    if not n_hot_keys:
        single_tile = dict.fromkeys(TILE_COLUMNS, lit(0))
        return left.withColumns(single_tile), right.withColumns(single_tile)
    hot_keys = broadcast_if_small(hot_keys)

    def with_tile_columns(
        rows: DataFrame, row_id: str, part_col: str, other_part_col: str
    ) -> DataFrame:
        n_parts, n_other_parts = (
            coalesce(f"n_{part}", lit(1)) for part in (part_col, other_part_col)
        )
        return (
            rows.join(hot_keys, key, "left")
            .filter(n_other_parts > 0)
            .withColumn(part_col, pmod(xxhash64(row_id), n_parts))
            .withColumn(other_part_col, explode(sequence(lit(0), n_other_parts - 1)))
            .select(*rows.columns, *TILE_COLUMNS)
        )

    return with_tile_columns(left, left_id, *TILE_COLUMNS), with_tile_columns(
        right, right_id, *reversed(TILE_COLUMNS)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    tile_size: int = 1000,
) -> DataFrame:
    """Run a many-to-many inner join that spreads each hot key across multiple tasks."""
    left, right = assign_join_tiles(left, right, key, left_id, right_id, tile_size)
    return left.join(right.hint("merge"), [key, *TILE_COLUMNS]).drop(*TILE_COLUMNS)
