"""Jaccard similarity join using MinHash LSH (Broder, 1997), with exact verification of every candidate pair."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    size,
)

from lakelens.functions.arrays import bind
from lakelens.functions.vectors import from_matrix
from lakelens.operators.joins import lookup, tiled_join
from lakelens.sources.storage import materialize

# Approximate similarity of unrelated texts, caused by shared high-frequency words.
BACKGROUND_SIMILARITY = 0.1


class Banding(NamedTuple):
    """LSH parameters: two sets are candidates if all `band_length` min-hashes match in any of `n_bands` bands."""

    n_bands: int
    band_length: int

    @classmethod
    def fitting(
        cls, n_sets: int, threshold: float, false_negative_rate: float = 0.01
    ) -> "Banding":
        """Choose a band length that limits random collisions, and enough bands to meet the false negative rate.

        With a fixed band length, random collisions would grow quadratically with the number of sets.
        """
        if not 0 < threshold < 1:
            raise ValueError(f"The threshold must be between 0 and 1, not {threshold}")
        band_length = max(3, math.ceil(math.log(n_sets + 1, 1 / BACKGROUND_SIMILARITY)))
        return cls(
            math.ceil(
                math.log(false_negative_rate) / math.log1p(-(threshold**band_length))
            ),
            band_length,
        )

    def keys(self, members: Column | str) -> Column:
        """Compute the band keys of a non-empty set whose members are already 64-bit hashes."""
        odd_multipliers = np.random.PCG64(0).random_raw(tuple(self)) | np.uint64(1)

        @arrow_udf("array<bigint>")
        def minhash_bands(sets: pa.Array) -> pa.Array:
            hashes = sets.flatten().to_numpy().view(np.uint64)
            sizes = sets.value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            keys = np.zeros((len(odd_multipliers), len(sets)), dtype=np.uint64)
            for band, multipliers in enumerate(odd_multipliers):
                for multiplier in multipliers:
                    keys[band] = keys[band] * multiplier + np.minimum.reduceat(
                        hashes * multiplier, offsets
                    )
            return from_matrix(np.ascontiguousarray(keys.T).view(np.int64))

        return minhash_bands(members)


def find_similar_sets(
    sets: DataFrame,
    banding: Banding,
    threshold: float,
    as_right: Column,
    wanted: Column,
) -> DataFrame:
    """Return `(left_set_id, right_set_id, similarity)` pairs at or above the threshold, including self-pairs.

    `sets` holds distinct sets as `set_id` and `members`. `as_right` filters the right side of the join.
    `wanted` filters candidate pairs on their other columns, prefixed `left_` and `right_`, before members are joined.
    """
    sets = materialize(
        sets.withColumns({"size": size("members"), "bands": banding.keys("members")})
    )
    sides = {
        side: df.toDF(*(f"{side}_{name}" for name in df.columns))
        for side, df in (("left", sets), ("right", sets.filter(as_right)))
    }
    banded = [
        df.withColumn("band", explode(f"{side}_bands")).drop(
            f"{side}_bands", f"{side}_members"
        )
        for side, df in sides.items()
    ]
    size_filter = (
        least("left_size", "right_size") / greatest("left_size", "right_size")
        >= threshold
    )
    pair_cols = ["left_set_id", "right_set_id"]
    pairs = (
        tiled_join(*banded, "band", *pair_cols)
        .filter(wanted & size_filter)
        .select(pair_cols)
        .distinct()
    )
    for side, df in sides.items():
        pairs = lookup(
            pairs,
            df.select(f"{side}_set_id", f"{side}_members", f"{side}_size"),
            [f"{side}_set_id"],
        )
    intersection_size = size(array_intersect("left_members", "right_members"))
    similarity = bind(
        intersection_size, lambda n: n / (col("left_size") + col("right_size") - n)
    )
    return pairs.select(*pair_cols, similarity.alias("similarity")).filter(
        col("similarity") >= threshold
    )
