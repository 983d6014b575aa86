"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., IEEE S&P 2017).

Level 0 holds the member keys. Level 1 holds the false positives of level 0 within a known universe, level 2 holds
the members that are false positives of level 1, and so on until a level has no false positives. Size grows linearly
with the number of members and only logarithmically with the universe size. No Python runs on the executors.
"""

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from lakelens.sources.storage import materialize_with_count

# Target false positive rate per level. Each level costs a few Spark jobs, so this is lower than the rate of 0.5
# that would minimise the number of bits.
ERROR_RATE = 1 / 64
MAX_CASCADE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose bits are stored in 64-bit `words`."""

    seed: int
    n_hashes: int
    n_words: int
    words: tuple[int, ...] = field(default=(), repr=False)

    @classmethod
    def sized(cls, seed: int, n_keys: int, error_rate: float) -> "BloomFilter":
        """Create an empty filter optimally sized for `n_keys` and `error_rate`."""
        n_hashes = max(math.ceil(-math.log2(error_rate)), 1)
        return cls(seed, n_hashes, math.ceil(n_keys * n_hashes / math.log(2) / 64))

    def filled(self, keys: DataFrame) -> "BloomFilter":
        """Return a copy of the filter populated from the `key` column. Collects at most `n_words` rows."""
        bits = keys.select(explode(self._bits(col("key"))).alias("bit"))
        words = bits.groupBy(shiftright("bit", 6)).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        words_by_index = dict(words.collect())
        return replace(
            self, words=tuple(words_by_index.get(i, 0) for i in range(self.n_words))
        )

    def might_contain(self, key: Column) -> Column:
        # Sending one string to the JVM is much faster than a literal per word, and it is constant-folded to an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(bit: Column) -> Column:
            return (
                getbit(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(self._bits(key), is_set)

    def _bits(self, key: Column) -> Column:
        hashes = (xxhash64(lit(self.seed), lit(i), key) for i in range(self.n_hashes))
        return array(*(pmod(key_hash, lit(64 * self.n_words)) for key_hash in hashes))


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether the key is a member. The result is exact only for members and keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    error_rate: float = ERROR_RATE,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade that distinguishes `members` from all other keys in `universe`.

    Both DataFrames have a single non-null `key` column and may contain duplicates. The universe is scanned twice, and
    only the few keys that pass level 0 are shuffled. The cascade is embedded in every query that uses it, so
    `ValueError` is raised if it would exceed `max_bytes`, at about four bytes per member.
    """
    included, n_included = materialize_with_count(members.distinct())
    excluded = universe
    n_excluded = universe.agg(approx_count_distinct("key")).first()[0]
    levels: list[BloomFilter] = []
    while n_included:
        level = BloomFilter.sized(
            len(levels), n_included, min(error_rate, n_included / max(n_excluded, 1))
        )
        if (
            8 * sum(bloom_filter.n_words for bloom_filter in (*levels, level))
            > max_bytes
        ):
            raise ValueError(f"The list needs a cascade of more than {max_bytes} bytes")
        levels.append(level.filled(included))
        positives = excluded.filter(levels[-1].might_contain(col("key")))
        false_positives, n_false_positives = materialize_with_count(
            positives.distinct().exceptAll(included)
        )
        included, n_included, excluded, n_excluded = (
            false_positives,
            n_false_positives,
            included,
            n_included,
        )
    return BloomCascade(tuple(levels))
