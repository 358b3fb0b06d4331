"""Bloom filters built and queried with Spark SQL, and filter cascades for exact membership tests."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bool_or,
    col,
    decode,
    expr,
    forall,
    lit,
    pmod,
    shiftright,
    substring,
    when,
    xxhash64,
)

from wearline.plans.staging import materialize

# A filter is sent to the executors as a literal in the query plan, so its size is capped.
MAX_FILTER_BYTES = 16 << 20
# With fewer bits per key, the false positive rate of a cascade level would exceed 50%.
MIN_CASCADE_BITS_PER_KEY = 1.5


def _bit_position(key: Column, number: Column, seed: int, num_bytes: int) -> Column:
    return pmod(xxhash64(lit(seed), number, key), lit(8 * num_bytes)).cast("int")


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that can return false positives but never false negatives."""

    bits: bytes
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, count: int, bits_per_key: float = 10, seed: int = 0
    ) -> BloomFilter:
        """Build a filter from a single-column DataFrame of ``count`` keys.

        The size is capped at ``MAX_FILTER_BYTES``; beyond that, more keys raise the false positive rate.
        """
        num_bytes = min(
            8 * math.ceil(max(count, 1) * bits_per_key / 64), MAX_FILTER_BYTES
        )
        num_hashes = max(
            1, round(math.log(2) * min(bits_per_key, 8 * num_bytes / max(count, 1)))
        )
        probes_df = keys_df.toDF("key").selectExpr(
            "key", f"explode(sequence(1, {num_hashes})) AS number"
        )
        positions_df = probes_df.select(
            _bit_position(col("key"), col("number"), seed, num_bytes).alias("bit")
        )
        words_df = positions_df.groupBy(expr("bit DIV 64 AS word")).agg(
            expr("bit_or(shiftleft(1L, bit % 64))")
        )
        bits = bytearray(num_bytes)
        for word_index, value in words_df.collect():
            bits[8 * word_index : 8 * word_index + 8] = value.to_bytes(
                8, "little", signed=True
            )
        return cls(bytes(bits), num_hashes, seed)

    def might_contain(self, key: Column) -> Column:
        def is_bit_set(number: Column) -> Column:
            bit = _bit_position(key, number, self.seed, len(self.bits))
            byte = substring(lit(self.bits), shiftright(bit, 3) + 1, 1)
            return bit_get(F.ascii(decode(byte, "ISO-8859-1")), bit % 8) == 1

        return forall(expr(f"sequence(1, {self.hashes})"), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """An exact membership test for the keys of a known universe (Larisch et al., "CRLite", 2017).

    Level 0 holds the members. Level 1 holds the false positives of level 0 (non-members), level 2 those of level 1
    (members), and so on until a level has none. The first level that rejects a key determines its membership.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int,
        bits_per_key: float = 10,
    ) -> BloomFilterCascade:
        """Build a cascade from two single-column DataFrames, which may contain duplicate keys.

        The universe, of at most ``universe_size`` keys, is scanned once and never shuffled. Level 0 is sized just large
        enough to yield no more false positives than it has members. The cascade therefore grows with the number of
        members, but only logarithmically with the size of the universe.
        """
        included_df = materialize(members_df.toDF("key").distinct())
        excluded_df = universe_df.toDF("key")
        num_excluded = universe_size
        levels: list[BloomFilter] = []
        while count := included_df.count():
            if count * MIN_CASCADE_BITS_PER_KEY > 8 * MAX_FILTER_BYTES:
                raise ValueError(
                    f"A level of {count} keys is too large for a cascade; split the list or the corpus."
                )
            level_bits_per_key = max(
                bits_per_key,
                MIN_CASCADE_BITS_PER_KEY,
                math.log2(1 + num_excluded / count) / math.log(2),
            )
            levels.append(
                BloomFilter.of(included_df, count, level_bits_per_key, seed=len(levels))
            )
            false_positives_df = excluded_df.filter(
                levels[-1].might_contain(col("key"))
            )
            if len(levels) == 1:
                false_positives_df = _exclude_members(false_positives_df, included_df)
            included_df, excluded_df, num_excluded = (
                materialize(false_positives_df),
                included_df,
                count,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for members and universe keys; other keys may be false positives."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.might_contain(key), is_member).otherwise(
                depth % 2 == 1
            )
        return is_member


def _exclude_members(keys_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the distinct non-member keys. Uses an aggregation so that hot keys are combined before the shuffle."""
    tagged_df = keys_df.withColumn("member", lit(False)).union(
        members_df.withColumn("member", lit(True))
    )
    return (
        tagged_df.groupBy("key")
        .agg(bool_or("member").alias("member"))
        .filter("NOT member")
        .select("key")
    )


def split_by_ids(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``id`` is in ``ids_df`` and the rest. Only Bloom filter matches are joined."""
    ids_df = ids_df.select("id")
    is_candidate = BloomFilter.of(ids_df, ids_df.count()).might_contain(col("id"))
    candidates_df = df.filter(is_candidate)
    unmatched_df = df.filter(~is_candidate).unionByName(
        candidates_df.join(ids_df, "id", "left_anti")
    )
    return candidates_df.join(ids_df, "id", "left_semi"), unmatched_df
