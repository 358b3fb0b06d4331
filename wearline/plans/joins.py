"""Null-safe and skew-aware equi-joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wearline.functions.sql import to_column_map, ident, to_aliased_columns
from wearline.plans.sizing import MAX_SHARES, get_skew_threshold, fits_broadcast
from wearline.plans.staging import materialize

SAMPLES_PER_SHARE = 50
HEAVY_KEYS = 512
BLOOM_BITS_PER_KEY = 32
# Spark's bitmaps have a fixed size. The Bloom filter is broadcast, so cap it at 32 MB and accept more false positives.
BITMAP_BITS, MAX_BITMAPS = 32768, 8192


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each join key column."""
    if not keys:
        raise ValueError("A join needs at least one key column.")
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{ident(key)} <=> {ident(alias)}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    if how == "full":
        coalesced_keys = {
            key: f"coalesce({ident(key)}, {ident(alias)})"
            for key, alias in right_aliases.items()
        }
        joined = joined.withColumns(to_column_map(coalesced_keys))
    return joined.drop(*right_aliases.values())


def sift(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup_df`` and rows whose keys are not.

    Uses a single-hash Bloom filter. A selective join on a large, wide table then only needs the first DataFrame.
    """
    n_bitmaps = min(
        math.ceil(lookup_df.count() * BLOOM_BITS_PER_KEY / BITMAP_BITS) or 1,
        MAX_BITMAPS,
    )
    # Cast keys to a common type, since equal values of different types can hash differently.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = xxhash64(
        *(col(ident(field.name)).cast(field.dataType) for field in key_schema)
    )
    bit_position = {
        "_bitmap": pmod(shiftright(key_hash, 32), lit(n_bitmaps)),
        "_bit": pmod(key_hash, lit(BITMAP_BITS)),
    }
    key_bits = (
        lookup_df.withColumns(bit_position).select(*bit_position).repartition("_bitmap")
    )
    bloom_filter = materialize(
        key_bits.groupBy("_bitmap").agg(
            *to_aliased_columns(_bits="bitmap_construct_agg(_bit)")
        )
    )
    probed = df.withColumns(bit_position).join(
        broadcast(bloom_filter), "_bitmap", "left"
    )
    is_bit_set = "bit_get(ascii(decode(substring(_bits, INT(_bit DIV 8) + 1, 1), 'ISO-8859-1')), INT(_bit % 8)) <=> 1"
    columns = list(map(ident, df.columns))
    return probed.filter(is_bit_set).selectExpr(*columns), probed.filter(
        f"NOT ({is_bit_set})"
    ).selectExpr(*columns)


class SkewAwareLookup:
    """A lookup table with one row per key, for joining onto data with skewed join keys.

    The table is materialized once and broadcast if it is small enough. Otherwise both sides are shuffled and skewed
    keys are salted: their rows are spread over several tasks, and the lookup row is replicated for each salt. Adaptive
    query execution cannot be relied on here: it does not handle skew when one side comes directly from an aggregation.

    ``weight`` optionally names a column holding each key's frequency. If the table is too large to broadcast, its most
    frequent keys are still broadcast, and only the rows for the remaining keys are shuffled.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        self._is_small = fits_broadcast(self.table)
        self._heavy = None
        if weight and not self._is_small:
            heavy_keys = materialize(self.table.orderBy(desc(weight)).limit(HEAVY_KEYS))
            self._heavy = broadcast(heavy_keys) if fits_broadcast(heavy_keys) else None

    def attach(
        self,
        df: DataFrame,
        salt_by: str,
        how: str = "left",
        after_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Join the lookup table onto ``df`` (left, inner, left_semi or left_anti).

        ``salt_by`` names a column of ``df`` that varies within a key, such as a row id. The salt is derived from its
        hash rather than chosen at random, so a retried task sends rows to the same partitions. ``after_shuffle`` is
        applied to the joined rows that may have been shuffled.
        """
        if self._is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        if self._heavy is None or how not in ("left", "inner"):
            return after_shuffle(self._shuffled(df, salt_by, how))
        shuffle_joined = self._shuffled(
            null_safe_join(df, self._heavy, self.keys, "left_anti"), salt_by, how
        )
        return null_safe_join(df, self._heavy, self.keys).unionByName(
            after_shuffle(shuffle_joined)
        )

    def _shuffled(self, df: DataFrame, salt_by: str, how: str) -> DataFrame:
        skew_threshold = get_skew_threshold(df)
        if skew_threshold is None:
            return null_safe_join(df, self.table, self.keys, how)

        skewed_keys = broadcast(self._oversized_keys(df, skew_threshold))
        salted = null_safe_join(df, skewed_keys, self.keys, "left").withColumns(
            to_column_map(
                _salt=f"pmod(xxhash64({ident(salt_by)}), coalesce(_salts, 1))"
            )
        )
        replicated_lookup = null_safe_join(
            self.table, skewed_keys, self.keys, "left"
        ).withColumns(
            to_column_map(_salt="explode(sequence(0L, coalesce(_salts, 1) - 1))")
        )
        return null_safe_join(
            salted.drop("_salts"),
            replicated_lookup.drop("_salts"),
            [*self.keys, "_salt"],
            how,
        ).drop("_salt")

    def _oversized_keys(self, df: DataFrame, skew_threshold: int) -> DataFrame:
        """Estimate the number of salts for each skewed key. This only affects partition balance, never the result."""
        fraction = min(1.0, SAMPLES_PER_SHARE / skew_threshold)
        sample = df.select(*self.keys).sample(fraction, seed=0)
        salt_counts = sample.groupBy(*self.keys).agg(
            *to_aliased_columns(_salts=f"ceil(count(*) / {fraction * skew_threshold}D)")
        )
        return materialize(
            salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_SHARES)
        )
