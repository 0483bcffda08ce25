"""Joins between a DataFrame with skewed keys and a lookup table with few rows per key."""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from chartsift.functions.columns import complex_literal
from chartsift.operators.sizing import fits_broadcast, find_hot_groups

# Small salt buckets balance out under hash partitioning; collisions between large ones cause skew.
SALTS_PER_PARTITION = 8


class SaltedJoiner:
    """Salts joins on ``key`` to distribute each hot key's rows across multiple partitions.

    Hot keys are detected once, by counting the key hashes in ``rows``.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        hot_keys, rows_per_partition = find_hot_groups(rows, xxhash64(key))
        self._salts = {
            key_hash: math.ceil(SALTS_PER_PARTITION * n / rows_per_partition)
            for key_hash, n in hot_keys
        }

    def join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Run an inner, left, left_semi or left_anti join, replicating only hot-key table rows."""
        if not self._salts:
            return rows.join(table, self.key, how)
        salt_counts = complex_literal(self._salts, "map<string, int>")
        n_salts = coalesce(
            try_element_at(salt_counts, xxhash64(self.key).cast("string")), lit(1)
        )
        # The partition ID spreads exact duplicates and, unlike a random salt, is stable on retry.
        salted = rows.withColumn(
            "salt", pmod(F.hash(spark_partition_id(), "*"), n_salts)
        )
        replicated = table.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [self.key, "salt"], how).drop("salt")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a salted join. Pass ``keys_from`` to find hot keys in a cheaper source than ``rows``."""
    return SaltedJoiner(rows if keys_from is None else keys_from, key).join(
        rows, table, how
    )


class LookupTable:
    """A lookup table joined on ``key``: broadcast if its measured size allows, otherwise salted."""

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.table)

    def join(
        self, rows: DataFrame, how: str, subset: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table, or to a ``subset`` that must be no larger than the table."""
        table = self.table if subset is None else subset
        if self.is_small:
            return rows.join(broadcast(table), self.key, how)
        return salted_join(rows, table, self.key, how)
