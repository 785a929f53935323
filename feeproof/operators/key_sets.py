"""Selects the rows affected by an incoming batch from a much larger table, without shuffling that table."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr

from feeproof.operators.joins import fits_broadcast, null_safe_join
from feeproof.sources.scratch import checkpoint

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at ten million keys.
FILTER_WORDS = 2**21
BITS_PER_KEY = 3
# Above this many keys per word, the false positive rate would exceed one third.
MAX_KEYS_PER_WORD = 24


class KeySet:
    """The set of values in the `key` column of a materialized DataFrame.

    Small sets are broadcast. Larger sets broadcast a blocked Bloom filter instead, and only the rows that pass it are
    shuffled for the exact comparison. Sets large enough to saturate the filter fall back to a regular join.
    """

    def __init__(self, df: DataFrame, key: str = "operation_id") -> None:
        self.key = key
        self._keys = df.select(key)
        self._is_small = fits_broadcast(self._keys)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._is_small:
            return self._compare(df, broadcast(self._keys), "left_semi")
        candidates = df if self._saturates else self._filtered(df, passing=True)
        return self._compare(candidates, self._keys.distinct(), "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._is_small:
            return self._compare(df, broadcast(self._keys), "left_anti")
        if self._saturates:
            return self._compare(df, self._keys.distinct(), "left_anti")
        false_positives = self._compare(
            self._filtered(df, passing=True), self._keys.distinct(), "left_anti"
        )
        return self._filtered(df, passing=False).union(false_positives)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without shuffling it.

        Rows with the same key end up on the same side. Unlike in `keep` and `drop`, key matching is null-safe.
        """
        if self._is_small:
            keys = broadcast(self._keys)
            return null_safe_join(df, keys, [self.key], "left_semi"), null_safe_join(
                df, keys, [self.key], "left_anti"
            )
        if self._saturates:
            return df, df.limit(0)
        return self._filtered(df, passing=True), self._filtered(df, passing=False)

    def _compare(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.join(keys, self.key, how).selectExpr(*df.columns)

    def _filtered(self, df: DataFrame, passing: bool) -> DataFrame:
        probed = self._hashed(df).join(broadcast(self._filter), "_word", "left")
        return probed.filter(f"((_bits & _set_bits) <=> _bits) = {passing}").selectExpr(
            *df.columns
        )

    @cached_property
    def _saturates(self) -> bool:
        return (
            self._keys.agg(approx_count_distinct(self.key)).first()[0]
            > MAX_KEYS_PER_WORD * FILTER_WORDS
        )

    @cached_property
    def _filter(self) -> DataFrame:
        return checkpoint(
            self._hashed(self._keys)
            .groupBy("_word")
            .agg(expr("bit_or(_bits) AS _set_bits"))
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        # The upper 32 bits of the hash select the word. Each 6-bit group of the lower bits selects a bit in that word.
        key_hash = f"xxhash64({self.key})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
        return df.selectExpr(
            "*",
            f"pmod(shiftright({key_hash}, 32), {FILTER_WORDS}) AS _word",
            f"{bitmask} AS _bits",
        )


def reduce_duplicates(
    df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply `deduplicate`, which must select among each key's stored rows and leave rows with unique keys unchanged.

    For large inputs, keys are counted first so that rows with unique keys can skip the deduplication shuffle. If
    `df` is expensive to compute, pass the stored table it was selected from as `keys_from`.
    """
    keys = (df if keys_from is None else keys_from).select(key)
    if fits_broadcast(keys):
        return deduplicate(df)
    duplicate_keys = checkpoint(
        keys.groupBy(key).count().filter("count > 1").select(key)
    )
    candidates, unique_rows = KeySet(duplicate_keys, key).split(df)
    return deduplicate(candidates).unionByName(unique_rows)
