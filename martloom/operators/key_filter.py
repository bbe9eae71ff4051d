"""A Bloom filter for pruning rows by key before a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
)

_MOST_WORDS = 2**19


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of 64-bit hashes, stored as a DataFrame of bitset words.

    It is always small enough to broadcast and has no false negatives. The false positive rate is
    about 3% at 3 million hashes and rises as more are added, so an exact check must follow.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column) -> "KeyFilter":
        """Build a filter from all key hashes in `df`."""
        by_word = df.groupBy(_word_index(key_hash).alias("_word"))
        return cls(by_word.agg(bit_or(_bit_mask(key_hash)).alias("_bits")))

    @classmethod
    def of_repeats(cls, df: DataFrame, key_hash: Column) -> "KeyFilter":
        """Build a filter from the duplicate key hashes in `df`. Only hashes are shuffled."""
        counts_df = df.groupBy(key_hash.alias("key_hash")).count()
        return cls.of(counts_df.filter(col("count") > 1), col("key_hash"))

    def union(self, other: "KeyFilter") -> "KeyFilter":
        """Return a merged filter that matches every hash matched by either filter."""
        by_word = self.words.union(other.words).groupBy("_word")
        return KeyFilter(by_word.agg(bit_or("_bits").alias("_bits")))

    def possible(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter.

        Rows with the same hash are either all kept or all dropped.
        """
        return self._join(df, key_hash, "left_semi")

    def ruled_out(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash is definitely absent, the complement of `possible`."""
        return self._join(df, key_hash, "left_anti")

    def _join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        missing_bits = _bit_mask(key_hash).bitwiseAND(bitwise_not("_bits"))
        might_contain = (col("_word") == _word_index(key_hash)) & (missing_bits == 0)
        return df.join(broadcast(self.words), might_contain, how)


def _word_index(key_hash: Column) -> Column:
    return shiftright(key_hash, 12).bitwiseAND(_MOST_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    def single_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return single_bit_mask(0).bitwiseOR(single_bit_mask(6))
