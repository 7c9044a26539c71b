"""A Bloom filter that drops most unmatched rows at scan time to reduce shuffle size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from labelyard.storage.scratch import materialize

# The filter has at most 2^20 rows (about 50 MB as a hash table).
_SLOT_BITS = 20


def _slot_index(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - _SLOT_BITS)


def _bit_mask(key_hash: Column) -> Column:
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    return bit1.bitwiseOR(bit2).bitwiseOR(bit3)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter backed by a DataFrame that is small enough to broadcast at any key count.

    There are no false negatives, and the false positive rate is about 2% at six million keys.
    Matching depends only on a value and its type, so all tables are filtered consistently.
    """

    slots: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Sieve":
        """Build a Bloom filter from the rows of `keys_df`."""
        key_hash = xxhash64(*keys_df.columns)
        by_slot = keys_df.groupBy(_slot_index(key_hash).alias("_slot"))
        return cls(by_slot.agg(bit_or(_bit_mask(key_hash)).alias("_bits")))

    def stored(self) -> "Sieve":
        """Materialize the filter for reuse across steps."""
        return Sieve(materialize(self.slots, "sieve"))

    def flag(
        self, df: DataFrame, output_column: str, *key_columns: Column | str
    ) -> DataFrame:
        """Add a boolean `output_column` indicating whether each row's key may be in the filter."""
        joined = self._join(df, xxhash64(*key_columns), "left")
        return joined.withColumn(output_column, isnotnull("_bits")).drop(
            "_slot", "_bits"
        )

    def passing(self, df: DataFrame, *key_columns: Column | str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, xxhash64(*key_columns), "left_semi")

    def failing(self, df: DataFrame, *key_columns: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, xxhash64(*key_columns), "left_anti")

    def _join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        missing_bits = _bit_mask(key_hash).bitwiseAND(bitwise_not("_bits"))
        join_condition = (col("_slot") == _slot_index(key_hash)) & (missing_bits == 0)
        return df.join(broadcast(self.slots), join_condition, how)
