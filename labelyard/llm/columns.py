"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast column `col_name` to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), func)[0]


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) by hashing `seed` and `columns`."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)
