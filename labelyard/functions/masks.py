"""Integer sets, such as frame numbers, encoded as 64-bit bitmasks.

Integers are bucketed into 64-bit *words*. A set has one row per word and one bit per member. For
example, frames 1, 3 and 64 take two rows: word 0 with mask 0b1010, and word 1 with mask 0b1.
Row size is fixed regardless of set size, membership tests are equi-joins on the word, and `bit_or`
combines members of the same word before the shuffle.

Arguments are column names or other SQL expressions. Masks are relative to the row's `word` column,
and any value looked up in a mask must fall within that word.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

WORD_SIZE = 64


def _bit_sql(value: str) -> str:
    return f"shiftleft(1L, ({value}) & 63)"


def _bits_below_sql(mask: str, value: str) -> str:
    return f"({mask}) & ~shiftleft(-1L, ({value}) & 63)"


def word_index(value: str) -> Column:
    """Return the index of the word containing `value`. Negative values have negative indices."""
    return expr(f"shiftright(bigint({value}), 6)")


def bit_mask(value: str) -> Column:
    """Return the single-bit mask for `value` within its word."""
    return expr(_bit_sql(value))


def collect_mask(value: str, condition: str = "true") -> Column:
    """Aggregate one word's values into a mask, using only rows that satisfy `condition`."""
    return expr(f"bit_or(if({condition}, {_bit_sql(value)}, 0L))")


def range_mask(first: str, last: str) -> Column:
    """Return the mask for the inclusive range `first` to `last`, clipped to the row's word."""
    low_shift = f"greatest(({first}) - word * 64, 0L)"
    high_shift = f"greatest(word * 64 + 63 - ({last}), 0L)"
    mask = f"shiftleft(-1L, {low_shift}) & shiftrightunsigned(-1L, {high_shift})"
    return expr(f"if({low_shift} + {high_shift} < 64, {mask}, 0L)")


def intersect_masks(mask: str, other: str) -> Column:
    """Return the intersection of two masks."""
    return expr(f"({mask}) & ({other})")


def subtract_mask(mask: str, other: str) -> Column:
    """Return the members of `mask` that aren't in `other`. A null `other` is treated as empty."""
    return expr(f"({mask}) & ~coalesce({other}, 0L)")


def contains(mask: str, value: str) -> Column:
    """Return whether `mask` contains `value`."""
    return expr(f"(({mask}) & {_bit_sql(value)}) != 0")


def min_member(mask: str) -> Column:
    """Return the smallest member of `mask`, or null if it is empty."""
    # Subtracting 1 sets all bits below the lowest set bit. Clear the sign bit to avoid overflow.
    trailing_zeros = f"((({mask}) & {2**63 - 1}L) - 1) & ~({mask})"
    return expr(f"if(({mask}) != 0, word * 64 + bit_count({trailing_zeros}), NULL)")


def max_member(mask: str) -> Column:
    """Return the largest member of `mask`, or null if it is empty."""
    return expr(f"if(({mask}) != 0, word * 64 + octet_length(bin({mask})) - 1, NULL)")


def next_after(mask: str, value: str) -> Column:
    """Return the smallest member of `mask` greater than `value`, or null if there is none."""
    return min_member(f"({mask}) & shiftleft(-2L, ({value}) & 63)")


def first_from(mask: str, value: str) -> Column:
    """Return the smallest member of `mask` that is at least `value`, or null if there is none."""
    return min_member(f"({mask}) & shiftleft(-1L, ({value}) & 63)")


def last_up_to(mask: str, value: str) -> Column:
    """Return the largest member of `mask` that is at most `value`, or null if there is none."""
    return max_member(f"({mask}) & ~shiftleft(-2L, ({value}) & 63)")


def last_before(mask: str, value: str) -> Column:
    """Return the largest member of `mask` less than `value`, or null if there is none."""
    return max_member(_bits_below_sql(mask, value))


def count_before(mask: str, value: str) -> Column:
    """Count the members of `mask` that are less than `value`."""
    return expr(f"bit_count({_bits_below_sql(mask, value)})")
