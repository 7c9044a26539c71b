"""Backslash escaping for Python string literals and Hive delimited text files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    printf,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Unicode's "other" and "separator" categories, except the ASCII space.
_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def _apply_escapes(text: Column, escapes: Mapping[str, str]) -> Column:
    for character, escape in escapes.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _escape_unprintable(character: Column) -> Column:
    code = F.ascii(character)
    fmt = (
        when(code < 2**8, r"\x%02x").when(code < 2**16, r"\u%04x").otherwise(r"\U%08x")
    )
    return when(character.rlike(_UNPRINTABLE), printf(fmt, code)).otherwise(character)


def python_literal(text: Column) -> Column:
    """Format a string like Python's `repr`, rendering null as `None`."""
    escaped = _apply_escapes(text, {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"})
    characters = regexp_extract_all(escaped, lit("(?s)."), 0)
    hex_escaped = concat_ws("", transform(characters, _escape_unprintable))
    body = when(text.rlike(_UNPRINTABLE), hex_escaped).otherwise(escaped)
    quote = when(text.contains("'") & ~text.contains('"'), '"').otherwise("'")
    quoted = concat(quote, replace(body, quote, concat(lit("\\"), quote)), quote)
    return coalesce(quoted, lit("None"))


def format_delimited_line(*fields: Column) -> Column:
    """Format a comma-delimited line for readers that support escaping but not quoting."""
    escapes = {"\\": r"\\", ",": r"\,", "\n": r"\n", "\r": r"\r"}
    escaped = [coalesce(_apply_escapes(field, escapes), lit(r"\N")) for field in fields]
    return concat_ws(",", *escaped)
