"""Column expressions for formatting and parsing individual lines of a CSV export."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

HEADER = ",file_name,class,points"
DATED_PREFIX = "validated_"

# Possessive quantifiers avoid a backtracking stack on very long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
_RECORD = rf"\A[0-9]{{1,18}}(?:,{_FIELD}){{3}}\z"
_DATED_FILE = rf"\A{DATED_PREFIX}(?!0000)[0-9]{{8}}\.csv\z"


def _quote_field(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
    )
    return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))


def format_csv_line(row_index: Column, *fields: Column) -> Column:
    """Format a CSV record with minimal quoting and no line terminator. Null fields become empty."""
    return concat_ws(",", row_index.cast("string"), *map(_quote_field, fields))


def is_valid_record(line: Column) -> Column:
    """Return whether `line` is a row index plus exactly three valid CSV fields. Never null."""
    return coalesce(line.rlike(_RECORD), lit(False))


def is_record_start(line: Column) -> Column:
    """Return whether `line` could start a multiline record, ending inside a quoted field."""
    return line.rlike(rf'\A[0-9]{{1,18}}(?:,{_FIELD}){{0,2}},"{_QUOTED_TEXT}\z')


def is_record_end(line: Column) -> Column:
    """Return whether `line` could end a multiline record, starting inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD}){{0,2}}\z')


def split_record(line: Column) -> Column:
    """Split a line that passes `is_valid_record` into its four fields, preserving quotes."""
    prefix_has_quotes = substring_index(line, ",", 3).contains('"')
    # Fast path: usually only the last field is quoted, so the first three commas are delimiters.
    return when(~prefix_has_quotes, split(line, ",", 4)).otherwise(
        regexp_extract_all(line, lit(rf"(?:\A|,)({_FIELD})"), 1)
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    inner = field.substr(lit(2), length(field) - 2)
    text = when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
    return when(~field.isin("", '""'), text)


def export_date(file_name: Column) -> Column:
    """Parse the date from `validated_YYYYMMDD.csv`. Null for other names and invalid dates."""
    digits = file_name.substr(len(DATED_PREFIX) + 1, 8)
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(file_name.rlike(_DATED_FILE), iso_date.try_cast("date"))
