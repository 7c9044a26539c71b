"""Classify the lines of previous export files as headers, valid records or malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get

from labelyard.functions import csv_text
from labelyard.storage.csv_export import LABEL_COLUMNS, ROW_INDEX


def is_header() -> Column:
    """Return whether `line` is the header, regardless of its position in the file. Never null."""
    return col("line").eqNullSafe(csv_text.HEADER)


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into line_id, export_file, export_date, row_index and the label columns."""
    fields = col("fields")
    return (
        lines.filter(csv_text.is_valid_record(col("line")))
        .withColumn("fields", csv_text.split_record(col("line")))
        .select(
            "line_id",
            "export_file",
            csv_text.export_date(col("export_file")).alias("export_date"),
            get(fields, 0).try_cast("bigint").alias(ROW_INDEX),
            *[
                csv_text.unquote_field(get(fields, index)).alias(name)
                for index, name in enumerate(LABEL_COLUMNS, start=1)
            ],
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are neither headers nor valid records, including null and empty lines."""
    return lines.filter(~is_header() & ~csv_text.is_valid_record(col("line")))
