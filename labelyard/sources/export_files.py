"""Read the CSV exports in a warehouse folder as numbered lines of text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from labelyard.functions import csv_text
from labelyard.operators.ordered import position_window
from labelyard.storage.scratch import materialize

# An export is a single file or a folder of part files.
_EXPORT_NAME_PATTERN = r"/([^/]+\.csv)(?:/part-[^/]+)?\z"

# A quoted field spanning more lines than this is treated as truncated; its lines are read separately.
_MAX_RECORD_LINES = 10_000


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return export_file, line and its line number (`place`), independent of Spark's file splits."""
    path = col("_metadata.file_path")
    row_id = col("slot")
    lines = spark.read.text(f"{folder}/*.csv", lineSep="\n").select(
        regexp_extract(path, _EXPORT_NAME_PATTERN, 1).alias("export_file"),
        struct(path, "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("slot"),
        col("value").alias("line"),
    )
    lines = materialize(lines, "export-lines")
    # Row ids (`slot`) are consecutive within a split, so one offset per split numbers all lines.
    running_count = F.sum("n_lines").over(
        Window.partitionBy("export_file").orderBy("split")
    )
    offsets = (
        lines.groupBy("export_file", "split")
        .agg(count("*").alias("n_lines"), F.max(row_id).alias("last_slot"))
        .select("split", (running_count - 1 - col("last_slot")).alias("shift"))
    )
    line_number = (row_id + col("shift")).alias("place")
    return lines.join(materialize(offsets, "shifts"), "split").select(
        "export_file", line_number, "line"
    )


def _get_multiline_records(lines: DataFrame) -> DataFrame:
    """Return records that contain quoted line breaks, with their `first` and `last` line numbers.

    A multiline record spans from one line with an odd number of quotes to the next such line. Lines
    are merged only if they form a valid record, so a truncated line never corrupts later records.
    """
    line = col("line")
    odd_quote_lines = lines.filter(regexp_count(line, lit('"')) % 2 == 1)
    lead_columns = {"last": "place", "last_line": "line"}
    spans = (
        position_window(["export_file"], "place")
        .neighbours(odd_quote_lines, following=lead_columns)
        .filter(
            csv_text.is_record_start(line) & csv_text.is_record_end(col("last_line"))
        )
        .filter(f"last - place < {_MAX_RECORD_LINES}")
        .selectExpr("export_file", "place AS first", "last")
        .withColumn("place", explode(sequence("first", "last")))
    )
    text = array_join(sort_array(collect_list(struct("place", line)))["line"], "\n")
    grouped = spans.join(lines, ["export_file", "place"]).groupBy(
        "export_file", "first", "last"
    )
    records = materialize(
        grouped.agg(text.alias("line")).filter(csv_text.is_valid_record(line)),
        "records",
    )
    record_ends = records.selectExpr("export_file", "last AS first")
    return records.join(record_ends, ["export_file", "first"], "left_anti")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return line_id, export_file and line for every `*.csv` directly inside `folder`.

    A record with quoted line breaks is returned as one line. An export's line ids count up from a
    62-bit checksum of its name and content. They are therefore deterministic across reads and
    distinct from those of any other export, including one later stored under the same name.
    """
    lines = _read_numbered_lines(spark, folder)
    checksum = xxhash64("export_file", bit_xor(xxhash64("place", "line")))
    first_id = shiftrightunsigned(checksum, 2).alias("first_id")
    first_ids = lines.groupBy("export_file").agg(first_id)

    multiline_records = _get_multiline_records(lines)
    merged_lines = multiline_records.selectExpr(
        "export_file", "explode(sequence(first, last)) AS place"
    )
    return (
        lines.join(merged_lines, ["export_file", "place"], "left_anti")
        .union(multiline_records.select("export_file", "first", "line"))
        .join(materialize(first_ids, "first-ids"), "export_file")
        .selectExpr("first_id + place AS line_id", "export_file", "line")
    )
