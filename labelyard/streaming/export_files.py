"""Streaming line-by-line ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    substring_index,
    when,
    zeroifnull,
)

from labelyard.functions import csv_text, masks
from labelyard.operators.export_lines import (
    find_malformed_lines,
    parse_valid_records,
    is_header,
)
from labelyard.sources import Source
from labelyard.storage.warehouse import Destination
from labelyard.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

_COUNT_COLUMNS = ("n_headers", "n_good", "n_bad")
_COUNTS_SCHEMA = "export_file string, n_headers bigint, n_good bigint, n_bad bigint"


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    """Count each file's header, valid and malformed lines, tracking row indexes in bitmasks."""
    line, index = col("line"), col("index")
    parsed_index = when(
        csv_text.is_valid_record(line), substring_index(line, ",", 1).try_cast("bigint")
    )
    return (
        lines.withColumn("index", parsed_index)
        .groupBy("export_file", masks.word_index("index").alias("word"))
        .agg(
            count_if(is_header()).alias("n_headers"),
            count(index).alias("n_good"),
            count_if(~is_header() & index.isNull()).alias("n_bad"),
            masks.collect_mask("index").alias("seen"),
        )
    )


def _merge_batch_counts(batch_counts: DataFrame) -> DataFrame:
    """Aggregate the counts from any number of batches into one row per file."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    n_distinct_indexes = zeroifnull(F.sum(bit_count("seen")))
    n_expected = zeroifnull(F.max(masks.max_member("seen")) + 1)
    return (
        batch_counts.groupBy("export_file", "word")
        .agg(*sums, bit_or("seen").alias("seen"))
        .groupBy("export_file")
        .agg(
            *sums,
            (F.sum("n_good") - n_distinct_indexes).alias("n_repeated"),
            (n_expected - n_distinct_indexes).alias("n_missing"),
        )
    )


def stream_warehouse_ingest(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest export lines as they arrive and maintain a per-file completeness report.

    Valid lines are appended to `records` and malformed lines to `quarantine`, using the same
    validation as `warehouse_load`. The returned report also counts duplicate row indexes and
    missing indexes below the highest one seen.
    """
    job = StreamJob(spark, "warehouse_ingest", source, warehouse, pace)
    batch_counts = job.table(
        "tallies",
        f"{_COUNTS_SCHEMA}, word bigint, seen bigint",
        sorted_by="export_file",
    )
    report = job.table(
        "report",
        f"{_COUNTS_SCHEMA}, n_repeated bigint, n_missing bigint",
        ["export_file"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.append("records", batch_id, parse_valid_records(batch_df))
        job.append("quarantine", batch_id, find_malformed_lines(batch_df))
        batch_counts.write_delta(batch_id, _count_lines_per_file(batch_df))
        affected_files = batch_df.select("export_file").distinct()
        accumulated_counts = batch_counts.read_matching(affected_files, batch_id)
        report.write_delta(
            batch_id, _merge_batch_counts(accumulated_counts), keys=affected_files
        )
        job.show(report)

    job.run(job.stream("warehouse_lines").writeStream.foreachBatch(process_batch))
    return report.read()
