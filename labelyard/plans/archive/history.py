"""Label change history across consecutive dated full exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from labelyard.functions import csv_text
from labelyard.operators.export_lines import parse_valid_records
from labelyard.sources import Source, open_source
from labelyard.storage.csv_export import LABEL_COLUMNS
from labelyard.storage.warehouse import Destination, open_warehouse


def _read_dated_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid label records from dated exports, joined to the export calendar."""
    lines = open_source(spark, source).export_lines
    records = parse_valid_records(
        lines.filter(col("export_file").startswith(csv_text.DATED_PREFIX))
    )
    records = records.select("export_file", *LABEL_COLUMNS)
    return records.join(_build_export_calendar(records), "export_file")


def _build_export_calendar(records: DataFrame) -> DataFrame:
    """Return each export_file's date, index in date order (`place`), and previous and next dates."""
    dates = col("exports.export_date")
    index = col("place")
    dated_export = when(isnotnull("export_date"), struct("export_date", "export_file"))
    calendar = (
        records.select("export_file")
        .distinct()
        .withColumn("export_date", csv_text.export_date(col("export_file")))
        .agg(sort_array(collect_list(dated_export)).alias("exports"))
        .select("exports", posexplode("exports").alias("place", "export"))
        .select(
            "export.*",
            "place",
            get(dates, index - 1).alias("previous_date"),
            get(dates, index + 1).alias("next_date"),
        )
    )
    # Safe to broadcast: there is at most one row per calendar day, regardless of file size.
    return broadcast(calendar)


def warehouse_day_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the labels added or removed in each dated export relative to the previous export.

    Each row is a label whose count changed from n_before on previous_date to n_after on
    export_date. Days without an export are skipped.
    """

    def build_comparison(
        date_col: str, previous_date_col: str, is_after: bool
    ) -> Column:
        return struct(
            col(date_col).alias("export_date"),
            col(previous_date_col).alias("previous_date"),
            lit(is_after).alias("is_after"),
        )

    # Each record takes part in two comparisons, so one aggregation replaces a self-join.
    comparisons = array(
        build_comparison("export_date", "previous_date", True),
        build_comparison("next_date", "export_date", False),
    )
    return (
        _read_dated_records(spark, source)
        .select(*LABEL_COLUMNS, inline(comparisons))
        .dropna(subset=["export_date", "previous_date"])
        .groupBy("export_date", *LABEL_COLUMNS, "previous_date")
        .agg(
            count_if(~col("is_after")).alias("n_before"),
            count_if("is_after").alias("n_after"),
        )
        .filter(col("n_before") != col("n_after"))
    )


def warehouse_label_history(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Compact the dated full exports into validity periods for each label.

    A period is a run of consecutive exports containing the label, so a label that is removed and
    re-added has several. Every export's distinct labels can be reconstructed from the result,
    which is stored as `label_history`.
    """
    # Rows are deduplicated before the window, so each label has at most one row per export date.
    label_window = Window.partitionBy(*LABEL_COLUMNS).orderBy("place")
    periods = (
        _read_dated_records(spark, source)
        .select(*LABEL_COLUMNS, "export_date", "place", "next_date")
        .distinct()
        .withColumn("period", col("place") - row_number().over(label_window))
        .groupBy(*LABEL_COLUMNS, "period")
        .agg(
            F.min("export_date").alias("first_date"),
            F.max("export_date").alias("last_date"),
            count("*").alias("n_exports"),
            bool_or(col("next_date").isNull()).alias("is_current"),
        )
        .drop("period")
    )
    return open_warehouse(spark, warehouse).publish("label_history", periods)
