"""Helpers for creating, unioning and joining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def literal_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from small, non-empty lists. Reading it requires no Python worker."""
    return spark.createDataFrame(pa.table(columns))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL `schema`."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def prepare_skew_join_lookup(aggregated_df: DataFrame, join_key: str) -> DataFrame:
    """Prepare an aggregate grouped by `join_key` for a potentially skewed join on that key.

    Spark only splits skewed join partitions if both sides come directly from a shuffle, but an
    aggregate is already partitioned by its key. Recomputing the key forces another shuffle.
    """
    return aggregated_df.withColumn(join_key, greatest(join_key, join_key))
