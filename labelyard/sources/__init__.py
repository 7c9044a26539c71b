"""Where the annotation tables come from: a folder of Parquet tables or a live database."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession

from labelyard.session import JOIN_SETTINGS, apply_default_settings
from labelyard.sources.database import Database, DatabaseTables, pinned
from labelyard.sources.folder import FolderTables
from labelyard.sources.tables import Tables

__all__ = [
    "Database",
    "DatabaseTables",
    "FolderTables",
    "Source",
    "Tables",
    "held_source",
    "open_source",
]

Source = Tables | Database | str | os.PathLike


def open_source(spark: SparkSession, source: Source) -> Tables:
    """Return the tables of `source`: a folder, a `Database`, or an existing `Tables` instance."""
    apply_default_settings(spark, JOIN_SETTINGS)
    if isinstance(source, Tables):
        return source
    if isinstance(source, Database):
        return DatabaseTables(spark, source)
    return FolderTables(spark, source)


@contextmanager
def held_source(spark: SparkSession, source: Source) -> Iterator[Tables]:
    """Like `open_source`, for a job that completes all its reads inside the block.

    Exports read a table several times. On PostgreSQL, all these reads see one consistent snapshot.
    """
    needs_snapshot = (
        isinstance(source, Database) and source.can_pin and not source.snapshot_id
    )
    with (
        pinned(spark, source) if needs_snapshot else nullcontext(source)
    ) as resolved_source:
        yield open_source(spark, resolved_source)
