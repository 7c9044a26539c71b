"""Intermediate results, kept in the cluster's shared folder so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from labelyard.storage import files

_removals: ContextVar[ExitStack | None] = ContextVar("scratch_removals", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="labelyard-"))
    return context.getCheckpointDir()


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{_get_scratch_root(spark)}/labelyard-{purpose}-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    folder = _new_scratch_path(spark, purpose)
    files.make_temp_folder(spark, folder)
    return folder


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Remove the tables that `materialize` makes inside a block or function when it ends.

    This is for steps that store their result elsewhere. Without it, a long run of such steps would
    keep all their intermediate tables until the application ends.
    """
    with ExitStack() as removals:
        removals.callback(_removals.reset, _removals.set(removals))
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once, as a scratch Parquet table, and return that table.

    This cuts the lineage like a checkpoint. Unlike a checkpoint, later steps read only the columns
    they need, and Spark knows the table's true size when it chooses a join strategy.
    """
    spark = rows.sparkSession
    folder = _new_scratch_path(spark, purpose)
    remove = files.make_temp_folder(spark, folder)
    if removals := _removals.get():
        removals.callback(remove)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make `step` materialize its result and then remove the tables that led to it."""

    @wraps(step)
    def run(*args, **kwargs) -> DataFrame:
        outside = copy_context()
        with releasing_scratch():
            return outside.run(
                materialize, step(*args, **kwargs), step.__name__.strip("_")
            )

    return run


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, for rows whose partitions and order must stay as they are."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_get_scratch_root(rows.sparkSession))
    return rows.checkpoint()
