"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size of the file at `path` in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the Spark write to `folder` was committed."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as a status, to `path`, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the text written by `write_text_file`, or None if the file doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise `OSError` if `new_path` exists or the rename fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Can't rename {path} to {new_path}.")


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names from the footer of a table's first file, or None if it has no files.

    Unlike Spark's schema inference, this does not trigger a job.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if entry.getPath().getName().startswith(("_", ".")):
            continue
        if entry.isDirectory():
            if names := read_parquet_columns(spark, entry.getPath().toString()):
                return names
            continue
        parquet = spark._jvm.org.apache.parquet.hadoop
        hadoop_conf = spark._jsc.hadoopConfiguration()
        footer = parquet.ParquetFileReader.readFooter(hadoop_conf, entry)
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    return None


def try_create_folder(spark: SparkSession, folder: str) -> Callable[[], object] | None:
    """Create `folder` and return a callback that deletes it, or None if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        return None
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def make_temp_folder(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create `folder`, which must not exist yet, and mark it for deletion on application exit.

    Returns a callback that deletes it earlier.
    """
    if (cleanup := try_create_folder(spark, folder)) is None:
        raise FileExistsError(folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return cleanup
