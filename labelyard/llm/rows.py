"""Helpers for computing results on narrow rows and joining them back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, struct, xxhash64

# Broadcast up to this many ids to avoid shuffling the texts.
_MAX_BROADCAST_IDS = 1_000_000


def pack_row() -> Column:
    """Pack all columns into the struct `row` to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the struct `row`, adding `extra_cols` and overwriting fields of the same name."""
    row = col("row")
    for name in extra_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select("doc_id")
    if ids.count() <= _MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return unpack_rows(docs.select("doc_id", pack_row()).join(ids, "doc_id", how))


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, which should be cheap to count."""
    return _filter_by_ids(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is null or not in `ids`."""
    return _filter_by_ids(docs, ids, "left_anti")


def row_key(docs: DataFrame) -> Column:
    """Build a key from `doc_id` and a `digest` of all columns. Only duplicate rows share a key."""
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in docs.columns]
    values = [col(name).cast("string") for name in quoted_cols]
    digest = xxhash64(*values, *[value.isNull() for value in values])
    return struct("doc_id", digest.alias("digest"))


def sampling_key(key_col: str) -> Column:
    """Return the sampling key for a `row_key` column: its id, or its digest if the id is null."""
    return coalesce(col(key_col)["doc_id"].cast("long"), col(key_col)["digest"])


def join_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each result to the document whose `row_key` equals its `key`, as the struct `row`.

    The texts are shuffled once, after map-side deduplication.
    """
    # Match the key type exactly: even a nullability mismatch would add a cast and another shuffle.
    join_key = row_key(docs).cast(results.schema["key"].dataType)
    packed = docs.select(join_key.alias("key"), pack_row())
    return results.join(packed.dropDuplicates(["key"]), "key")
