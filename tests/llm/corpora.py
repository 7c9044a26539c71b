"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "row key size count rank range before total taken target epoch copy stratum node sketch digest"
    " group component word words seed item tiles doc lines host path rule verdict score evidence"
    " toxic kept rejected_by n_words n_lines shard slot candidate number"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate `n_words` random alphabetic words separated by spaces."""
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "w" + word_id.translate(str.maketrans(string.digits, "aeioubdgkm"))
        for word_id in word_ids
    )


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from `rows`, padding missing trailing values with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional source."""
    return spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator columns, a dotted column name and a map column."""
    extra_columns = {name: lit("mine") for name in [*CLASHING_COLUMNS, "odd.name"]}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def make_edge_case_documents() -> list[tuple]:
    """Return rows with unique IDs and null, empty, blank, short, non-ASCII and very long texts."""
    rng = random.Random(0)
    boilerplate = "A line that is long enough to count as boilerplate, Ä"
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\n\n",
        "one",
        "ONE",
        "one two",
        "É é\u00a0x\u2003y \x00 😀 \x1c",
        "a b c d e a b c d e a b",
        "x " * 3000,
        "y" * 70_000,
        make_random_text(rng, 60_000),
        *[
            f" {boilerplate}\r\n{make_random_text(rng, 30)}\n{boilerplate.upper()}"
            for _ in range(6)
        ],
    ]
    sources = ["b", None, "a", "é", "Z"]
    rows = [(n - 3, text, sources[n % 5]) for n, text in enumerate(texts)]
    return [*rows, (2**63 - 1, "one", "")]


def write_corpus(
    corpus_dir: Path, documents=(), labels=(), benchmark=(), pages=()
) -> str:
    """Write the four corpus tables to `corpus_dir` as Parquet and return its path."""
    tables = {
        "documents": table(DOCUMENTS_SCHEMA, documents),
        "labels": table(pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}), labels),
        "benchmark": table(
            pa.schema({"item_id": pa.int64(), "text": pa.string()}), benchmark
        ),
        "pages": table(pa.schema({"page_id": pa.int64(), "url": pa.string()}), pages),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def connect(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `corpus_dir`."""
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection
