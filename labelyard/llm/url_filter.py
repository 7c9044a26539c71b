"""URL filtering against allow and block rules, indexed as a sorted array of digests.

Spark hashes the rules with xxHash64, sorts them and writes them as flat files. Executors fetch the
files once and memory-map them, so their Python workers share one copy and page in only what they
access. Each URL is expanded into a few candidate rule strings. These are looked up by vectorised
binary search, and every hit is checked against the stored string to rule out hash collisions. The
input rows are never shuffled, so skew by host adds no cost.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from labelyard.errors import InvalidRequest
from labelyard.llm.columns import text_or_empty
from labelyard.llm.rows import unpack_rows, pack_row
from labelyard.storage import files
from labelyard.storage.scratch import (
    materialize,
    releasing_scratch,
    make_scratch_folder,
)

ALLOW, BLOCK = "allow", "block"

# The host follows the first "://", and the path runs from there to the query or the fragment.
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Storage per rule in addition to its string: digest, string offset and verdict.
_RULE_OVERHEAD_BYTES = 13


@dataclass(frozen=True)
class RuleIndex:
    """Rule files for executors to memory-map, partitioned by digest modulo `n_parts`."""

    file_names: tuple[str, ...]
    n_parts: int
    max_host_labels: int
    path_lengths: tuple[int, ...]
    digest: Callable[[Column], Column]


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _serialize_rules(key: tuple, rules: pa.Table) -> pa.Table:
    """Serialize one partition of rules, sorted by digest, as an Arrow IPC stream."""
    sorted_rules = (
        rules.select(["digest", "rule", "blocks"]).sort_by("digest").combine_chunks()
    )
    sorted_rules = sorted_rules.replace_schema_metadata({"part": str(key[0].as_py())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_rules.schema) as writer:
        writer.write_table(sorted_rules)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


@releasing_scratch()
def build_index(
    rules: DataFrame,
    part_bytes: int = 64 * 2**20,
    max_bytes: int = 32 * 2**30,
    digest: Callable[[Column], Column] = xxhash64,
) -> RuleIndex:
    """Index `rules` (`host`, `path`, `verdict`) and distribute the files to the executors.

    A null path is treated as empty; any other must begin with a slash. Rules with a null host or a
    verdict other than allow or block are ignored. Block takes precedence when rules conflict.
    Partitions are about `part_bytes` each. Every executor stores all partitions on disk, so a rule
    list larger than `max_bytes` (about 700 million rules by default) is rejected.
    """
    spark = rules.sparkSession
    unique_rules = materialize(
        rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lower_ascii(col("host")).alias("host"), text_or_empty("path").alias("path")
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks")),
        "url-rules",
    ).withColumn("rule", concat("host", "path"))
    n_bytes, max_labels, path_lengths = unique_rules.select(
        zeroifnull(F.sum(octet_length("rule") + _RULE_OVERHEAD_BYTES)),
        coalesce(F.max(size(split("host", r"\."))), lit(1)),
        collect_set(length("path")),
    ).first()
    if n_bytes > max_bytes:
        raise InvalidRequest(
            f"The rules take {n_bytes} bytes, and only {max_bytes} are allowed."
        )

    n_parts = n_bytes // part_bytes + 1
    folder = make_scratch_folder(spark, "url-index")
    hashed = unique_rules.select(digest(col("rule")).alias("digest"), "rule", "blocks")
    grouped = hashed.withColumn("part", pmod("digest", lit(n_parts))).groupBy("part")
    # The text format writes raw bytes unchanged. Readers stop before the trailing newline.
    serialized = grouped.applyInArrow(_serialize_rules, "content binary").select(
        col("content").cast("string")
    )
    serialized.write.mode("append").option("maxRecordsPerFile", 1).text(
        folder, compression="none"
    )
    file_names = tuple(
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    )
    for name in file_names:
        spark.sparkContext.addFile(files.qualify_path(spark, f"{folder}/{name}"))
    return RuleIndex(
        file_names, n_parts, max_labels, tuple(sorted(path_lengths)), digest
    )


def _candidate_rules(host: Column, path: Column, index: RuleIndex) -> Column:
    """Return a URL's candidate rules, ordered by rule length and then host length, descending."""
    n_labels = least(size(split(host, r"\.")), lit(index.max_host_labels))
    domains = transform(
        sequence(lit(1), n_labels),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    all_lengths = lit(list(index.path_lengths)).cast("array<int>")
    lengths = F.filter(all_lengths, lambda n: n <= length(path))

    def make_candidate(domain: Column, path_length: Column) -> Column:
        rule = concat(domain, left(path, path_length))
        return struct(length(domain) + path_length, length(domain), rule.alias("rule"))

    nested = transform(
        domains, lambda domain: transform(lengths, lambda n: make_candidate(domain, n))
    )
    return transform(
        sort_array(flatten(nested), asc=False)["rule"],
        lambda rule: struct(index.digest(rule).alias("digest"), rule.alias("rule")),
    )


def _search_partition(
    partition: pa.RecordBatch, digests: np.ndarray, rules: pa.Array
) -> np.ndarray:
    """Return each rule's row index in `partition`, or -1. Collisions are probed linearly."""
    stored = partition["digest"].to_numpy()
    row_idx = np.full(len(digests), -1)
    probes = np.arange(len(digests))
    positions = np.searchsorted(stored, digests)
    while len(probes):
        same_digest = (positions < len(stored)) & (
            stored.take(positions, mode="clip") == digests[probes]
        )
        probes = probes[same_digest]
        positions = positions[same_digest]
        same_rule = np.asarray(
            pc.equal(partition["rule"].take(positions), rules.take(probes)), bool
        )
        row_idx[probes[same_rule]] = positions[same_rule]
        probes = probes[~same_rule]
        positions = positions[~same_rule] + 1
    return row_idx


def _find_first_match(
    partitions: dict[int, pa.RecordBatch], n_parts: int, candidates: pa.Array
) -> pa.Array:
    """Return `rule` and `blocks` for each URL's first candidate found in the index, or null."""
    digests, rules = candidates.flatten().flatten()
    digests = digests.to_numpy()
    is_match, blocks = np.zeros((2, len(digests)), bool)
    partition_ids = digests % n_parts
    for partition_id, partition in partitions.items():
        probes = np.flatnonzero(partition_ids == partition_id)
        row_idx = _search_partition(partition, digests[probes], rules.take(probes))
        is_match[probes] = row_idx >= 0
        blocks[probes[row_idx >= 0]] = partition["blocks"].take(row_idx[row_idx >= 0])

    hits = np.flatnonzero(is_match)
    url_idx = np.repeat(np.arange(len(candidates)), candidates.value_lengths())
    matched_urls, first_idx = np.unique(url_idx[hits], return_index=True)
    best_idx = np.full(len(candidates), -1)
    best_idx[matched_urls] = hits[first_idx]
    results = pa.StructArray.from_arrays([rules, pa.array(blocks)], ["rule", "blocks"])
    return results.take(pa.array(best_idx, mask=best_idx < 0))


def _match_rules(candidates: Column, index: RuleIndex) -> Column:
    file_names = index.file_names
    n_parts = index.n_parts

    def look_up_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapped_files = [pa.memory_map(SparkFiles.get(name)) for name in file_names]
        # Skip empty files: Spark's first task writes one even if it has no rules.
        readers = [pa.ipc.open_stream(file) for file in mapped_files if file.size()]
        partitions = {
            int(r.schema.metadata[b"part"]): r.read_next_batch() for r in readers
        }
        for batch in batches:
            yield _find_first_match(partitions, n_parts, batch)

    return arrow_udf(look_up_rules, "rule string, blocks boolean")(candidates)


def classify_urls(
    pages: DataFrame, index: RuleIndex, unlisted: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and the `verdict` for each row's `url`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins, with ties broken by the longer host. If nothing matches, `rule` is null and
    the verdict defaults to `unlisted`. A URL that is null or lacks "://" has an empty host and
    path. Rows are classified independently, so duplicates are preserved.
    """
    if unlisted not in (ALLOW, BLOCK):
        raise InvalidRequest(f"A verdict is {ALLOW} or {BLOCK}, not {unlisted}.")
    host = _lower_ascii(regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1))
    path = regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)
    urls = pages.select(pack_row(), host.alias("host"), path.alias("path"))
    # Spark can't plan these lambdas as Python UDF arguments. Explode puts them in a separate node.
    candidates = explode(array(_candidate_rules(col("host"), col("path"), index)))
    matched = _match_rules(col("possible"), index)
    verdict = (
        when(matched["blocks"], BLOCK)
        .when(~matched["blocks"], ALLOW)
        .otherwise(unlisted)
    )
    result_columns = {"rule": matched["rule"], "verdict": verdict}
    classified = urls.withColumn("possible", candidates).withColumns(result_columns)
    return unpack_rows(classified, "host", "path", *result_columns)
