"""Spatial grid index for matching boxes of the same object without an all-pairs join per frame.

Two boxes with an IoU of at least 0.5 differ in size by at most a factor of two, and each contains
the other's centre. Each box is therefore assigned to one *index cell* by its size and centre, and a
search probes only the few cells that satisfy both constraints. There are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from labelyard.functions import boxes
from labelyard.operators.components import sparsify_edges
from labelyard.operators.relations import union_all
from labelyard.storage.scratch import materialize

CELL_COLUMNS = ["_level", "_column", "_row"]

# Padding added to search ranges to absorb floating-point error.
_TOLERANCE = 0.01

# Boxes whose sides and centres agree to within this fraction of their size have an IoU above 0.5.
_TIGHT_CELL_SCALE = 0.1

# Target number of a bucket's boxes per salted join key when comparing boxes pairwise.
_BLOCK_BOXES = 1024


def _grid_level(box: Column, offset: float = 0.0) -> Column:
    return floor(log2(greatest(boxes.width(box), boxes.height(box))) + offset)


def _cell_index(coordinate: Column, offset: float = 0.0) -> Column:
    return floor(coordinate / F.pow(2.0, col("_level") + 1) + offset)


def _tight_cell(box: Column) -> Column:
    """Return the box's cell in a grid so fine that any two boxes in a cell always match."""

    def quantize_axis(low: Column, high: Column) -> list[Column]:
        scale = floor(log(1 + _TIGHT_CELL_SCALE, high - low))
        return [
            scale,
            floor(
                (low + high)
                / 2
                / F.pow(1 + _TIGHT_CELL_SCALE, scale)
                / _TIGHT_CELL_SCALE
            ),
        ]

    return array(
        *quantize_axis(box["x_min"], box["x_max"]),
        *quantize_axis(box["y_min"], box["y_max"]),
    )


def _drop_empty_boxes(df: DataFrame) -> DataFrame:
    return df.filter(boxes.area(col("box")) > 0)


def with_index_cell(df: DataFrame) -> DataFrame:
    """Add the index cell of each `box` as `CELL_COLUMNS`. Drop empty boxes, which never match."""
    box = col("box")
    return (
        _drop_empty_boxes(df)
        .withColumn("_level", _grid_level(box))
        .withColumn("_column", _cell_index((box["x_min"] + box["x_max"]) / 2))
        .withColumn("_row", _cell_index((box["y_min"] + box["y_max"]) / 2))
    )


def explode_search_cells(df: DataFrame) -> DataFrame:
    """Explode each row into one row per index cell that could contain a match for its `box`."""
    box = col("box")

    def explode_axis(low_field: str, high_field: str) -> Column:
        return explode(
            sequence(
                _cell_index(box[low_field], -_TOLERANCE),
                _cell_index(box[high_field], _TOLERANCE),
            )
        )

    levels = sequence(
        _grid_level(box, -1 - _TOLERANCE), _grid_level(box, 1 + _TOLERANCE)
    )
    return (
        _drop_empty_boxes(df)
        .withColumn("_level", explode(levels))
        .withColumn("_column", explode_axis("x_min", "x_max"))
        .withColumn("_row", explode_axis("y_min", "y_max"))
    )


def join_matches(
    probe_df: DataFrame,
    index_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join `explode_search_cells` rows to `with_index_cell` rows that meet the IoU threshold.

    Rows must also match on `keys` and satisfy any `conditions`. Columns of `index_df` are prefixed
    with `match_`. With `how` set to `left_semi`, the search in a cell stops at the first match.
    """
    candidates = index_df.toDF(*[f"match_{name}" for name in index_df.columns])
    key_conditions = [col(key) == col(f"match_{key}") for key in (*keys, *CELL_COLUMNS)]
    is_iou_match = boxes.iou(col("box"), col("match_box")) >= boxes.IOU_THRESHOLD
    return probe_df.join(candidates, [*key_conditions, *conditions, is_iou_match], how)


def explode_cross_owner_cells(
    probe_df: DataFrame, index_df: DataFrame, keys: Sequence[str], owner_col: str
) -> DataFrame:
    """Return `explode_search_cells` rows once per other owner with boxes indexed in the cell.

    The row's original `owner_col` is renamed to `visitor`. Using the other owner as a join key in
    `join_matches` avoids comparing boxes of the same owner, however many of them overlap.
    """
    cell_owners = index_df.select(*keys, *CELL_COLUMNS, owner_col).distinct()
    return (
        explode_search_cells(probe_df.withColumnRenamed(owner_col, "visitor"))
        .join(cell_owners, [*keys, *CELL_COLUMNS])
        .filter(col("visitor") != col(owner_col))
    )


def _summarize_buckets(members: DataFrame) -> DataFrame:
    """Aggregate each bucket's minimum track ID, block count, job (if only one) and box bounds."""
    box = col("box")

    def envelope(low_agg, high_agg) -> Column:
        agg_funcs = (low_agg, low_agg, high_agg, high_agg)
        return struct(
            *[agg(box[name]).alias(name) for agg, name in zip(agg_funcs, boxes.CORNERS)]
        )

    stats = struct(
        F.min("track_id").alias("leader"),
        ceil(count("*") / _BLOCK_BOXES).alias("n_blocks"),
        when(F.min("job_id") == F.max("job_id"), F.min("job_id")).alias("sole_job"),
        envelope(F.max, F.min).alias("inner"),
        envelope(F.min, F.max).alias("outer"),
        F.min(boxes.area(box)).alias("least_area"),
        F.max(boxes.area(box)).alias("most_area"),
    )
    return members.groupBy("pile").agg(stats.alias("about"))


def _find_bucket_pairs(
    members: DataFrame, buckets: DataFrame, keys: list[str]
) -> DataFrame:
    """Return candidate bucket pairs, with `all` set if all their boxes are guaranteed to match."""

    def get_bucket_cells(cells: DataFrame) -> DataFrame:
        return (
            cells.select(*keys, *CELL_COLUMNS, "pile").distinct().join(buckets, "pile")
        )

    index_df = get_bucket_cells(with_index_cell(members)).withColumnsRenamed(
        {"pile": "other", "about": "theirs"}
    )
    left_stats = col("about")
    right_stats = col("theirs")

    def meets_iou_threshold(envelope_field: str, area_field: str) -> Column:
        intersection = boxes.intersection_area(
            left_stats[envelope_field], right_stats[envelope_field]
        )
        union = left_stats[area_field] + right_stats[area_field] - intersection
        return (union <= 0) | (try_divide(intersection, union) >= boxes.IOU_THRESHOLD)

    is_cross_job = coalesce(
        left_stats["sole_job"] != right_stats["sole_job"], lit(True)
    )
    return (
        get_bucket_cells(explode_search_cells(members))
        .join(index_df, [*keys, *CELL_COLUMNS])
        .filter(
            (col("pile") < col("other"))
            & is_cross_job
            & meets_iou_threshold("outer", "least_area")
        )
        .select(
            *("pile", "other", "about.leader", "theirs.n_blocks"),
            right_stats["leader"].alias("their_leader"),
            meets_iou_threshold("inner", "most_area").alias("all"),
        )
        .distinct()
    )


def _link_borderline_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Match the boxes of borderline bucket pairs in a salted join; return spanning track edges."""
    blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    probe_df = pairs.join(members, "pile").withColumn("block", blocks)
    candidates = members.select(
        col("pile").alias("other"),
        pmod(xxhash64("track_id", "box"), "about.n_blocks").alias("block"),
        struct("job_id", "track_id", "box").alias("match"),
    )
    iou = boxes.iou(col("box"), col("match.box"))
    matches = probe_df.join(candidates, ["other", "block"]).filter(
        (col("job_id") != col("match.job_id")) & (iou >= boxes.IOU_THRESHOLD)
    )
    return sparsify_edges(
        matches.select("track_id", col("match.track_id").alias("linked_track_id"))
    )


def link_tracks(track_boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return track edges with the same connectivity as the full set of cross-job box matches.

    `track_boxes` has `keys`, job_id, track_id and box. Duplicate and near-duplicate boxes would
    produce quadratically many matches, so each tight cell is treated as one bucket (column `pile`).
    A bucket's tracks are connected if it spans several jobs, or if its bounds guarantee a full
    match with another job's bucket. Boxes are compared pairwise only if bounds are inconclusive.
    """
    keys = list(keys)
    bucket_key = struct(*keys, _tight_cell(col("box")).alias("tight")).alias("pile")
    members = _drop_empty_boxes(track_boxes).select(
        *keys, "job_id", "track_id", "box", bucket_key
    )
    members = materialize(members, "sightings")
    buckets = materialize(_summarize_buckets(members), "piles")
    pairs = materialize(_find_bucket_pairs(members, buckets, keys), "pile-pairs")
    members = members.join(buckets, "pile")
    matching_pairs = pairs.filter(col("all"))

    connected_buckets = matching_pairs.select(
        explode(array("pile", "other")).alias("pile")
    ).union(buckets.filter("about.sole_job IS NULL").select("pile"))
    edge_dfs = [
        members.join(connected_buckets, "pile", "left_semi").select(
            "track_id", "about.leader"
        ),
        matching_pairs.select("leader", "their_leader"),
        _link_borderline_pairs(pairs.filter(~col("all")), members),
    ]
    return union_all(df.toDF("track_id", "linked_track_id") for df in edge_dfs)
