"""Tests that the optimised operators match the naive window, self-join or loop they replace."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, when

from labelyard.functions import masks
from labelyard.operators.box_matching import link_tracks
from labelyard.operators.components import connected_components
from labelyard.operators.images import with_list_position
from labelyard.operators.numbering import number_in_order
from labelyard.operators.ordered import (
    LARGE_GROUP_SETTING,
    position_window,
    with_row_position,
)
from labelyard.operators.outlines import filter_valid_points
from labelyard.operators.relations import literal_table
from labelyard.operators.words import (
    explode_frames,
    explode_range_bitmasks,
    with_word_index,
)
from tests.comparison import collect_row_counts

# Boundaries of 64-bit words on both sides of 0, plus the int32 limits.
EDGE_FRAMES = [-(2**31), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**31 - 1]


def test_frames_round_trip_through_bitmasks(spark):
    frames = with_word_index(literal_table(spark, frame=EDGE_FRAMES * 2))
    bitmasks = frames.groupBy("word").agg(masks.collect_mask("frame").alias("frames"))
    assert (
        sorted(row.frame for row in explode_frames(bitmasks).collect()) == EDGE_FRAMES
    )


def test_range_bitmasks_explode_to_exact_frames(spark):
    ranges = list(itertools.product(EDGE_FRAMES[1:-1], repeat=2))
    starts, ends = zip(*ranges, strict=True)
    frames = explode_frames(
        explode_range_bitmasks(
            literal_table(spark, first_frame=starts, last_frame=ends)
        )
    )
    assert collect_row_counts(
        frames.select("first_frame", "last_frame", "frame")
    ) == Counter(
        (start, end, frame) for start, end in ranges for frame in range(start, end + 1)
    )


def test_sliced_window_matches_native_window(spark):
    frames = random.Random(0).sample(range(-200_000, 200_000), 300)
    df = literal_table(spark, key=[frame % 3 for frame in frames], frame=frames)
    sliced_window = position_window(["key"], "frame")
    native_window = Window.partitionBy("key").orderBy("frame")
    result = sliced_window.neighbours(df, {"before": "frame"}, {"after": "frame"})
    result = sliced_window.sum_before(result, "total", col("frame"))
    expected = df.select(
        "*",
        lag("frame").over(native_window),
        lead("frame").over(native_window),
        F.sum("frame").over(native_window) - col("frame"),
    )
    assert collect_row_counts(result) == collect_row_counts(expected)


def test_row_position_matches_row_number_on_skewed_key(spark):
    session = spark.newSession()
    session.conf.set(LARGE_GROUP_SETTING, "100")
    skewed_key = when(col("id") % 3 == 0, col("id") % 50).otherwise(-1)
    df = session.range(3000).select(
        "id", skewed_key.alias("key"), (col("id") % 2).alias("tie")
    )
    expected_pos = row_number().over(Window.partitionBy("key").orderBy("tie", "id")) - 1
    numbered = with_row_position(df, ["key"], ["tie", "id"], "place")
    assert collect_row_counts(numbered.select("id", "place")) == collect_row_counts(
        df.select("id", expected_pos)
    )


def test_list_position_handles_many_images_on_one_frame(spark_as_if_huge):
    choice = random.Random(0).choice
    frames = [-1, 0, 1, 20_001, 50_000] + [20_000] * 1000
    paths = [choice([None, "", "a.png", "b.png"]) for _ in frames]
    ids = random.Random(0).sample(range(10**6), len(frames))
    images = literal_table(
        spark_as_if_huge, data_id=[1] * len(ids), frame=frames, image_id=ids, path=paths
    )
    sorted_images = [
        (frame, path) for frame, _, path in sorted(zip(frames, ids, paths, strict=True))
    ]
    expected = [
        (pos, *image, sorted_images.index(image) < pos)
        for pos, image in enumerate(sorted_images)
    ]
    numbered = with_list_position(images).select("pos", "frame", "path", "is_copy")
    assert collect_row_counts(numbered) == Counter(expected)


def test_numbering_is_gapless_with_duplicate_sort_keys(spark):
    texts = [None] * 3 + ["a"] + ["same"] * 2000 + ["z", "é"]
    df = literal_table(
        spark, text=random.Random(0).sample(texts, len(texts))
    ).repartition(5)
    numbered = number_in_order(df, ["text"], "number").select("number", "text")
    assert collect_row_counts(numbered) == Counter(enumerate(texts))


def reference_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 700)
    edges = [
        *itertools.pairwise(nodes[:400]),
        *[(nodes[400], leaf) for leaf in nodes[400:650]],
    ]
    src, dst = zip(*edges, strict=True)
    result = connected_components(
        literal_table(spark, node=nodes),
        literal_table(spark, one=src, other=dst),
        chunk_links=8,
    )
    root_by_node = reference_connected_components(nodes, edges)
    sizes = Counter(root_by_node.values())
    assert collect_row_counts(result) == Counter(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )


def reference_iou(box_a: tuple, box_b: tuple) -> float:
    width = max(0, min(box_a[2], box_b[2]) - max(box_a[0], box_b[0]))
    height = max(0, min(box_a[3], box_b[3]) - max(box_a[1], box_b[1]))
    union = (
        sum((box[2] - box[0]) * (box[3] - box[1]) for box in (box_a, box_b))
        - width * height
    )
    return width * height / union if union else 0.0


def run_link_tracks(
    spark, job_ids: list[int], boxes: list[tuple]
) -> list[tuple[int, int]]:
    track_boxes = literal_table(
        spark,
        frame=[0] * len(boxes),
        job_id=job_ids,
        track_id=range(len(boxes)),
        points=[",".join(map(str, box)) for box in boxes],
    )
    return list(
        collect_row_counts(
            link_tracks(filter_valid_points(track_boxes), ["frame"])
        ).elements()
    )


def test_box_matching_agrees_with_brute_force(spark):
    randint = random.Random(0).randint
    corners = [(randint(-40, 40), randint(-40, 40)) for _ in range(1000)]
    boxes = [(x, y, x + randint(0, 20), y + randint(0, 20)) for x, y in corners]
    job_ids = [randint(1, 3) for _ in boxes]
    tracks = range(len(boxes))
    expected_edges = [
        (src, dst)
        for src, dst in itertools.combinations(tracks, 2)
        if job_ids[src] != job_ids[dst] and reference_iou(boxes[src], boxes[dst]) >= 0.5
    ]
    assert len(expected_edges) > 100
    assert reference_connected_components(
        tracks, run_link_tracks(spark, job_ids, boxes)
    ) == reference_connected_components(tracks, expected_edges)


def test_edge_count_is_linear_for_near_duplicate_boxes(spark):
    boxes = [(i / 1000, 0, 100, 100) for i in range(3000)]
    edges = run_link_tracks(spark, [i % 7 for i in range(3000)], boxes)
    assert len(edges) <= 4 * len(boxes)
    assert set(reference_connected_components(range(len(boxes)), edges).values()) == {0}


@pytest.mark.parametrize(
    "offset", [20, 33.5, 60], ids=["matching", "borderline", "apart"]
)
def test_edge_count_is_linear_for_two_offset_box_clusters(spark, offset):
    x_mins = [shift + i / 2000 for shift in (0, offset) for i in range(2000)]
    boxes = [(x_min, 0, x_min + 100, 100) for x_min in x_mins]
    tracks = range(len(x_mins))
    edges = run_link_tracks(spark, [track // 2000 for track in tracks], boxes)
    # A box that matches any box in the other cluster also matches the nearest one.
    nearest_pairs = [(track, 2000 if track < 2000 else 1999) for track in tracks]
    expected_edges = [
        (src, dst)
        for src, dst in nearest_pairs
        if reference_iou(boxes[src], boxes[dst]) >= 0.5
    ]
    assert len(edges) <= 4 * len(boxes)
    assert reference_connected_components(
        tracks, edges
    ) == reference_connected_components(tracks, expected_edges)
