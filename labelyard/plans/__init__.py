"""The batch jobs. Each takes a Spark session and a source, and returns a DataFrame."""

from labelyard.plans.archive.history import warehouse_day_diff, warehouse_label_history
from labelyard.plans.archive.load import warehouse_load
from labelyard.plans.audits.annotations import (
    dead_frame_annotations,
    keyframe_conflicts,
    repeated_shapes,
)
from labelyard.plans.audits.class_names import class_name_variants
from labelyard.plans.audits.links import export_loss_report, orphan_rows
from labelyard.plans.audits.segments import segment_coverage
from labelyard.plans.audits.uploads import (
    file_name_collisions,
    shifted_image_paths,
    upload_families,
)
from labelyard.plans.estimates.sketches import (
    approx_box_area_quantiles,
    approx_frames_per_class,
    approx_heavy_jobs,
    approx_keyframe_gaps,
)
from labelyard.plans.exports.csv_files import export_csv_lines, export_read_back
from labelyard.plans.exports.daily_run import daily_export_run
from labelyard.plans.exports.full import (
    export_all,
    export_validated,
    export_validated_intended,
    unvalidated_labels,
)
from labelyard.plans.exports.increments import export_catch_up, export_prior_day
from labelyard.plans.exports.listings import (
    job_selection,
    keyframe_listing,
    label_union,
    listing_print,
    shape_labels,
    single_job_labels,
)
from labelyard.plans.exports.quarantine import job_integrity
from labelyard.plans.exports.snapshot import database_live_extract, source_snapshot
from labelyard.plans.exports.text_tables import warehouse_text_tables
from labelyard.plans.geometry.agreement import overlap_agreement
from labelyard.plans.geometry.boxes import (
    shape_boxes,
    stale_carry_spans,
    track_interpolation,
)
from labelyard.plans.geometry.stitching import track_stitching
from labelyard.plans.labels.classes import class_cooccurrence, class_distribution
from labelyard.plans.labels.coverage import (
    accepted_labels_by_day,
    job_coverage,
    unlabelled_frame_runs,
)
from labelyard.plans.labels.images import busiest_images, image_label_sets
from labelyard.plans.labels.refresh import label_table_refresh
from labelyard.plans.labels.table import label_table_build, validated_table_upsert
from labelyard.plans.models.classes import class_from_geometry
from labelyard.plans.models.rework import job_rework_risk
from labelyard.plans.models.sizes import box_size_clusters
from labelyard.plans.tracks.fill import (
    fill_mode_diff,
    keyframe_intervals,
    track_fill,
    track_fill_intended,
    track_summary,
    unclosed_tracks,
)
from labelyard.plans.tracks.frames import deleted_frame_runs, frame_grid
from labelyard.plans.tracks.keyframes import frame_groups, track_keyframes
from labelyard.plans.tracks.legacy import (
    image_paths,
    keyframe_roles,
    segment_bounds,
    track_row_origins,
)
from labelyard.plans.workflow.history import job_stage_history, stage_transitions
from labelyard.plans.workflow.job_states import job_state_merge
from labelyard.plans.workflow.progress import (
    daily_stage_backlog,
    missed_increment_changes,
    review_progress,
)

__all__ = [
    "accepted_labels_by_day",
    "approx_box_area_quantiles",
    "approx_frames_per_class",
    "approx_heavy_jobs",
    "approx_keyframe_gaps",
    "box_size_clusters",
    "busiest_images",
    "class_cooccurrence",
    "class_distribution",
    "class_from_geometry",
    "class_name_variants",
    "daily_export_run",
    "daily_stage_backlog",
    "database_live_extract",
    "dead_frame_annotations",
    "deleted_frame_runs",
    "export_all",
    "export_catch_up",
    "export_csv_lines",
    "export_loss_report",
    "export_prior_day",
    "export_read_back",
    "export_validated",
    "export_validated_intended",
    "file_name_collisions",
    "fill_mode_diff",
    "frame_grid",
    "frame_groups",
    "image_label_sets",
    "image_paths",
    "job_coverage",
    "job_integrity",
    "job_rework_risk",
    "job_selection",
    "job_stage_history",
    "job_state_merge",
    "keyframe_conflicts",
    "keyframe_intervals",
    "keyframe_listing",
    "keyframe_roles",
    "label_table_build",
    "label_table_refresh",
    "label_union",
    "listing_print",
    "missed_increment_changes",
    "orphan_rows",
    "overlap_agreement",
    "repeated_shapes",
    "review_progress",
    "segment_bounds",
    "segment_coverage",
    "shape_boxes",
    "shape_labels",
    "shifted_image_paths",
    "single_job_labels",
    "source_snapshot",
    "stage_transitions",
    "stale_carry_spans",
    "track_fill",
    "track_fill_intended",
    "track_interpolation",
    "track_keyframes",
    "track_row_origins",
    "track_stitching",
    "track_summary",
    "unclosed_tracks",
    "unlabelled_frame_runs",
    "unvalidated_labels",
    "upload_families",
    "validated_table_upsert",
    "warehouse_day_diff",
    "warehouse_label_history",
    "warehouse_load",
    "warehouse_text_tables",
]
