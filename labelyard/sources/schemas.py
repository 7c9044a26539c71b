"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_FRAME = IntegerType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The ten tables of the annotation database.
ANNOTATION_SCHEMAS = {
    "engine_project": _build_schema(id=_ID, name=_TEXT),
    "engine_task": _build_schema(id=_ID, project_id=_ID, data_id=_ID),
    "engine_data": _build_schema(id=_ID, deleted_frames=_TEXT),
    "engine_segment": _build_schema(
        id=_ID, task_id=_ID, start_frame=_FRAME, stop_frame=_FRAME
    ),
    "engine_job": _build_schema(
        id=_ID, segment_id=_ID, stage=_TEXT, updated_date=_INSTANT
    ),
    "engine_image": _build_schema(id=_ID, data_id=_ID, frame=_FRAME, path=_TEXT),
    "engine_label": _build_schema(id=_ID, name=_TEXT),
    "engine_labeledshape": _build_schema(
        id=_ID, job_id=_ID, label_id=_ID, frame=_FRAME, points=_TEXT
    ),
    "engine_labeledtrack": _build_schema(id=_ID, job_id=_ID, label_id=_ID),
    "engine_trackedshape": _build_schema(
        id=_ID, track_id=_ID, frame=_FRAME, outside=BooleanType(), points=_TEXT
    ),
}

# The foreign key name of each table's `id`, as used in other tables and in the write log.
ID_NAMES = {
    "engine_project": "project_id",
    "engine_label": "label_id",
    "engine_task": "task_id",
    "engine_data": "data_id",
    "engine_segment": "segment_id",
    "engine_job": "job_id",
    "engine_image": "image_id",
    "engine_labeledshape": "shape_id",
    "engine_labeledtrack": "track_id",
    "engine_trackedshape": "keyframe_id",
}

SCHEMAS = {
    **ANNOTATION_SCHEMAS,
    "job_changes": _build_schema(
        change_id=_ID,
        op=_TEXT,
        job_id=_ID,
        segment_id=_ID,
        stage=_TEXT,
        updated_date=_INSTANT,
        logged_at=_INSTANT,
    ),
    "warehouse_lines": _build_schema(line_id=_ID, export_file=_TEXT, line=_TEXT),
    "write_commits": _build_schema(txn_id=_ID, committed_at=_INSTANT),
    "engine_writes": _build_schema(
        **{"write_id": _ID, "txn_id": _ID, "table_name": _TEXT, "op": _TEXT}
        | dict.fromkeys(ID_NAMES.values(), _ID)
        | {
            field.name: field.dataType
            for schema in ANNOTATION_SCHEMAS.values()
            for field in schema[1:]
        }
    ),
}


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Describe each declared column of `table` that is missing or mistyped in `actual_schema`."""
    mismatches = []
    for field in SCHEMAS[table]:
        if field.name not in actual_schema.names:
            mismatches.append(f"{table}.{field.name} is missing")
        elif (actual_type := actual_schema[field.name].dataType) != field.dataType:
            mismatches.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return mismatches
