"""A storage-independent interface to the source tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelyard.errors import SchemaMismatch
from labelyard.sources.schemas import ID_NAMES, find_schema_mismatches


class Tables(ABC):
    """Base class for an annotation source.

    `read` returns a table as stored. The properties return it with `id` renamed to its foreign key
    name, so that tables join by column name. Any foreign key may reference a missing row.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Return `table` with its declared columns."""

    @abstractmethod
    def stored_schema(self, table: str) -> StructType:
        """Return the actual schema of `table` in the source."""

    def check_schemas(self, *tables: str) -> None:
        """Raise `SchemaMismatch` unless all of `tables` have their declared columns and types."""
        schemas = {table: self.stored_schema(table) for table in tables}
        if errors := [
            error
            for table in tables
            for error in find_schema_mismatches(table, schemas[table])
        ]:
            raise SchemaMismatch("; ".join(errors))

    def keyed(self, table: str) -> DataFrame:
        """Return one of the ten annotation tables with `id` renamed to its foreign key name."""
        return self.read(table).withColumnRenamed("id", ID_NAMES[table])

    @cached_property
    def projects(self) -> DataFrame:
        """Projects: project_id, name."""
        return self.keyed("engine_project")

    @cached_property
    def tasks(self) -> DataFrame:
        """Tasks, each referencing one upload: task_id, project_id, data_id."""
        return self.keyed("engine_task")

    @cached_property
    def uploads(self) -> DataFrame:
        """Uploaded image sequences: data_id, deleted_frames (comma-separated text)."""
        return self.keyed("engine_data")

    @cached_property
    def segments(self) -> DataFrame:
        """Inclusive frame ranges of a task: segment_id, task_id, start_frame, stop_frame."""
        return self.keyed("engine_segment")

    @cached_property
    def jobs(self) -> DataFrame:
        """Annotation jobs, each for one segment: job_id, segment_id, stage, updated_date."""
        return self.keyed("engine_job")

    @cached_property
    def images(self) -> DataFrame:
        """Image files: image_id, data_id, frame, path. A frame may have zero or more images."""
        return self.keyed("engine_image")

    @cached_property
    def labels(self) -> DataFrame:
        """Label classes: label_id, name."""
        return self.keyed("engine_label")

    @cached_property
    def shapes(self) -> DataFrame:
        """Static single-frame shapes: shape_id, job_id, label_id, frame, points."""
        return self.keyed("engine_labeledshape")

    @cached_property
    def tracks(self) -> DataFrame:
        """Objects tracked within one job: track_id, job_id, label_id."""
        return self.keyed("engine_labeledtrack")

    @cached_property
    def keyframes(self) -> DataFrame:
        """Annotated keyframes of a track: keyframe_id, track_id, frame, outside, points."""
        return self.keyed("engine_trackedshape")

    @cached_property
    def changes(self) -> DataFrame:
        """The job table's change feed. Rows may arrive late; duplicates share a change_id."""
        return self.read("job_changes")

    @cached_property
    def export_lines(self) -> DataFrame:
        """Raw lines of previous export files: line_id, export_file, line."""
        return self.read("warehouse_lines")


class TransformedTables(Tables):
    """A wrapper around another source that applies transforms, keyed by table name, on read."""

    def __init__(self, source: Tables, **transforms: Callable[[DataFrame], DataFrame]):
        super().__init__(source.spark)
        self._whole = source
        self._alterations = transforms

    def read(self, table: str) -> DataFrame:
        df = self._whole.read(table)
        return self._alterations[table](df) if table in self._alterations else df

    def stored_schema(self, table: str) -> StructType:
        return self._whole.stored_schema(table)
