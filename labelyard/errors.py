"""Exceptions raised by labelyard jobs."""


class LabelyardError(Exception):
    """Base class for expected job failures that the caller can fix."""


class InvalidRequest(LabelyardError, ValueError):
    """A job received invalid or conflicting arguments."""


class SchemaMismatch(LabelyardError):
    """A declared column is missing from a source table or has a different data type."""


class IncompleteSnapshot(LabelyardError):
    """The source snapshot is still being written or its copy was interrupted."""


class SourceKeptChanging(LabelyardError):
    """No two consecutive reads of the source returned the same data."""


class InvalidAnnotationJobs(LabelyardError):
    """A strict-mode run found annotation jobs that can't be exported."""
