"""Exceptions that abort a job. None of them leaves a table partially updated."""


class JobError(Exception):
    """Base class for errors caused by invalid data or an invalid request."""


class SchemaMismatchError(JobError):
    """A table's columns, types, keys or partitions do not match what the job expects."""


class KeyViolationError(JobError):
    """A write to a keyed table contains null or duplicate keys."""

    def __init__(self, table: str, null_key_rows: int, repeated_keys: int):
        super().__init__(
            f"write to {table} refused: {null_key_rows} rows have a null key "
            f"and {repeated_keys} keys are repeated"
        )
        self.null_key_rows = null_key_rows
        self.repeated_keys = repeated_keys


class TableNotFoundError(JobError):
    """A table that an upstream job should have written is missing from the warehouse."""


class SourceFilesNotFoundError(JobError):
    """The source folder contains no CSV files for the table."""


class NoExamplesError(JobError):
    """There are no labelled rows to train on."""


class NoCandidateError(JobError):
    """The experiment is unknown, or none of its runs can be registered."""


class ModelNotFoundError(JobError):
    """The model needed for scoring is missing from the registry or the run store."""
