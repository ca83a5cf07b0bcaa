"""Exceptions raised to protect table integrity. None of them leaves a table corrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame


class Refusal(Exception):
    """Base class for job failures caused by the data or lake state rather than a bug."""


class TableNotFoundError(Refusal):
    """The requested table or version was never created or has been dropped."""


class ChangeFeedUnavailableError(Refusal):
    """The requested changes span a rewrite of a table that has no change feed enabled."""


class SchemaConflictError(Refusal):
    """An incoming column's type conflicts with the table schema."""


class TooManyFieldsError(Refusal):
    """JSON input exceeds the table's field limit, for example because objects are keyed by ID."""


class CheckpointMismatchError(Refusal):
    """The checkpoint or source differs from the one that loaded the table, so resuming would skip or duplicate rows."""


class IncompleteSourceError(Refusal):
    """Aggregates would be understated because retention may have deleted some source rows."""


class AmbiguousMergeError(Refusal):
    """Multiple source rows match the same target row. ``conflicts`` holds the row count per conflicting key."""

    def __init__(self, example: dict, conflicts: DataFrame) -> None:
        super().__init__(
            f"several source rows match one target row, for example {example}"
        )
        self.conflicts = conflicts
