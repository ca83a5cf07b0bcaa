"""Fault injection to verify that a job recovers from a mid-commit failure on a given cluster and file system."""

from __future__ import annotations

from dataclasses import replace

from tierline.plans.job import LayeredJob
from tierline.sources.table import Table


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a commit."""


class FaultInjectingTable(Table):
    """A table that fails immediately before or after publishing its next commit."""

    def __init__(self, table: Table, after_publishing: bool) -> None:
        super().__init__(table.spark, table.path, table.partitioning, table.change_feed)
        self._after_publishing = after_publishing

    def publish(self, staging_path: str, commit_folder: str) -> None:
        if self._after_publishing:
            super().publish(staging_path, commit_folder)
        raise InjectedFailure(f"stopped while committing {commit_folder}")


def run_with_injected_failure(
    job: LayeredJob, layer: str, after_publishing: bool
) -> bool:
    """Run ``job`` and fail it after ``layer`` writes its data but before the run is recorded as complete.

    A failure before publishing leaves uncommitted files, so the data must be rewritten. After publishing,
    the rows are visible and the retry must skip the write. Returns whether the layer had anything to write.
    """
    try:
        replace(
            job, **{layer: FaultInjectingTable(getattr(job, layer), after_publishing)}
        ).run()
    except InjectedFailure:
        return True
    return False
