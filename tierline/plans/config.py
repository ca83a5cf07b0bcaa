"""Load a lake's job definitions from a TOML file.

Each source table section defines a standard three-stage job; see ``examples/rentals.toml``. Sections under
``tasks`` define individual stages with custom dependencies; see ``tierline/queries/shared_silver.toml``.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql.types import DataType

from tierline.operators.dedupe import Versioning
from tierline.plans import bronze, gold, silver
from tierline.plans.job import LayeredJob
from tierline.plans.lake import LAYERS, Lake
from tierline.plans.summaries import by_calendar_month
from tierline.plans.tasks import Task
from tierline.sources.feeds import Feed
from tierline.sources.partitioning import SINGLE_PARTITION, by_month

Built = TypeVar("Built")

_TASKS = "tasks"


def load_jobs(lake: Lake, job_file: str) -> dict[str, LayeredJob]:
    """Load the three-stage jobs in ``job_file``, keyed by table name. Unknown settings raise an error."""
    sections = {
        name: settings for name, settings in _read(job_file).items() if name != _TASKS
    }
    return _build_sections(sections, partial(_build_job, lake), job_file)


def load_tasks(lake: Lake, job_file: str) -> dict[str, Task]:
    """Load the tasks in ``job_file``, keyed by name. Unknown dependencies and shared checkpoints raise an error."""
    sections = _read(job_file).get(_TASKS, {})
    tasks = _build_sections(sections, partial(_build_task, lake), job_file)
    if (
        unknown_tasks := {name for task in tasks.values() for name in task.after}
        - tasks.keys()
    ):
        raise ValueError(
            f"{job_file} does not define the tasks {sorted(unknown_tasks)}"
        )
    if len(
        {settings.get("checkpoint", name) for name, settings in sections.items()}
    ) < len(sections):
        raise ValueError(f"each task of {job_file} needs a checkpoint of its own")
    return tasks


def _read(job_file: str) -> dict[str, Any]:
    return tomllib.loads(Path(job_file).read_text(encoding="utf-8"))


def _build_sections(
    sections: Mapping[str, Mapping[str, Any]],
    builder: Callable[..., Built],
    job_file: str,
) -> dict[str, Built]:
    results = {}
    for name, settings in sections.items():
        try:
            results[name] = builder(name, **settings)
        except TypeError as exc:
            raise ValueError(f"section [{name}] of {job_file}: {exc}") from exc
    return results


def _build_feed(
    path: str, type_hints: Mapping[str, str] | None = None, **settings: Any
) -> Feed:
    hints = {
        pattern: DataType.fromDDL(ddl) for pattern, ddl in (type_hints or {}).items()
    }
    return Feed(path, type_hints=hints, **settings)


def _build_job(
    lake: Lake,
    name: str,
    path: str | None = None,
    strict_dates: bool = False,
    latest: Mapping[str, Any] | None = None,
    monthly: Mapping[str, Any] | None = None,
    **feed_settings: Any,
) -> LayeredJob:
    feed = _build_feed(path or lake.landing(name), **feed_settings)
    summary = by_calendar_month(**monthly) if monthly else None
    versioning = Versioning(**latest) if latest else None
    return LayeredJob.in_lake(
        lake, name, feed, summary, strict_dates=strict_dates, versioning=versioning
    )


def _build_task(
    lake: Lake,
    name: str,
    layer: str,
    source: str,
    target: str,
    checkpoint: str | None = None,
    after: Sequence[str] = (),
    partition_by_month: str | None = None,
    **settings: Any,
) -> Task:
    """Build a task. ``source`` is a landing folder for bronze, and otherwise a table in the previous layer."""
    partitioning = (
        by_month(partition_by_month) if partition_by_month else SINGLE_PARTITION
    )
    target_table = lake.table(layer, target, partitioning, change_feed=True)
    checkpoint_path = lake.checkpoint(checkpoint or name)
    if layer == "bronze":
        feed = _build_feed(
            source if "/" in source else lake.landing(source), **settings
        )
        return Task(
            layer,
            target_table,
            partial(bronze.ingest, feed, target_table, checkpoint_path),
            after,
        )
    source_table = lake.table(LAYERS[LAYERS.index(layer) - 1], source)
    if layer == "silver":
        return Task(
            layer,
            target_table,
            partial(
                silver.refine, source_table, target_table, checkpoint_path, **settings
            ),
            after,
        )
    if checkpoint:
        raise TypeError(
            "a gold task takes no checkpoint; its progress is committed with its figures"
        )
    return Task(
        layer,
        target_table,
        partial(
            gold.refresh, by_calendar_month(**settings), source_table, target_table
        ),
        after,
    )
