"""Jobs defined as a DAG of tasks, each with its own source, target and checkpoint."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from tierline.runtime import run_in_parallel
from tierline.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """A pipeline stage that writes ``target`` in ``layer`` once the upstream tasks named in ``after`` succeed."""

    layer: str
    target: Table
    run: Callable[[], object]
    after: Collection[str] = ()


def run_tasks(tasks: Mapping[str, Task]) -> None:
    """Run each task once its dependencies in ``tasks`` have succeeded. No downstream task starts after a failure.

    Ready tasks run in parallel, except that tasks with the same target run sequentially.
    """

    def run_sequentially(names: list[str]) -> None:
        for name in names:
            tasks[name].run()
            logger.info("task %s succeeded", name)

    sorter = TopologicalSorter(
        {name: tasks.keys() & task.after for name, task in tasks.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        tasks_by_target = defaultdict(list)
        for name in ready:
            tasks_by_target[tasks[name].target.path].append(name)
        run_in_parallel(
            tasks[ready[0]].target.spark, run_sequentially, tasks_by_target.values()
        )
        sorter.done(*ready)
