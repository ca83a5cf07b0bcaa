"""Main entry point: process newly landed files through the bronze, silver and gold layers."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from tierline.functions.columns import as_schema, get_referenced_columns
from tierline.operators.dedupe import Versioning
from tierline.plans import bronze, gold, silver
from tierline.plans.gold import Summary
from tierline.plans.lake import LAYERS, Lake
from tierline.plans.maintenance import Retention
from tierline.runtime import run_in_parallel
from tierline.sources.feeds import INGESTED_AT, Feed
from tierline.sources.partitioning import SINGLE_PARTITION
from tierline.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayeredJob:
    """An incremental pipeline from one feed to its bronze, silver and optional gold tables.

    Stages exchange data only through stored tables, and each tracks its own progress. Runs are
    therefore idempotent, and after a failure the next run resumes exactly where it left off.

    With ``strict_dates``, silver rejects any batch with an unparseable date. With ``versioning``,
    it keeps only the latest row per key and writes rows without a key to a separate table.
    """

    feed: Feed
    bronze: Table
    silver: Table
    checkpoints: str
    gold: Table | None = None
    summary: Summary | None = None
    strict_dates: bool = False
    versioning: Versioning | None = None

    def __post_init__(self) -> None:
        if (self.gold is None) != (self.summary is None):
            raise ValueError("a gold table and its summary must be given together")
        if self.strict_dates and self.versioning:
            raise ValueError(
                "strict dates would refuse a whole load over a version that a correction has replaced"
            )

    @classmethod
    def in_lake(
        cls,
        lake: Lake,
        name: str,
        feed: Feed | None = None,
        summary: Summary | None = None,
        gold_name: str | None = None,
        strict_dates: bool = False,
        versioning: Versioning | None = None,
    ) -> LayeredJob:
        """Create the job for table ``name`` in the standard layout. The feed defaults to the library's JSON exports."""
        partitioning = summary.source_partitioning if summary else SINGLE_PARTITION
        return cls(
            feed=feed or Feed(lake.landing(name), non_finite_numbers=True),
            bronze=lake.table("bronze", name),
            silver=lake.table("silver", name, partitioning, change_feed=True),
            checkpoints=lake.checkpoint(name),
            gold=(
                lake.table("gold", gold_name or f"{name}_monthly", change_feed=True)
                if summary
                else None
            ),
            summary=summary,
            strict_dates=strict_dates,
            versioning=versioning,
        )

    def run(self, layers: Collection[str] = LAYERS) -> None:
        """Run the stages for the given layers in order. If one fails, raise and skip the remaining stages."""
        for layer, stage in zip(
            LAYERS, (self.ingest, self.refine, self.refresh), strict=True
        ):
            if layer in layers and getattr(self, layer):
                start_time = time.monotonic()
                stage()
                logger.info(
                    "%s: %s stage took %.1f s",
                    self.feed.path,
                    layer,
                    time.monotonic() - start_time,
                )

    def ingest(self) -> None:
        bronze.ingest(self.feed, self.bronze, f"{self.checkpoints}/bronze")

    def refine(self) -> None:
        checkpoint = f"{self.checkpoints}/silver"
        if self.versioning:
            missing_key_table = Table(
                self.silver.spark, f"{self.silver.path}_without_key"
            )
            silver.refine_latest(
                self.bronze,
                self.silver,
                missing_key_table,
                checkpoint,
                self.versioning,
                remember=self._columns_for_gold(),
            )
        else:
            silver.refine(self.bronze, self.silver, checkpoint, self.strict_dates)

    def refresh(self) -> None:
        if self.summary:
            summary = (
                self.summary.over_live_rows(self.versioning)
                if self.versioning
                else self.summary
            )
            gold.refresh(summary, self.silver, self.gold)

    def expire(
        self, retention: Retention, as_of: datetime, arrival_col: str = INGESTED_AT
    ) -> None:
        """Apply ``retention`` to the job's tables. Expired months are also excluded from future gold refreshes."""
        if self.summary:
            self.gold.create_if_missing(as_schema(self.summary.schema))
        tables = {
            layer: table
            for layer in LAYERS
            if (table := getattr(self, layer)) and table.exists()
        }
        run_in_parallel(
            self.bronze.spark,
            lambda layer: retention.apply(layer, tables[layer], as_of, arrival_col),
            tables,
        )

    def _columns_for_gold(self) -> Sequence[str]:
        if not self.summary:
            return ()
        expressions = self.summary.places_by + self.summary.measures_by
        return (
            get_referenced_columns(self.silver.spark, expressions)
            if expressions
            else ("*",)
        )


def run_all(jobs: Sequence[LayeredJob], layers: Collection[str] = LAYERS) -> None:
    """Run the jobs in parallel. A failure is raised after the other jobs have finished."""
    if jobs:
        run_in_parallel(jobs[0].bronze.spark, lambda job: job.run(layers), jobs)
