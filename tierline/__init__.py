"""Tierline incrementally maintains bronze, silver and gold tables on open-source Spark and plain Parquet."""

from tierline.operators.dedupe import Versioning
from tierline.plans.gold import Summary
from tierline.plans.job import LayeredJob
from tierline.plans.lake import Lake
from tierline.session import build_session
from tierline.sources.feeds import Feed
from tierline.sources.table import Table

__all__ = [
    "Feed",
    "Lake",
    "LayeredJob",
    "Summary",
    "Table",
    "Versioning",
    "build_session",
]
