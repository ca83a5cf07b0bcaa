"""List the built-in jobs, or run one on a directory of source data."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.queries import (
    aggregates,
    analytics,
    ingest,
    lifecycle,
    predictions,
    quality,
    refinement,
    streams,
    versions,
)
from tierline.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            refinement,
            aggregates,
            lifecycle,
            versions,
            streams,
            quality,
            analytics,
            predictions,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    module: str = "tierline.queries",
) -> None:
    parser = argparse.ArgumentParser(prog=f"python -m {module}", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.partition("\n")[0], description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir", help="folder that holds TABLE.parquet for each delivered table"
        )
        job_parser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; else some rows are shown",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
