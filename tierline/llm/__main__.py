"""List the built-in corpus jobs, or run one against a directory of tables."""

import inspect

from tierline.llm import queries
from tierline.queries.__main__ import main

if __name__ == "__main__":
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: job
        for name, job in functions
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }
    main(
        jobs={name: job for name, job in jobs.items() if not name.startswith("_")},
        module=__package__,
    )
