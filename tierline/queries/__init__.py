"""Built-in jobs that run on a directory of the rental platform's Parquet source data.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that maintain tables replay the
source data batch by batch into a new lake under the session's checkpoint directory. The ``*_sql``
modules define equivalent DuckDB queries, against which the jobs are tested.
"""
