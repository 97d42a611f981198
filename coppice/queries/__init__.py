"""Built-in jobs that run on the flower service's data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB
reference queries that independently verify the jobs with exact results.
"""
