"""The marketplace's batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds
the tables and is read-only. Jobs that write take an ``output`` folder, which defaults to a new one
in the shared working directory. A ``.sql`` file next to a job is an independent reference query in
DuckDB's dialect; the tests compare the job's result against it.
"""
