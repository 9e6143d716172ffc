"""Batch jobs.

Each job takes `(spark, data_dir)` and returns a DataFrame. `data_dir` is the directory of the input
tables; ingestion jobs take the directory of their source files instead. Jobs that write tables also
take an `out_dir`, which defaults to temporary storage that is removed when the application exits.

Each module has a companion `<module>_sql.py` with equivalent DuckDB reference queries for the tests.
"""
