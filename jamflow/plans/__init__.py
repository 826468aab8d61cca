"""Batch jobs.

Each job comes in two forms. One takes DataFrames and, if it writes, an output path. The other
takes ``(spark, data_dir)``, reads the standard tables from that folder, writes to the scratch
folder and returns the result. Where a result can be expressed in SQL, a ``*_SQL`` constant next to
the job holds a DuckDB reference query that the tests compare the job against.
"""
