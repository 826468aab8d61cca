"""Structured Streaming jobs that incrementally update a table as data arrives.

Collectors can deliver files days late, and late data must not be dropped, so no job sets a
watermark and state is retained indefinitely in RocksDB. As in :mod:`jamflow.plans`, each job also
has a ``(spark, data_dir)`` entry point that streams all available data from a standard table and
returns the result.
"""
