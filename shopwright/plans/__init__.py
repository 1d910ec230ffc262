"""The shop's batch jobs.

Every job takes a SparkSession and a ``source``: the directory containing the legacy tables, or a
mapping of table names to DataFrames. Jobs that write output also take a ``target`` directory, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
