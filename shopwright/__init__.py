"""Spark jobs for taking over an undocumented e-commerce database.

Jobs are defined in :mod:`shopwright.plans` and :mod:`shopwright.streaming`. Each takes a
SparkSession and the directory containing the shop's tables, and returns a DataFrame.
"""

__version__ = "0.1.0"
