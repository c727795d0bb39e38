"""Optimize service placement across cloud regions with Apache Spark.

Each subpackage provides DataFrame transformations. Its ``jobs`` module runs them on a directory
of tables, and its ``sql`` directory contains reference queries for those jobs.
"""

__version__ = "0.1.0"
