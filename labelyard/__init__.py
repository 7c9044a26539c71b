"""Spark jobs that build flat label tables, exports and audits from an image annotation database.

Jobs are defined in `labelyard.plans` and `labelyard.streaming`. Each is a function that takes a
SparkSession and a source, and returns a DataFrame.
"""

__version__ = "0.1.0"
