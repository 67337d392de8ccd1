"""Batch jobs.

Each job takes a SparkSession and the directory containing its input tables, and returns a DataFrame.
Jobs that write results also take ``out_dir`` and overwrite any previous output there. If ``out_dir``
is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
