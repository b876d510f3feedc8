"""Predefined pipelines that run the library on a directory of recorded data.

Each plan is a function that takes a SparkSession and that directory and returns a DataFrame. Plans
that write output use a new directory under ``spark.checkpoint.dir`` and return the written data.
"""
