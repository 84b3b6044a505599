"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that write output use a new folder under `spark.checkpoint.dir`; to choose the output
folder, call the jobs in `mainsight.plans` instead.
"""
