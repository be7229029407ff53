"""Batch jobs over the landed lines, the point table and stored centroid sets.

Every job takes a SparkSession and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; parameters have
defaults so each job can run as is.
"""
