"""Batch jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables
(click_topic, click_events, series_points, dash_requests) and returns a
DataFrame. Jobs that store results write them under a new folder inside the
session's shared folder (spark.checkpoint.dir) and return what they wrote,
read back.
"""
