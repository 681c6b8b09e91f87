"""Streaming sources: click files, topic records and dashboard requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickweave.model import CLICK_SCHEMA, REQUEST_SCHEMA, TOPIC_SCHEMA


def file_stream(spark: SparkSession, folder: str, schema, pattern: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under the names in ``folder`` that match ``pattern``.

    A name may be a file or a table's folder of part files, as large tables are
    stored. Files are taken in arrival order, so rows keep their order file by file.
    """
    if not set(pattern) & set("*?[{"):
        # Spark takes a path without a wildcard for the folder that holds the
        # table, which a single file is not; this pattern matches only that name.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, pattern))


def click_file_stream(spark: SparkSession, folder: str, pattern: str = "click_events*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, CLICK_SCHEMA, pattern, max_files_per_trigger)


def topic_stream(spark: SparkSession, folder: str | None = None, pattern: str = "click_topic*.parquet",
                 kafka_options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records: from Kafka when ``kafka_options`` are given (bootstrap
    servers, subscribe, ...), else from Parquet files of Kafka-shaped rows."""
    if kafka_options:
        reader = spark.readStream.format("kafka")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])
    return file_stream(spark, folder, TOPIC_SCHEMA, pattern, max_files_per_trigger)


def request_file_stream(spark: SparkSession, folder: str, pattern: str = "dash_requests*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, REQUEST_SCHEMA, pattern, max_files_per_trigger)
