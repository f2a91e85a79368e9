"""Readers for the Parquet tables a log data set is stored as.

A data set folder holds one ``<name>.parquet`` per table. Schemas are declared
here, not inferred, so batch and streaming reads agree and a stream can start
before any file exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("value", StringType(), True),
])

LOG_FILES_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("source_host", StringType(), True),
    StructField("hour_start", TimestampType(), False),
    StructField("arrived_at", TimestampType(), False),
])

# Broker records, with the columns a Kafka source produces (snake case).
RECORD_SCHEMA = StructType([
    StructField("topic", StringType(), False),
    StructField("partition", IntegerType(), False),
    StructField("offset", LongType(), False),
    StructField("timestamp", TimestampType(), False),
    StructField("timestamp_type", IntegerType(), False),
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
])

GROUP_OFFSETS_SCHEMA = StructType([
    StructField("group_id", StringType(), False),
    StructField("topic", StringType(), False),
    StructField("partition", IntegerType(), False),
    StructField("committed_offset", LongType(), False),
    StructField("committed_at", TimestampType(), False),
    StructField("metadata", StringType(), True),
])

SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "log_messages": RECORD_SCHEMA,
    "group_offsets": GROUP_OFFSETS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` in ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(place) and system.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Streaming read of table ``name`` with its declared schema.

    The table is either one file ``<folder>/<name>.parquet``, in which case
    every file of ``folder`` matching ``glob`` (default ``<name>*.parquet``)
    is a chunk, or a folder of that name whose files are the chunks. Each
    chunk is taken once, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if glob is None and _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", glob or f"{name}*.parquet").parquet(folder)
