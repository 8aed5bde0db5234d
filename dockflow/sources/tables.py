"""Readers for the landed and stored tables of a tables folder.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader declares its schema, so column pruning and filter pushdown reach
the Parquet scan and no job depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def discovery_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "discovery_docs")


def info_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "info_docs")


def status_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_docs")


def weather_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_docs")


def stations_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations_info")


def stations_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations_status")


def weather_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_data")


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream with its declared schema.

    A table stored as a folder of Parquet files streams from that folder; a
    table stored as a single file streams from its parent folder, filtered to
    that file name.
    """
    from dockflow.sources.store import is_dir

    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
