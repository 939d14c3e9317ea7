"""Readers of the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan Parquet with an explicit schema, so types never depend on inference."""
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored current-state table exactly as stored (16 raw columns)."""
    return read_parquet(spark, path, schemas.RAW_SCHEMA)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Landed market records, one row per record of a landed file."""
    return read_parquet(spark, path, schemas.SNAPSHOT_SCHEMA)


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed API response bodies, one row per file."""
    return read_parquet(spark, path, schemas.API_PAGES_SCHEMA)


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lookup files, one row per file."""
    return read_parquet(spark, path, schemas.LOOKUP_FILES_SCHEMA)


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files from storage as (file_name, landed_at, body) rows.

    Each file becomes one row (``wholetext``), so a folder of many files is
    scanned in parallel; its modification time stands for the arrival time.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_landed_binary(spark: SparkSession, path: str) -> DataFrame:
    """Landed binary files (workbooks) as (path, landed_at, payload) rows."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("landed_at"),
            F.col("content").alias("payload"),
        )
    )
