"""Readers for the export tables kept as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from procura.session import path_version

EXPORT_TABLES = ("export_files", "export_rows", "load_requests", "saved_filters", "delivery_receipts")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_rows")


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load requests, one row per request id (logged copies collapse)."""
    return read_table(spark, folder, "load_requests").dropDuplicates(["request_id"])


def saved_filters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_filters")


def delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_receipts")


def folder_version(spark: SparkSession, folder: str) -> tuple:
    """Size, number of files and time of change of each export table; it differs once a table is written anew."""
    return tuple(path_version(spark, table_path(folder, name)) for name in EXPORT_TABLES)
