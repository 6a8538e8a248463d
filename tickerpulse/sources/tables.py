"""Readers for the raw input tables, each with an explicit schema.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(column: str) -> F.Column:
    """NaN becomes null, so statistics skip it instead of propagating it."""
    return F.nanvl(F.col(column), F.lit(None).cast("double"))


def read_raw_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw mention rows as delivered (repeats, re-scans and NaN included)."""
    return spark.read.schema(schemas.RAW_MENTIONS).parquet(table_path(data_dir, "tweetvolumeshours"))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker dictionary: ``position``, ``token``."""
    return spark.read.schema(schemas.DICTIONARY).parquet(table_path(data_dir, "ticker_dictionary"))


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing page responses with their nested ``data`` array."""
    return spark.read.schema(schemas.LISTING_PAGES).parquet(table_path(data_dir, "listing_pages"))


def read_quote_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote responses; ``body`` is JSON text."""
    return spark.read.schema(schemas.QUOTE_BATCHES).parquet(table_path(data_dir, "quote_batches"))


def read_paired_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote responses requested in the same clock hours as the listing pages."""
    return spark.read.schema(schemas.QUOTE_BATCHES).parquet(table_path(data_dir, "paired_quotes"))
