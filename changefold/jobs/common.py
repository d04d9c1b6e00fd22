"""Shared pieces of the ready-made jobs: table locations and the landing split.

Every job takes ``(spark, data_dir)``: ``data_dir`` is the folder that holds
the change tables, one Parquet dataset per table named ``<table>.parquet``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.events import landed_before
from changefold.sources.changelog import read_changelog

# The six change tables a replication list refers to, with their layout columns.
CHANGE_TABLES = (
    "persons_changes",
    "addresses_changes",
    "companies_changes",
    "persons_companies_changes",
    "users_changes",
    "posts_changes",
)

# Landing hour that separates an initial load from the increment after it.
SPLIT = datetime(2026, 3, 6)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of ``data_dir`` (change logs get their merged schema)."""
    if name.endswith("_changes"):
        return read_changelog(spark, table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


def first_batch(log: DataFrame, split: datetime = SPLIT) -> DataFrame:
    """Rows that landed before ``split``."""
    return log.where(landed_before(split))


def second_batch(log: DataFrame, split: datetime = SPLIT) -> DataFrame:
    """Rows that landed at or after ``split``."""
    return log.where(~landed_before(split))


def key_list(log: DataFrame, key: str = "id") -> DataFrame:
    """Keys of delete events as a one-column DataFrame, plus one null."""
    keys = log.where(F.col("op") == "d").select(F.col("before").getField(key).alias(key))
    null = log.sparkSession.range(1).select(F.lit(None).cast(keys.schema[key].dataType).alias(key))
    return keys.unionByName(null)
