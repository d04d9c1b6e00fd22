"""Erases the personal data of deleted keys from a change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.events import DELETE_OP
from changefold.operators.compact import change_events, newest_event_per_key


def deleted_keys(log: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose newest event is a delete, as column ``key``."""
    newest = newest_event_per_key(change_events(log, key, fields=[key]))
    return newest.where(F.col("op") == DELETE_OP).select("key")


def without_deleted_data(log: DataFrame, key: str = "id") -> DataFrame:
    """Every row of ``log``; images of deleted keys keep their key and lose all other fields.

    Rows are neither added nor dropped, and images of other keys, null images
    and images without a key stay as they are.
    """
    columns = log.columns
    for image in ("before", "after"):
        gone = deleted_keys(log, key).select(F.col("key").alias("__gone"), F.lit(False).alias("__none"))
        own = F.col(image)[key]
        # Rows without a key match nothing; a hash in its place spreads them over the tasks.
        spread = F.coalesce(own, F.xxhash64("ts_ms", "source", *[c for c in ("year", "month", "day", "hour") if c in columns]))
        log = (
            log.withColumns({"__own": spread, "__keyless": own.isNull()})
            .join(gone, (F.col("__own") == F.col("__gone")) & (F.col("__keyless") == F.col("__none")), "left")
            .withColumn(image, F.when(F.col("__gone").isNotNull(), _blanked(log, image, key)).otherwise(F.col(image)))
            .select(*columns)
        )
    return log


def _blanked(log: DataFrame, image: str, key: str) -> Column:
    fields = log.schema[image].dataType.fields
    return F.struct(
        *[(F.col(image)[f.name] if f.name == key else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields]
    )
