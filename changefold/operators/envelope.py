"""Projections and filters over the change-event envelope.

These are narrow transformations (no shuffle).  Filters on ``op`` are simple
``IN``/``=`` predicates so they reach the Parquet scan as pushed filters, and
projections only name the nested fields they need so nested-column pruning
keeps the read schema small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.events import (
    DELETE_OP,
    LANDING_COLUMNS,
    UPSERT_OPS,
    any_image_key,
    has_field,
)


def drop_landing_columns(events: DataFrame) -> DataFrame:
    """Remove the landing-folder columns; payload fields with those names stay nested."""
    return events.drop(*LANDING_COLUMNS)


def filter_upserts(events: DataFrame) -> DataFrame:
    """Keep snapshot, create and update events (case-sensitive; null op excluded)."""
    return events.where(F.col("op").isin(*UPSERT_OPS))


def filter_deletes(events: DataFrame) -> DataFrame:
    """Keep delete events; tombstones with a null op are not deletes."""
    return events.where(F.col("op") == F.lit(DELETE_OP))


def after_image(events: DataFrame) -> DataFrame:
    """Expand the new image one level and keep the event time."""
    return events.select("after.*", "ts_ms")


def before_image(events: DataFrame) -> DataFrame:
    """Expand the old image one level and keep the event time."""
    return events.select("before.*", "ts_ms")


def drop_event_time(rows: DataFrame) -> DataFrame:
    """Strip the event time so rows hold payload columns only."""
    return rows.drop("ts_ms")


def flatten_events(
    events: DataFrame,
    key: str = "id",
    after_fields: tuple[str, ...] = (),
    source_fields: tuple[str, ...] = ("ts_ms", "lsn"),
    key_from: str = "any",
) -> DataFrame:
    """One flat row per stored event: envelope scalars, key and chosen after-fields.

    Columns: ``op, ts_ms``, then ``source_<f>`` for each of ``source_fields``
    the log has, the key (from ``after``, ``before``, or ``any``: after's when
    there is an after image, else before's), the requested ``after`` fields,
    then any landing columns present.
    """
    cols = [F.col("op"), F.col("ts_ms")]
    for f in source_fields:
        if has_field(events, f"source.{f}"):
            cols.append(F.col("source").getField(f).alias(f"source_{f}"))
    if key_from == "any":
        k = any_image_key(key)
    else:
        k = F.col(key_from).getField(key)
    cols.append(k.alias(key))
    cols += [F.col("after").getField(f).alias(f) for f in after_fields]
    cols += [F.col(c) for c in LANDING_COLUMNS if c in events.columns]
    return events.select(*cols)
