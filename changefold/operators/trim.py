"""Shortens change logs without changing the replicas built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.events import DEFAULT_VERSION, DELETE_OP, LANDING_COLUMNS
from changefold.operators.compact import change_events, event_order, top_per_key


def trimmed_log(log: DataFrame, old: Column, key: str = "id", version: Sequence[str] = DEFAULT_VERSION) -> DataFrame:
    """``log`` without the superseded events among its ``old`` rows; all columns unchanged.

    Of the old rows every key keeps its newest event, and its newest upsert
    too if that event is a delete: whatever lands later, deletes on or off,
    both logs then give the same replica.  Of an event that landed several
    times the earliest landing stays.
    """
    aged = F.coalesce(old, F.lit(False))
    events = change_events(log.where(aged), key, version=version, carry=[F.struct(*log.columns).alias("row")])
    is_delete = F.col("op") == DELETE_OP
    order = event_order(events.schema["image"].dataType)
    earliest = [F.col(f"row.{c}").asc() for c in LANDING_COLUMNS]
    # At most two rows a key are left for the second step, however hot it is.
    newest = top_per_key(events.withColumn("is_delete", is_delete), ["key", "is_delete"], [*order, *earliest])
    last = top_per_key(newest, ["key"], order)
    deletes = last.where("is_delete").select("row.*")
    return log.where(~aged).unionByName(newest.where("not is_delete").select("row.*")).unionByName(deletes)
