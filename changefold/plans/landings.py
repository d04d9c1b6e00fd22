"""Replicas that know which landings they hold.

:func:`merge_new_landings` keeps the newest event of every key and a record of
its merges, one small file per landing beside the replica.  A run reads only
landings that the record does not list.  Because versions are kept, a late
event never overrides a newer one, however the log is cut into runs.  The
record's entry is published together with the rows, so after a stop the next
run finds both or neither.

:func:`withdraw_landings` takes landings out of a replica again.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from changefold.functions.events import DELETE_OP, comparable
from changefold.operators.compact import change_events, event_version, newest_event_per_key, payload
from changefold.operators.merge import align_columns
from changefold.plans.replicate import apply_change_set
from changefold.plans.spec import TableSpec
from changefold.sources.bucketed import open_in_buckets, save_in_buckets
from changefold.sources.replica import (
    file_buckets,
    folder_of,
    in_partitions,
    path_exists,
    read_replica,
    recover,
    replica_exists,
    write_in_buckets,
    write_text,
)
from changefold.sources.workspace import fresh_folder

DAILY = ("year", "month", "day")
_COUNTS = ("events", "inserted", "updated", "deleted", "replica_rows")


def _record_folder(path: str) -> str:
    return f"{path.rstrip('/')}_merges"


def merge_record(spark: SparkSession, path: str, landing: StructType) -> DataFrame:
    """One row per merged landing: its columns, its events, the keys it inserted, updated and deleted, and the rows after it."""
    schema = StructType([*landing.fields, *(StructField(c, LongType()) for c in _COUNTS)])
    folder = _record_folder(path)
    return spark.read.schema(schema).json(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def merge_new_landings(
    spark: SparkSession, path: str, log: DataFrame, key: str = "id", landing: Sequence[str] = DAILY, buckets: int = 16
) -> int:
    """Merge each landing that the record does not list, in order; returns how many.

    ``landing`` names the folder columns that tell landings apart.  The replica
    at ``path`` holds newest events in ``buckets`` buckets of their key;
    :func:`changefold.plans.replicate.live_rows` gives its rows.
    """
    recover(spark, path)
    if not replica_exists(spark, path):
        write_in_buckets(change_events(log, key).limit(0), path, "key", buckets)
    elif not file_buckets(spark, path):
        write_in_buckets(read_replica(spark, path), path, "key", buckets)
    buckets = file_buckets(spark, path)[1]
    named = log.select(*landing)
    record = merge_record(spark, path, named.schema)
    rows = record.agg(F.sum("inserted") - F.sum("deleted")).first()[0] or 0
    new = named.distinct().join(record, list(landing), "left_anti").orderBy(*landing).collect()
    if not new:
        return 0
    events = change_events(log.where(in_partitions(landing, new)), key, carry=[F.col(c) for c in landing])
    counts = {tuple(r)[:-1]: r["count"] for r in events.groupBy(*landing).count().collect()}
    work = fresh_folder(spark, "new_landings")
    newest = newest_event_per_key(events, landing)
    save_in_buckets(newest.repartition(buckets, "key"), work, "key", buckets, landing)
    for values in new:
        entry = values.asDict() | {"events": counts.get(tuple(values), 0)}
        folder = f"{work}/{folder_of(landing, [str(v) for v in values])}"
        note = f"{_record_folder(path)}/{'-'.join(f'{v:02}' for v in values)}.json"
        if entry["events"]:
            batch = open_in_buckets(spark, folder, newest.drop(*landing).schema, "key", buckets)
            rows = _merge_landing(spark, path, batch, buckets, note, entry, rows)
        else:
            write_text(spark, note, json.dumps(entry | dict(zip(_COUNTS, (0, 0, 0, 0, rows)))))
    return len(new)


def _merge_landing(spark: SparkSession, path: str, batch: DataFrame, buckets: int, note: str, entry: dict, rows: int) -> int:
    """Merge one landing's newest events and record it; ``rows`` are those before, the result is those after."""
    held = read_replica(spark, path)
    image = held.schema["image"].dataType
    old, new = (
        side.select(F.col("key").alias(f"{name}_key"), F.struct(*held.columns).alias(name))
        for side, name in ((held, "old"), (align_columns(batch, held.schema), "new"))
    )
    newer = F.struct(*event_version(image, "new.")) > F.struct(*event_version(image, "old."))
    taken = F.when(F.col("old").isNull() | (F.col("new").isNotNull() & newer), F.col("new")).otherwise(F.col("old"))
    merged = old.join(new, F.col("old_key") == F.col("new_key"), "full_outer").select("old", taken.alias("new"))
    lived, lives = (F.coalesce(F.col(f"{side}.op") != DELETE_OP, F.lit(False)) for side in ("old", "new"))
    same = comparable("old.image", image).eqNullSafe(comparable("new.image", image))
    inserted, updated, deleted = merged.agg(
        F.count(F.when(~lived & lives, 1)), F.count(F.when(lived & lives & ~same, 1)), F.count(F.when(lived & ~lives, 1))
    ).first()
    rows += inserted - deleted
    entry |= dict(zip(_COUNTS, (entry["events"], inserted, updated, deleted, rows)))
    write_in_buckets(merged.select("new.*"), path, "key", buckets, {note: json.dumps(entry)})
    return rows


def withdraw_landings(spark: SparkSession, spec: TableSpec, log: DataFrame, withdrawn: Column) -> None:
    """Repair the replica of ``spec`` as if the rows of ``log`` that ``withdrawn`` selects had never landed.

    Only keys with a withdrawn event are computed again, from the rest of the
    log; an event that landed elsewhere too still counts.
    """
    gone = F.coalesce(withdrawn, F.lit(False))
    keys = change_events(log.where(gone), spec.primary_key, version=spec.version).select("key").distinct()
    rest = change_events(log.where(~gone), spec.primary_key, version=spec.version).join(keys, "key", "left_semi")
    rows = payload(newest_event_per_key(rest).where(F.col("op") != DELETE_OP))
    apply_change_set(spark, spec.target_path, spec.primary_key, keys, rows, spec.partition_by, spec.key_buckets)
