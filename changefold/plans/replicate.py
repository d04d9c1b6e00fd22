"""Replication jobs: first load, incremental merge, one table, many tables.

Each run builds one lazy plan per table and performs one staged write
(:mod:`changefold.sources.replica`).  The plan is:

* first load — scan, top-1 event per key, drop deleted keys, write;
* merge into a laid-out replica — only the partitions in which a row really
  changes, moves or goes are merged and swapped in; the other partition
  folders are untouched, and replaying a log rewrites nothing;
* merge otherwise — ``replica LEFT ANTI JOIN changed keys UNION new rows``, where the
  changed keys are a distinct over the log's event keys and the new rows are
  the top-1 event per key that leaves a row.  With adaptive execution Spark
  broadcasts the key set when its measured size is small (an incremental
  batch), so the large replica is scanned once and never shuffled; otherwise
  both sides are hash-partitioned by key.

The replica keeps no versions; a merge applies the newest event of the log it
reads, so an older event loses only while the newer one is still in that log.
Streaming replication (:mod:`changefold.streaming.replicate`) keeps versions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from changefold.functions.events import DELETE_OP, EVENT_OPS, UPSERT_OPS, comparable, landing_hour
from changefold.operators.compact import change_events, current_state, newest_event_per_key, payload
from changefold.operators.merge import align_columns, apply_changes, merge_upsert
from changefold.plans.spec import InvalidSpecs, TableSpec, check_specs, log_schema, spec_problems, validate_specs
from changefold.sources.bucketed import open_in_buckets, save_in_buckets
from changefold.sources.changelog import read_changelog
from changefold.sources.replica import (
    BUCKET_COLUMN,
    distinct_partitions,
    file_buckets,
    in_partitions,
    key_bucket,
    partition_folders,
    path_exists,
    read_replica,
    read_text,
    recover,
    replace_partitions,
    replica_buckets,
    replica_exists,
    replica_schema,
    write_in_buckets,
    write_replica,
    write_text,
)

# Buckets of a replayed replica whose spec names none.
REPLAY_BUCKETS = 16


@dataclass(frozen=True)
class Outcome:
    """What one table's run did: ``status`` is ``written`` or ``skipped``; ``mode`` ``load`` or ``merge``."""

    table_name: str
    status: str
    mode: str | None
    target_path: str


def change_set(log: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """The keys a log changes and the rows they now hold, per the spec's delete settings.

    Returns ``(changed_keys, new_rows)``: ``changed_keys`` has a column ``key``
    and is a plain distinct over event keys, so its scan reads only the key
    fields of the images and its map side already removes repeats; this is
    the side a merge may broadcast.  ``new_rows`` are payload rows of the
    keys whose newest applicable event leaves a row.
    """
    key, version = spec.primary_key, spec.version
    if not spec.process_delete:
        events = change_events(log, key, UPSERT_OPS, version)
        return events.select("key").distinct(), payload(newest_event_per_key(events))
    events = change_events(log, key, EVENT_OPS, version)
    keys = events.select("key").distinct()
    if spec.delete_policy == "ordered":
        newest = newest_event_per_key(events)
        return keys, payload(newest.where(F.col("op") != DELETE_OP))
    if spec.delete_policy == "always":
        upserts = newest_event_per_key(change_events(log, key, UPSERT_OPS, version))
        deletes = change_events(log, key, (DELETE_OP,), version).select("key")
        return keys, payload(upserts.join(deletes, "key", "left_anti"))
    raise ValueError(f"unknown delete_policy {spec.delete_policy!r}")


def load_rows(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a first load: the current state of the whole log."""
    return current_state(log, spec.primary_key, spec.process_delete, spec.delete_policy, spec.version)


def merged_rows(target: DataFrame, log: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of the replica after merging ``log`` into ``target``.

    The replica's schema is fixed at first load: new source fields are
    dropped, a replica column missing from the log is an error.
    """
    key = spec.primary_key
    if spec.match_partition and spec.partition_by:
        upserts = newest_event_per_key(change_events(log, key, UPSERT_OPS, spec.version))
        merged = merge_upsert(target, payload(upserts), key, spec.partition_by)
        if not spec.process_delete:
            return merged
        if spec.delete_policy == "always":
            gone = change_events(log, key, (DELETE_OP,), spec.version).select(F.col("key").alias(key))
        else:
            newest = newest_event_per_key(change_events(log, key, EVENT_OPS, spec.version))
            gone = newest.where(F.col("op") == DELETE_OP).select(F.col("key").alias(key))
        return merged.join(gone, key, "left_anti")
    keys, rows = change_set(log, spec)
    return apply_changes(target, keys, rows, key)


def row_changes(target: DataFrame, keys: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """What a change set really changes: ``key``, and its row before (``old``) and after (``new``).

    Keys whose new row equals the stored one are left out, so replaying a log
    changes nothing.  A null ``old`` is an added key, a null ``new`` a removed one.
    """
    image = F.struct(*target.columns)
    held = target.join(keys.select(F.col("key").alias(key)), key, "left_semi")
    old = held.select(F.col(key).alias("key"), image.alias("old"))
    new = align_columns(rows, target.schema).select(F.col(key).alias("key"), image.alias("new"))
    same = comparable("old", target.schema).eqNullSafe(comparable("new", target.schema))
    return new.join(old, "key", "full_outer").where(~same)


def near_partitions(target: DataFrame, keys: DataFrame, key: str, columns: Sequence[str], buckets: int = 0) -> Column:
    """Selects the partitions of a replica that may hold any of ``keys``; a filter on it prunes the others.

    Key buckets follow from the keys alone.  Without them a first pass over
    the replica reads only its key and layout column.  Only layout values
    reach the driver.
    """
    typed = keys.select(F.col("key").cast(target.schema[key].dataType).alias("key"))
    if buckets:
        return F.col(BUCKET_COLUMN).isin(*_buckets_of(typed, buckets))
    held = target.select(F.col(key).alias("key"), *columns).join(typed, "key", "left_semi").select(*columns)
    return in_partitions(columns, [tuple(r) for r in held.distinct().collect()])


def _buckets_of(keys: DataFrame, buckets: int) -> list[int]:
    return [r[0] for r in keys.select(key_bucket("key", buckets)).distinct().collect()]


def bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """``rows`` with their key bucket, if there are buckets."""
    return rows.withColumn(BUCKET_COLUMN, key_bucket(key, buckets)) if buckets else rows


def apply_change_set(
    spark: SparkSession,
    target_path: str,
    key: str,
    keys: DataFrame,
    rows: DataFrame,
    partition_by: str | None = None,
    key_buckets: int = 0,
    compare: bool = True,
) -> str:
    """Fold a change set (changed ``keys`` and the ``rows`` they now hold) into a replica.

    Creates the replica when there is none, laid out by ``partition_by``, by
    ``key_buckets`` hash buckets of the key, or by both.  In a laid-out replica
    the partitions that may hold a changed key are read, and those in which a
    row changes are merged and swapped in; one without a layout is rewritten
    whole.  With ``compare`` off, a replica with key buckets has all buckets
    of the keys rewritten without a look at what they hold: fewer and shorter
    jobs, for callers whose keys have nearly all changed.  If these are all its
    buckets, the replica is replaced as a whole.  Returns ``load``,
    ``partitions`` or ``rewrite``.
    """
    recover(spark, target_path)
    if not replica_exists(spark, target_path):
        write_replica(rows, target_path, partition_by, (key, key_buckets) if key_buckets else None, key)
        return "load"
    schema, columns = replica_schema(spark, target_path)
    if not columns or (partition_by and partition_by not in columns):
        write_replica(apply_changes(read_replica(spark, target_path), keys, rows, key), target_path, partition_by, key=key)
        return "rewrite"
    buckets = (replica_buckets(spark, target_path) or (key, 0))[1]
    target = read_replica(spark, target_path, keep_layout=True)
    if buckets and not compare:
        near = set(_buckets_of(keys.select(F.col("key").cast(schema[key].dataType).alias("key")), buckets))
        held = target.where(F.col(BUCKET_COLUMN).isin(*near))
        folders = [f for f in partition_folders(spark, target_path, columns) if int(f.rpartition("=")[2]) in near]
        if len(near) == buckets:
            layout = next((c for c in columns if c != BUCKET_COLUMN), None)
            write_replica(apply_changes(target.drop(BUCKET_COLUMN), keys, rows, key), target_path, layout, (key, buckets), key)
            return "rewrite"
        replace_partitions(spark, apply_changes(held, keys, bucketed(rows, key, buckets), key), target_path, columns, folders, key)
        return "partitions"
    near = near_partitions(target, keys, key, columns, buckets)
    changes = row_changes(target.where(near), keys, bucketed(align_columns(rows, schema), key, buckets), key).persist()
    try:
        swap_changes(target, changes, target_path, key, columns)
    finally:
        changes.unpersist()
    return "partitions"


def swap_changes(target: DataFrame, changes: DataFrame, path: str, key: str, columns: Sequence[str]) -> None:
    """Rewrite the partitions of a replica in which ``changes`` (as :func:`row_changes` gives them) change a row.

    Only these partitions are read whole.
    """
    before, after = (changes.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("old", "new"))
    values, folders = distinct_partitions(before.select(*columns).unionByName(after.select(*columns)), columns)
    if values:
        merged = apply_changes(target.where(in_partitions(columns, values)), changes.select("key"), after, key)
        replace_partitions(target.sparkSession, merged, path, columns, folders, key)


def merge_newest_events(spark: SparkSession, path: str, log: DataFrame, key: str, buckets: int) -> None:
    """Fold a log into a table of every key's newest event, deletes included.

    The table keeps versions, so an event never overrides a newer one applied
    by an earlier run.  It is laid out by hash buckets of the key: a run reads
    and rewrites only the buckets its keys fall into.  :func:`live_rows` gives
    the replica it stands for.
    """
    recover(spark, path)
    newest = newest_event_per_key(change_events(log, key))
    if replica_exists(spark, path):
        stored = read_replica(spark, path, keep_layout=True)
        near = stored.where(near_partitions(stored, newest, "key", [BUCKET_COLUMN], replica_buckets(spark, path)[1]))
        newest = newest_event_per_key(known_events(near, newest).unionByName(newest))
    apply_change_set(spark, path, "key", newest.select("key"), newest, key_buckets=buckets)


def known_events(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The stored newest events of the keys in ``newest``."""
    return stored.drop(BUCKET_COLUMN).join(newest.select("key"), "key", "left_semi")


def live_rows(newest_events: DataFrame) -> DataFrame:
    """Payload rows of the keys whose newest event is not a delete."""
    return payload(newest_events.where(F.col("op") != DELETE_OP))


def _buckets(spec: TableSpec) -> tuple[str, int] | None:
    return (spec.primary_key, spec.key_buckets) if spec.key_buckets else None


def _merge(spark: SparkSession, spec: TableSpec, log: DataFrame) -> None:
    if spec.match_partition and spec.partition_by:
        target = read_replica(spark, spec.target_path)
        write_replica(merged_rows(target, log, spec), spec.target_path, spec.partition_by)
        return
    keys, rows = change_set(log, spec)
    apply_change_set(
        spark, spec.target_path, spec.primary_key, keys, rows, spec.partition_by, spec.key_buckets
    )


def read_source(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return read_changelog(spark, spec.source_path, spec.source_format, log_schema(spark, spec))


def replicate_table(spark: SparkSession, spec: TableSpec, log: DataFrame | None = None) -> Outcome:
    """Create the replica if none exists, otherwise merge the log into it.

    ``log`` overrides reading ``spec.source_path`` (for example a stream's
    micro-batch or one landing hour).  A replica set aside by a stopped run is
    restored first, so the load-or-merge choice sees it.  A missing source is
    reported as ``skipped``; every other failure is raised.
    """
    if not spec.target_path.strip():
        raise InvalidSpecs(f"table {spec.table_name} has no target path")
    if log is None:
        if not path_exists(spark, spec.source_path):
            return Outcome(spec.table_name, "skipped", None, spec.target_path)
        log = read_source(spark, spec)
    recover(spark, spec.target_path)
    if not replica_exists(spark, spec.target_path):
        write_replica(load_rows(log, spec), spec.target_path, spec.partition_by, _buckets(spec), spec.primary_key)
        return Outcome(spec.table_name, "written", "load", spec.target_path)
    _merge(spark, spec, log)
    return Outcome(spec.table_name, "written", "merge", spec.target_path)


def full_load(spark: SparkSession, spec: TableSpec, log: DataFrame | None = None) -> Outcome:
    """Build a new replica from a whole log, deletes applied before it becomes visible."""
    log = read_source(spark, spec) if log is None else log
    write_replica(load_rows(log, spec), spec.target_path, spec.partition_by, _buckets(spec), spec.primary_key)
    return Outcome(spec.table_name, "written", "load", spec.target_path)


def incremental_apply(spark: SparkSession, spec: TableSpec, batch: DataFrame) -> Outcome:
    """Merge one newly landed batch into an existing replica."""
    recover(spark, spec.target_path)
    if not replica_exists(spark, spec.target_path):
        raise FileNotFoundError(f"no replica at {spec.target_path} to merge into")
    _merge(spark, spec, batch)
    return Outcome(spec.table_name, "written", "merge", spec.target_path)


def replay_by_landing(
    spark: SparkSession, spec: TableSpec, log: DataFrame, work_folder: str, landing: Column | None = None
) -> int:
    """Apply a log to the replica one landing at a time, in time order.

    ``landing`` is the time that names a row's landing, by default its hour.
    Each landing is a batch that sees only its own rows: its newest event
    decides for each key it touches, whatever earlier landings applied.
    The change sets of all landings are computed in one distributed pass (a
    window per key and landing) and written to ``work_folder`` by landing, in
    buckets of the key.  A new replica without ``partition_by`` gets the same
    buckets, so that an update is one job that moves no rows between tasks.
    Returns the number of landings applied.
    """
    ops = EVENT_OPS if spec.process_delete else UPSERT_OPS
    events = change_events(log, spec.primary_key, ops, spec.version, [F.unix_millis(landing_hour() if landing is None else landing).alias("landing_ms")])
    if spec.process_delete and spec.delete_policy == "always":
        raise ValueError("a replay applies the newest event of each landing; use delete_policy='ordered'")
    key, path, buckets = spec.primary_key, spec.target_path, spec.key_buckets or REPLAY_BUCKETS
    batches = newest_event_per_key(events.where(F.col("landing_ms").isNotNull()), ["landing_ms"]).select("landing_ms", "key", "op", "image")
    save_in_buckets(batches.repartition(buckets, "key"), work_folder, "key", buckets, ["landing_ms"])
    folders = sorted(partition_folders(spark, work_folder, ["landing_ms"]), key=lambda f: int(f.partition("=")[2]))
    recover(spark, path)
    for folder in folders:
        batch = open_in_buckets(spark, f"{work_folder}/{folder}", batches.drop("landing_ms").schema, "key", buckets)
        rows = payload(batch.where(F.col("op") != DELETE_OP))
        if spec.partition_by or (replica_exists(spark, path) and file_buckets(spark, path) != (key, buckets)):
            apply_change_set(spark, path, key, batch.select("key"), rows, spec.partition_by, spec.key_buckets)
        elif replica_exists(spark, path):
            write_in_buckets(replaced_rows(read_replica(spark, path), batch, key), path, key, buckets)
        else:
            write_in_buckets(rows, path, key, buckets)
    return len(folders)


def replaced_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` after a batch with one event (``key``, ``op``, ``image``) per key, by a single join."""
    held = target.select(F.col(key).alias("held_key"), F.struct(*target.columns).alias("held"))
    joined = held.join(batch, F.col("held_key") == F.col("key"), "full_outer").where(F.col("key").isNull() | (F.col("op") != DELETE_OP))
    return joined.select(F.when(F.col("key").isNull(), F.col("held")).otherwise(F.col("image")).alias("row")).select("row.*")


_REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
        StructField("keys", LongType()),
    ]
)


def replica_summary(spark: SparkSession, outcome: Outcome, key: str) -> DataFrame:
    """One report row for a table: status plus rows and distinct keys read back."""
    if outcome.status != "written":
        return spark.createDataFrame([(outcome.table_name, outcome.status, None, None)], _REPORT)
    rep = read_replica(spark, outcome.target_path)
    return rep.agg(
        F.lit(outcome.table_name).alias("table_name"),
        F.lit(outcome.status).alias("status"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.col(key)).cast("bigint").alias("keys"),
    )


def replicate_tables(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    spec_table: DataFrame | None = None,
    source_root: str | None = None,
    run_record: str | None = None,
) -> DataFrame:
    """Replicate every spec in ``run_order`` and report each table's outcome.

    The list is validated first, as ``spec_table`` (with ``source_root``) when
    that is given, and any problem other than a missing source stops the job
    before the first write.  Tables run one after another on the
    shared session, each with one staged write.  ``run_record`` is a folder of
    this run's own, in which every finished table is noted: when a stopped run
    is started again with the same folder, it goes on with the table that was
    not finished and neither reads nor merges the logs of the others.
    """
    if spec_table is not None:
        check_specs(validate_specs(spark, spec_table, source_root))
    else:
        check_specs(spec_problems(spark, specs))
    reports = []
    for spec in sorted(specs, key=lambda s: s.run_order):
        note = f"{run_record}/{quote(spec.table_name, safe='')}.json"
        if run_record and path_exists(spark, note):
            outcome = Outcome(**json.loads(read_text(spark, note)))
        else:
            outcome = replicate_table(spark, spec)
            if run_record:
                write_text(spark, note, json.dumps(asdict(outcome)))
        reports.append(replica_summary(spark, outcome, spec.primary_key))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
