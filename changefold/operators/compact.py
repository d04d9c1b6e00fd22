"""Compaction of a change log: the newest event, or image, of every key.

The core operator is a distributed top-1 per key: ``row_number()`` over a
window partitioned by key and filtered to rank 1.  Spark plans this as a
*partial* ``WindowGroupLimit`` before the shuffle and a final one after it, so
every map task already keeps a single row per key.  A key that holds a third
of the log therefore ships at most one row per input split across the
network, never its whole history; that is the map-side combine for this
operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from changefold.functions.events import (
    DEFAULT_VERSION,
    DELETE_OP,
    EVENT_OPS,
    UPSERT_OPS,
    any_image_key,
    event_image,
    event_key,
    fingerprint,
    has_field,
)

_RANK = "__rank"


def top_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def change_events(
    log: DataFrame,
    key: str = "id",
    ops: Sequence[str] = EVENT_OPS,
    version: Sequence[str] = DEFAULT_VERSION,
    carry: Sequence[Column] = (),
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Normalise a change log to one row per applicable event.

    Columns: ``key`` (the event key), ``op``, ``ts_ms``, ``lsn`` (log position,
    null when the log has no ``source``), ``image`` (after for r/c/u, before for
    d, kept nested so payload names cannot collide with the envelope), then
    any ``carry`` columns.  Rows with another or null op, or a null key, are
    dropped.  ``fields`` narrows the image to the payload fields the caller
    needs; the scan then reads no others.
    """
    ts = version[0]
    lsn = F.col(version[1]) if len(version) > 1 and has_field(log, version[1]) else F.lit(None).cast("bigint")
    ops = [o for o in ops if o in EVENT_OPS]
    return (
        log.where(F.col("op").isin(*ops))
        .select(
            event_key(key).alias("key"),
            F.col("op"),
            F.col(ts).alias("ts_ms"),
            lsn.alias("lsn"),
            event_image(fields).alias("image"),
            *carry,
        )
        .where(F.col("key").isNotNull())
    )


def event_version(image_type: DataType, of: str = "") -> list[Column]:
    """What :func:`event_order` compares, greatest first; ``of`` is a prefix such as ``old.`` of the event's columns."""
    op = F.col(f"{of}op")
    op_rank = F.when(op == DELETE_OP, 3).when(op == "u", 2).when(op == "c", 1).otherwise(0)
    fields_set = sum((F.col(f"{of}image")[f].isNotNull().cast("int") for f in image_type.names), F.lit(0))
    return [F.col(f"{of}ts_ms"), F.col(f"{of}lsn"), op_rank, fields_set, fingerprint(f"{of}image", image_type)]


def event_order(image_type: DataType) -> list[Column]:
    """Newest first: greatest ts_ms, then greatest lsn (nulls lowest).

    Three further keys make the choice repeatable when distinct events share
    both: a delete beats an update, which beats a create, which beats a
    snapshot read; then the image with more fields set (an event may land
    again after its table gained a field); then a hash of the image.
    Identical repeated rows tie completely, and any of them is the same answer.
    """
    return [part.desc_nulls_last() for part in event_version(image_type)]


def newest_event_per_key(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Top-1 of :func:`change_events` output per key (per key and ``within`` columns)."""
    return top_per_key(events, [*within, "key"], event_order(events.schema["image"].dataType))


def payload(events: DataFrame) -> DataFrame:
    """Expand the nested image into payload columns, in payload order."""
    return events.select("image.*")


def latest_per_key(log: DataFrame, key: str = "id", version: Sequence[str] = DEFAULT_VERSION) -> DataFrame:
    """Newest upsert image of every key; deletes are not considered."""
    return payload(newest_event_per_key(change_events(log, key, UPSERT_OPS, version)))


def latest_delete_per_key(log: DataFrame, key: str = "id", version: Sequence[str] = DEFAULT_VERSION) -> DataFrame:
    """Newest delete (before) image of every key, followed by its ts_ms."""
    newest = newest_event_per_key(change_events(log, key, (DELETE_OP,), version))
    return newest.select("image.*", "ts_ms")


def latest_per_key_by_column(
    log: DataFrame,
    key: str,
    sort_column: str,
    ties: Sequence[str] = ("source.lsn", "ts_ms"),
) -> DataFrame:
    """One upsert image per key chosen by a caller's column, descending, nulls last.

    ``sort_column`` names a payload field of the after image; ``ties`` break
    equal values, each descending with nulls last.
    """
    events = log.where(F.col("op").isin(*UPSERT_OPS)).where(F.col("after").getField(key).isNotNull())
    order = [F.col("after").getField(sort_column).desc_nulls_last()]
    order += [F.col(t).desc_nulls_last() for t in ties if has_field(log, t)]
    order.append(fingerprint("after", log.schema["after"].dataType).desc())
    return top_per_key(events, [F.col("after").getField(key)], order).select("after.*")


def latest_per_key_repartitioned(
    log: DataFrame, key: str, by: str, version: Sequence[str] = DEFAULT_VERSION
) -> DataFrame:
    """Newest upsert image per key after redistributing the log by another payload field.

    The redistribution is a ``rebalance`` hint rather than a plain
    ``repartition``: rows are still hashed by the field, but adaptive execution
    may split a partition that one value dominates (a layout column often has
    only a handful of values).  Uniqueness stays by key alone.
    """
    spread = log.withColumn("__by", F.col("after").getField(by)).hint("rebalance", "__by").drop("__by")
    return latest_per_key(spread, key, version)


def delete_key_count(log: DataFrame, key: str = "id") -> DataFrame:
    """One row: the number of distinct non-null keys that delete events name."""
    return (
        log.where(F.col("op") == DELETE_OP)
        .select(F.col("before").getField(key).alias("k"))
        .agg(F.count_distinct("k").alias("delete_keys"))
    )


def newest_events(log: DataFrame, n: int, key: str = "id") -> DataFrame:
    """The ``n`` newest stored events, positioned 1..n.

    Ordered by ts_ms descending, then source.lsn descending (nulls last), then
    op ascending, then key; rows with a null ts_ms are left out.  ``orderBy``
    followed by ``limit`` plans as a per-partition top-n, so only ``n`` rows
    per task reach the final merge.
    """
    has_lsn = has_field(log, "source.lsn")
    lsn = F.col("source.lsn") if has_lsn else F.lit(None).cast("bigint")
    rows = log.where(F.col("ts_ms").isNotNull()).select(
        F.col("op"), F.col("ts_ms"), lsn.alias("source_lsn"), any_image_key(key).alias(key)
    )
    order = [
        F.col("ts_ms").desc(),
        F.col("source_lsn").desc_nulls_last(),
        F.col("op").asc_nulls_last(),
        F.col(key).asc_nulls_last(),
    ]
    top = rows.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("pos"), "op", "ts_ms", "source_lsn", key)


def compact_changelog(log: DataFrame, key: str = "id", version: Sequence[str] = DEFAULT_VERSION) -> DataFrame:
    """The newest event of each key, deletes included: key, op, ts_ms, source_lsn, deleted."""
    newest = newest_event_per_key(change_events(log, key, EVENT_OPS, version, fields=[key]))
    return newest.select(
        F.col("key").alias(key),
        "op",
        "ts_ms",
        F.col("lsn").alias("source_lsn"),
        (F.col("op") == DELETE_OP).alias("deleted"),
    )


def current_state(
    log: DataFrame,
    key: str = "id",
    process_delete: bool = True,
    delete_policy: str = "ordered",
    version: Sequence[str] = DEFAULT_VERSION,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Current-state rows (payload columns, or only ``fields``) of a whole change log.

    * deletes off: newest upsert image per key, deletes ignored;
    * ``delete_policy="ordered"``: the newest event per key wins, and the key is
      absent when that event is a delete (a re-created key comes back);
    * ``delete_policy="always"``: newest upsert image per key, minus every key
      any delete names, whatever the times.
    """
    if not process_delete:
        return payload(newest_event_per_key(change_events(log, key, UPSERT_OPS, version, fields=fields)))
    if delete_policy == "ordered":
        newest = newest_event_per_key(change_events(log, key, EVENT_OPS, version, fields=fields))
        return payload(newest.where(F.col("op") != DELETE_OP))
    if delete_policy == "always":
        upserts = newest_event_per_key(change_events(log, key, UPSERT_OPS, version, fields=fields))
        deleted = change_events(log, key, (DELETE_OP,), version).select("key")
        return payload(upserts.join(deleted, "key", "left_anti"))
    raise ValueError(f"unknown delete_policy {delete_policy!r}; use 'ordered' or 'always'")
