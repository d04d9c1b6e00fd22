"""Looks up what was known about a key at a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.operators.history import HOUR_MS


def latest_at(rows: DataFrame, key: str, ts: str, events: DataFrame, found: str = "latest") -> DataFrame:
    """``rows`` with the newest of ``events`` of their key at or before their time, as the struct ``found``.

    ``events`` has ``key, ts_ms, lsn`` and further columns; of events at the
    same time the greatest ``lsn`` counts.  Rows without a key, a time or such
    an event get null.  Both sides meet by key and hour, and events of
    earlier hours arrive as one summary row per hour, so a key with a third
    of all rows is spread over many tasks.
    """
    event = F.struct("ts_ms", "lsn", *[c for c in events.columns if c not in ("key", "ts_ms", "lsn")])
    known = events.where("key is not null and ts_ms is not null").select("key", F.col("ts_ms").alias("at"), event.alias("event"))
    asked = F.col(key).isNotNull() & F.col(ts).isNotNull()
    row = F.struct(*rows.columns)
    both = known.unionByName(
        rows.where(asked).select(F.col(key).alias("key"), F.col(ts).alias("at"), row.alias("row")), allowMissingColumns=True
    ).withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    # At equal times events come before the rows that ask for them.
    within = Window.partitionBy("key", "hour").orderBy("at", F.col("row").isNotNull(), "event.lsn")
    before = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("key", "hour").agg(F.max("event").alias("newest"))
    earlier = hours.select("key", "hour", F.last("newest", ignorenulls=True).over(before).alias("earlier"))
    here = both.withColumn("event", F.last("event", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    answered = here.where("row is not null").join(earlier, ["key", "hour"])
    none = F.lit(None).cast(known.schema["event"].dataType)
    return answered.select("row.*", F.coalesce("event", "earlier").alias(found)).unionByName(
        rows.where(~asked).withColumn(found, none)
    )
