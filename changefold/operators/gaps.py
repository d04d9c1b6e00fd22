"""Finds where a change log lacks events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.events import DELETE_OP
from changefold.operators.compact import change_events
from changefold.operators.history import HOUR_MS, previous_in_key

_NO_ROW = ""


def broken_chains(log: DataFrame, key: str = "id") -> DataFrame:
    """Events that do not start from the row their key's previous event left.

    For logs whose updates and deletes carry full before images.  Rows equal in
    key, ts_ms and log position are copies of one event, and any copy may fit.
    A key's first event must start from no row.  Columns: the key, ts_ms,
    source_lsn, previous_ts_ms.
    """

    def state(image: str, present) -> F.Column:
        return F.when(present & F.col(image).isNotNull(), F.to_json(image, {"ignoreNullFields": "false"})).otherwise(F.lit(_NO_ROW))

    starts = state("before", F.col("op").isin("u", DELETE_OP)).alias("start")
    leaves = state("after", F.col("op") != DELETE_OP).alias("left")
    rows = change_events(log, key, carry=[starts, leaves], fields=[key]).where("ts_ms is not null and lsn is not null")
    events = rows.groupBy("key", "ts_ms", "lsn").agg(F.collect_set("start").alias("starts"), F.collect_set("left").alias("left"))
    linked = previous_in_key(events, "key", ["ts_ms", "lsn"], ["ts_ms", "left"], F.floor(F.col("ts_ms") / HOUR_MS))
    expected = F.coalesce(F.col("prev.left"), F.array(F.lit(_NO_ROW)))
    return linked.where(~F.arrays_overlap("starts", expected)).select(
        F.col("key").alias(key), "ts_ms", F.col("lsn").alias("source_lsn"), F.col("prev.ts_ms").alias("previous_ts_ms")
    )
