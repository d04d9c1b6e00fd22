"""Replicates several tables from one stream of change messages.

Every message carries its table's topic.  One query parses all topics with a
payload that has the fields of every table, keeps the newest event per topic
and key as its state, and folds each micro-batch into the tables' replicas.
The stream is read once, however many tables it feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changefold.functions.events import DELETE_OP
from changefold.plans.replicate import apply_change_set
from changefold.plans.spec import TableSpec
from changefold.streaming.messages import parse_messages
from changefold.streaming.replicate import newest_per_key, start_stream

# Field of both images that holds topic and key together.
MESSAGE_KEY = "__key"


@dataclass(frozen=True)
class TopicTable:
    """One table of the stream: its topic, its row fields, and how its replica is kept."""

    topic: str
    payload: StructType
    spec: TableSpec


def joint_payload(tables: Sequence[TopicTable]) -> StructType:
    """The fields of all tables; a name must have one type everywhere."""
    fields = {}
    for table in tables:
        for field in table.payload.fields:
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise ValueError(f"field {field.name!r} has different types in the tables of one stream")
    return StructType(list(fields.values()))


def topic_events(messages: DataFrame, tables: Sequence[TopicTable]) -> DataFrame:
    """Change events of the tables' topics; both images get a key made of the topic and the row's own key as text.

    Deletes are left out for tables that do not process them.
    """
    mine = messages.where(F.col("topic").isin(*[t.topic for t in tables]))
    events = parse_messages(mine, joint_payload(tables)).where("ok").select("topic", "event.*")
    deleting = [t.topic for t in tables if t.spec.process_delete]
    counts = (F.col("op") != DELETE_OP) | F.col("topic").isin(*deleting)

    def keyed(image: str) -> Column:
        own = [F.when(F.col("topic") == t.topic, F.col(image)[t.spec.primary_key].cast("string")) for t in tables]
        key = F.coalesce(*own)
        whole = F.when(key.isNotNull(), F.struct("topic", key.alias("key")))
        return F.col(image).withField(MESSAGE_KEY, whole).alias(image)

    return events.where(counts).select(keyed("before"), keyed("after"), "source", "op", "ts_ms")


def topic_changes(batch: DataFrame, table: TopicTable) -> tuple[DataFrame, DataFrame]:
    """The keys (column ``key``) that newest-per-key rows change in one table, and the rows these keys now hold."""
    part, key = batch.where(F.col("key.topic") == table.topic), table.spec.primary_key
    rows = part.where(F.col("op") != DELETE_OP).select(*[F.col("image")[f].alias(f) for f in table.payload.names])
    return part.select(F.col("image")[key].alias("key")), rows


def merge_by_topic(tables: Sequence[TopicTable]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that folds newest-per-key rows into each topic's replica."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = {r["topic"] for r in batch.select("key.topic").distinct().collect()}
            for table in tables:
                if table.topic not in arrived:
                    continue
                spec, (keys, rows) = table.spec, topic_changes(batch, table)
                apply_change_set(
                    batch.sparkSession, spec.target_path, spec.primary_key, keys, rows, spec.partition_by, spec.key_buckets, compare=False
                )
        finally:
            batch.unpersist()

    return apply


def replicate_topics(
    messages: DataFrame, tables: Sequence[TopicTable], checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Bring the replicas of ``tables`` up to date with the message stream, then stop.

    A later call with the same checkpoint goes on where this one ended.
    Messages of other topics, tombstones and values that are not a JSON object
    change nothing.
    """
    writer = (
        newest_per_key(topic_events(messages, tables), MESSAGE_KEY)
        .writeStream.outputMode("update")
        .foreachBatch(merge_by_topic(tables))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return start_stream(writer, messages.sparkSession, state_partitions)
