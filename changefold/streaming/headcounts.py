"""Keeps the number of people linked to each company current from a stream of company and link changes.

Every micro-batch recounts only the companies it can change: those whose own
row changed, and those that a changed link pointed at before or points at
now.  The headcounts are written before the replicas they are counted from.
A micro-batch that is repeated after a stop therefore still finds the old
links, or finds its counts already written, and counts nobody twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefold.operators.merge import apply_changes
from changefold.plans.replicate import apply_change_set
from changefold.sources.replica import read_replica, recover, replica_exists
from changefold.streaming.replicate import newest_per_key, start_stream
from changefold.streaming.topics import MESSAGE_KEY, TopicTable, merge_by_topic, topic_changes, topic_events


def headcounts(companies: DataFrame, links: DataFrame) -> DataFrame:
    """``id, name, people`` per company; ``people`` counts distinct persons, 0 without any."""
    people = links.groupBy(F.col("company_id").alias("id")).agg(F.count_distinct("person_id").alias("people"))
    return companies.join(people, "id", "left").select("id", "name", F.coalesce("people", F.lit(0)).cast("long").alias("people"))


def _stored(table: TopicTable, batch: DataFrame) -> DataFrame:
    """The rows of a topic's replica before this micro-batch."""
    spark, path = batch.sparkSession, table.spec.target_path
    recover(spark, path)
    return read_replica(spark, path) if replica_exists(spark, path) else spark.createDataFrame([], table.payload)


def recount(companies: TopicTable, links: TopicTable, target_path: str, key_buckets: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that updates the headcount table, then both replicas."""
    merge = merge_by_topic([companies, links])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            company_keys, company_rows = topic_changes(batch, companies)
            link_keys, link_rows = topic_changes(batch, links)
            old_companies, old_links = _stored(companies, batch), _stored(links, batch)
            left = old_links.join(link_keys.select(F.col("key").alias("id")), "id", "left_semi")
            moved = left.select("company_id").unionByName(link_rows.select("company_id")).where("company_id is not null")
            touched = company_keys.unionByName(moved.select(F.col("company_id").alias("key"))).distinct().persist()
            try:
                now = apply_changes(old_companies, company_keys, company_rows, "id")
                linked = apply_changes(old_links, link_keys, link_rows, "id")
                counts = headcounts(
                    now.join(touched.select(F.col("key").alias("id")), "id", "left_semi"),
                    linked.join(touched.select(F.col("key").alias("company_id")), "company_id", "left_semi"),
                )
                apply_change_set(batch.sparkSession, target_path, "id", touched, counts, key_buckets=key_buckets, compare=False)
            finally:
                touched.unpersist()
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    return apply


def headcount_stream(
    messages: DataFrame,
    companies: TopicTable,
    links: TopicTable,
    target_path: str,
    checkpoint: str,
    key_buckets: int = 16,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Bring the headcounts at ``target_path`` up to date with the message stream, then stop.

    Both tables have the key ``id``; companies have a ``name``, links a
    ``person_id`` and a ``company_id``.  A later call with the same checkpoint
    goes on where this one ended.
    """
    writer = (
        newest_per_key(topic_events(messages, [companies, links]), MESSAGE_KEY)
        .writeStream.outputMode("update")
        .foreachBatch(recount(companies, links, target_path, key_buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return start_stream(writer, messages.sparkSession, state_partitions)
