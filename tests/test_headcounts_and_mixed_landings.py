"""Headcounts from a message stream, stopped and restarted, and logs whose landings differ in schema."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from changefold.plans.replicate import replicate_table
from changefold.plans.spec import TableSpec
from changefold.sources.log_schema import joint_schema, wider_type
from changefold.sources.replica import read_replica
from changefold.streaming import headcounts
from changefold.streaming.topics import TopicTable

MESSAGE = "topic string, partition int, offset long, timestamp timestamp, value binary"


def message(topic, op, ts, **image):
    value = {"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op, "ts_ms": ts}
    return (topic, 0, ts, datetime(2026, 3, 2, tzinfo=timezone.utc), json.dumps(value).encode())


def test_headcounts_follow_moved_links_and_survive_a_stop(spark, scratch, monkeypatch):
    companies = TopicTable(
        "c", StructType().add("id", "long").add("name", "string"), TableSpec("c", "id", "", f"{scratch}/c", process_delete=True, key_buckets=2)
    )
    links = TopicTable(
        "l",
        StructType().add("id", "long").add("person_id", "long").add("company_id", "long"),
        TableSpec("l", "id", "", f"{scratch}/l", process_delete=True, key_buckets=2),
    )

    def land(number, rows):
        spark.createDataFrame(rows, MESSAGE).write.parquet(f"{scratch}/landing/{number}")

    def run():
        stream = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
        headcounts.headcount_stream(stream, companies, links, f"{scratch}/out", f"{scratch}/ck", 2, 2).awaitTermination()
        return sorted(tuple(r) for r in read_replica(spark, f"{scratch}/out").collect())

    # Company names and people are made up for the test.
    land(1, [
        message("c", "c", 1, id=1, name="one"),
        message("c", "c", 2, id=2, name="two"),
        message("c", "c", 3, id=4, name="closed later"),
        message("l", "c", 4, id=10, person_id=5, company_id=1),
        message("l", "c", 5, id=11, person_id=5, company_id=1),
        message("l", "c", 6, id=12, person_id=6, company_id=1),
        message("l", "c", 7, id=13, person_id=None, company_id=2),
        message("l", "c", 8, id=14, person_id=7, company_id=3),
    ])
    assert run() == [(1, "one", 2), (2, "two", 0), (4, "closed later", 0)]

    land(2, [
        message("l", "u", 20, id=12, person_id=6, company_id=2),
        message("l", "u", 2, id=10, person_id=5, company_id=2),
        message("c", "c", 21, id=3, name="three"),
        message("c", "d", 22, id=4, name="closed later"),
        (None, 0, 9, None, b"[broken"),
    ])

    def stopped(tables):
        def fail(batch, batch_id):
            raise RuntimeError("stopped before the replicas were written")

        return fail

    with monkeypatch.context() as patched:
        patched.setattr(headcounts, "merge_by_topic", stopped)
        with pytest.raises(StreamingQueryException):
            run()
    assert run() == [(1, "one", 1), (2, "two", 1), (3, "three", 1)]
    assert run() == [(1, "one", 1), (2, "two", 1), (3, "three", 1)]


def test_landings_with_added_and_widened_fields_make_one_replica(spark, scratch):
    def land(number, rows, payload):
        schema = f"before struct<{payload}>, after struct<{payload}>, source struct<lsn: long>, op string, ts_ms long"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/log/landing={number}")

    old, new = "id: long, born: int", "id: long, born: long, phone: string"
    land(1, [(None, (1, 7), (1,), "c", 1), (None, (2, 8), (2,), "c", 2)], old)
    land(2, [(None, (3, None), (3,), "c", 3)], old)
    land(3, [(None, (2, 8, "22"), (2,), "c", 2), (None, (4, 2**40, None), (4,), "c", 4), ((3, None, None), None, (5,), "d", 5)], new)
    schema = joint_schema(spark, f"{scratch}/log")
    assert schema["after"].dataType.simpleString() == "struct<id:bigint,born:bigint,phone:string>"
    spec = TableSpec("t", "id", f"{scratch}/log", f"{scratch}/replica", process_delete=True, source_schema=schema)
    replicate_table(spark, spec)
    assert sorted(tuple(r) for r in read_replica(spark, spec.target_path).collect()) == [(1, 7, None), (2, 8, "22"), (4, 2**40, None)]


def test_types_without_a_common_one_are_refused():
    assert wider_type(LongType(), IntegerType()) == LongType()
    with pytest.raises(ValueError, match="'a'"):
        wider_type(StructType().add("a", LongType()), StructType().add("a", StringType()))
