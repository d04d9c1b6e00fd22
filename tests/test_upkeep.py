"""Drift checks, erasure, profiles, topic streams and declared schemas, on small rows built by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from changefold.operators.erase import without_deleted_data
from changefold.operators.profiles import People, person_profiles, persons_behind
from changefold.operators.reconcile import replica_drift
from changefold.plans.replicate import replicate_table, replicate_tables
from changefold.plans.spec import InvalidSpecs, TableSpec
from changefold.sources.changelog import write_changelog
from changefold.sources.replica import read_replica, replica_exists
from changefold.streaming.topics import TopicTable, replicate_topics

PAYLOAD = StructType([StructField("id", LongType()), StructField("part", StringType()), StructField("v", StringType())])
LOG = StructType(
    [
        StructField("before", PAYLOAD),
        StructField("after", PAYLOAD),
        StructField("source", StructType([StructField("lsn", LongType())])),
        StructField("op", StringType()),
        StructField("ts_ms", LongType()),
    ]
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_drift_names_missing_extra_and_changed_keys(spark):
    schema = "id long, a string, b string"
    held = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, None, "y")], schema)
    expected = spark.createDataFrame([(1, "x", None), (2, "z", None), (4, "x", "y")], schema)
    assert rows(replica_drift(held, expected, "id")) == [(2, "changed", "a,b"), (3, "extra", None), (4, "missing", None)]
    assert rows(replica_drift(held.limit(0), expected.limit(0), "id")) == []


def test_erasing_keeps_rows_and_other_keys(spark):
    log = [
        (None, (1, "p", "a"), (1,), "c", 1),
        ((1, "p", "a"), None, (2,), "d", 2),
        (None, (2, "p", "b"), (3,), "c", 3),
        (None, None, None, None, None),
        (None, (None, "p", "c"), (4,), "c", 4),
    ]
    erased = without_deleted_data(spark.createDataFrame(log, LOG)).orderBy("ts_ms").select("before", "after", "op")
    assert [tuple(r) for r in erased.collect()] == [
        (None, None, None),
        (None, (1, None, None), "c"),
        ((1, None, None), None, "d"),
        (None, (2, "p", "b"), "c"),
        (None, (None, "p", "c"), "c"),
    ]


def test_profiles_count_current_addresses_and_distinct_companies(spark):
    now = People(
        persons=spark.createDataFrame([(1, "A", "a@x"), (2, "B", None)], "id long, name string, email string"),
        addresses=spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 9)], "id long, person_id long"),
        companies=spark.createDataFrame([(7,)], "id long"),
        links=spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 2, 8)], "id long, person_id long, company_id long"),
    )
    assert rows(person_profiles(now)) == [(1, "A", "a@x", 2, 1), (2, "B", None, 0, 0)]
    none = spark.createDataFrame([], "key long")
    changed = People(none, spark.createDataFrame([(3,), (4,)], "key long"), spark.createDataFrame([(8,)], "key long"), none)
    assert rows(persons_behind(now, changed)) == [(2,), (9,)]


def test_topics_feed_their_own_replicas(spark, scratch):
    # Message values are made up for the test, including text that is no JSON.
    def message(topic, offset, op, key, ts, **fields):
        image = {"id": key, **fields}
        value = {"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op, "ts_ms": ts}
        return (topic, 0, offset, datetime(2026, 3, 2, tzinfo=timezone.utc), json.dumps(value).encode())

    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    first = [message("a", 0, "c", 1, 5, part="X"), message("b", 0, "c", 1, 5, v="x"), message("other", 0, "c", 1, 5)]
    second = [
        message("a", 1, "u", 1, 7, part=""),
        message("a", 2, "u", 1, 6, part="Y"),
        message("a", 3, "d", 1, 9, part=""),
        message("b", 1, "d", 1, 9),
        ("b", 0, 2, None, b"{broken"),
    ]
    a, b = PAYLOAD["part"], PAYLOAD["v"]
    tables = [
        TopicTable("a", StructType([PAYLOAD["id"], a]), TableSpec("a", "id", "", f"{scratch}/a", partition_by="part")),
        TopicTable("b", StructType([PAYLOAD["id"], b]), TableSpec("b", "id", "", f"{scratch}/b", process_delete=True, key_buckets=2)),
    ]
    for i, batch in enumerate((first, second)):
        spark.createDataFrame(batch, schema).write.parquet(f"{scratch}/landing/{i}")
        stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/landing/{i}").schema)
        stream = stream.option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
        replicate_topics(stream, tables, f"{scratch}/ck", 2).awaitTermination()
    assert rows(read_replica(spark, f"{scratch}/a")) == [(1, "")]
    assert rows(read_replica(spark, f"{scratch}/b")) == []


@pytest.mark.parametrize("fmt", ["json", "orc", "xml"])
def test_declared_schema_keeps_types_and_absent_fields(spark, scratch, fmt):
    log = spark.createDataFrame([(None, (2**60, "01", None), (1,), "c", 1)], LOG)
    write_changelog(log, f"{scratch}/log", fmt)
    spec = TableSpec("t", "id", f"{scratch}/log", f"{scratch}/replica", fmt, process_delete=True, source_schema=LOG)
    replicate_table(spark, spec)
    replica = read_replica(spark, spec.target_path)
    assert replica.columns == PAYLOAD.names and rows(replica) == [(2**60, "01", None)]


def test_plain_spec_list_is_checked_before_any_write(spark, scratch):
    write_changelog(spark.createDataFrame([(None, (1, "p", "v"), (1,), "c", 1)], LOG), f"{scratch}/log")
    good = TableSpec("good", "id", f"{scratch}/log", f"{scratch}/good")
    for bad in (
        TableSpec("bad", "id", f"{scratch}/log", "\t"),
        TableSpec("bad", "nope", f"{scratch}/log", f"{scratch}/bad"),
        TableSpec("good", "id", f"{scratch}/log", f"{scratch}/bad"),
    ):
        with pytest.raises(InvalidSpecs):
            replicate_tables(spark, [good, bad])
    assert not replica_exists(spark, good.target_path)
