"""Merges without a shuffle of the target, merged small files, and log schemas that are remembered."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from changefold.plans.files import merge_small_files
from changefold.plans.landings import merge_new_landings, merge_record
from changefold.plans.replicate import apply_change_set, replaced_rows, replay_by_landing, replicate_table
from changefold.plans.spec import TableSpec, spec_problems
from changefold.sources.bucketed import buckets_of, merge_bucketed, merged_by_bucket, open_in_buckets, save_in_buckets, write_bucketed
from changefold.sources.log_schema import joint_schema, stored_schema
from changefold.sources import replica
from changefold.sources.replica import file_buckets, read_replica, write_in_buckets, write_replica

ROWS = [(i, "ab"[i % 2], f"row {i}") for i in range(200)] + [(500, None, "no group"), (501, "", "empty group")]


def files(path: str) -> set[str]:
    return {f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_bucketed_merge_moves_only_the_changes(spark, scratch):
    name = f"bucketed_{uuid.uuid4().hex}"
    old = [(i, f"old {i}") for i in range(100)] + [(None, "no key")]
    target = write_bucketed(spark.createDataFrame(old, "id long, text string"), name, "id", 4, f"{scratch}/old")
    assert buckets_of(spark, name) == ("id", 4)
    # The new rows come in another column order, with a narrower key.
    rows = spark.createDataFrame([("new 3", 3, 0), ("new 100", 100, 0)], "text string, id int, extra int")
    keys = spark.createDataFrame([(3,), (4,), (100,), (None,)], "key int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merged_by_bucket(target, keys, rows, "id", 4)._jdf.queryExecution().executedPlan().toString()
        merged = merge_bucketed(spark, name, keys, rows, f"{name}_next", f"{scratch}/next")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange for the keys and one for the new rows, none above the scan of the table.
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan
    expected = [r for r in old if r[0] not in (3, 4)] + [(3, "new 3"), (100, "new 100")]
    assert found(merged) == sorted(expected, key=repr)
    assert buckets_of(spark, f"{name}_next") == ("id", 4) and found(spark.table(name)) == sorted(old, key=repr)


def test_tables_without_buckets_are_refused(spark, scratch):
    name = f"plain_{uuid.uuid4().hex}"
    spark.range(3).write.option("path", f"{scratch}/plain").saveAsTable(name)
    with pytest.raises(ValueError, match="buckets"):
        buckets_of(spark, name)


def test_only_crowded_partitions_are_rewritten(spark, scratch):
    path = f"{scratch}/replica"
    rows = spark.createDataFrame(ROWS, "id long, kind string, text string")
    write_replica(rows, path, "kind", key="id")
    # Six more small files for one group, as a stream's micro-batches would leave them.
    extra = [(1000 + i, f"late {i}") for i in range(6)]
    for row in extra:
        spark.createDataFrame([row], "id long, text string").write.mode("append").parquet(f"{path}/kind=a")
    before = files(path)
    expected = sorted(ROWS + [(i, "a", text) for i, text in extra], key=repr)
    assert found(read_replica(spark, path)) == expected
    assert merge_small_files(spark, path, "id") == ["kind=a"]
    after = files(path)
    assert len([f for f in after if "kind=a" in f]) == 1
    assert {f for f in before if "kind=a" not in f} < after
    assert found(read_replica(spark, path)) == expected
    assert merge_small_files(spark, path, "id") == [] and files(path) == after


def test_merged_files_hold_disjoint_key_ranges(spark, scratch):
    path = f"{scratch}/replica"
    write_replica(spark.createDataFrame(ROWS, "id long, kind string, text string").repartition(40), path)
    size = sum(os.path.getsize(f) for f in files(path))
    assert merge_small_files(spark, path, "id", file_bytes=size // 4) == [""]
    ranges = sorted((min(ids), max(ids)) for f in files(path) if (ids := [r["id"] for r in spark.read.parquet(f).collect()]))
    assert 2 <= len(ranges) <= 5 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert found(read_replica(spark, path)) == sorted(ROWS, key=repr)


def test_a_remembered_schema_reads_new_files_only(spark, scratch):
    log, record = f"{scratch}/log", f"{scratch}/schema"

    def land(number, rows, payload):
        schema = f"before struct<{payload}>, after struct<{payload}>, source struct<lsn: long>, op string, ts_ms long"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{log}/landing={number}")

    land(1, [(None, (1, 7), (1,), "c", 1)], "id: long, born: int")
    first = stored_schema(spark, log, record)
    assert first == joint_schema(spark, log)
    spec = TableSpec("t", "id", log, f"{scratch}/replica", process_delete=True, key_buckets=2, schema_record=record)
    replicate_table(spark, spec)
    # Deliberately broken for the test: whoever reads this file's footer again fails.
    old = glob.glob(f"{log}/landing=1/*.parquet")[0]
    with open(old, "rb") as file:
        content = file.read()
    with open(old, "wb") as file:
        file.write(b"broken")
    land(2, [(None, (2, 2**40, "22"), (2,), "c", 2)], "id: long, born: long, phone: string")
    schema = stored_schema(spark, log, record)
    assert schema["after"].dataType.simpleString() == "struct<id:bigint,born:bigint,phone:string>"
    assert stored_schema(spark, log, record) == schema
    assert spec_problems(spark, [spec]).count() == 0
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        joint_schema(spark, log)
    with open(old, "wb") as file:
        file.write(content)
    for crc in glob.glob(f"{log}/landing=1/.*.crc"):
        assert os.path.exists(crc)
    assert schema == joint_schema(spark, log)


def test_a_replayed_landing_takes_one_job(spark, scratch):
    image = "struct<id: long, text: string>"
    events = [(None, (k, f"hour {h}"), "u", h, 2026, 3, 2, h) for h in range(6) for k in (1, h + 2)]
    events += [((3, None), None, "d", 9, 2026, 3, 2, 5), (None, (1, "late"), "u", 0, 2026, 3, 2, 6)]
    log = spark.createDataFrame(events, f"before {image}, after {image}, op string, ts_ms long, year int, month int, day int, hour int")
    jobs = []
    for hours in (3, 7):
        spec = TableSpec("t", "id", "", f"{scratch}/replica-{hours}", process_delete=True, key_buckets=4)
        group = f"replay-{uuid.uuid4().hex}"
        spark.sparkContext.setJobGroup(group, "replay")
        assert replay_by_landing(spark, spec, log.where(f"hour < {hours}"), f"{scratch}/work-{hours}") == hours
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] - jobs[0] == 4
    assert found(read_replica(spark, spec.target_path)) == [(1, "late"), *((h + 2, f"hour {h}") for h in (0, 2, 3, 4, 5))]


def test_a_replayed_batch_moves_no_rows(spark, scratch):
    write_in_buckets(spark.createDataFrame([(i, f"row {i}") for i in range(50)], "id long, text string"), f"{scratch}/replica", "id", 4)
    target = read_replica(spark, f"{scratch}/replica")
    events = [(1, "u", (1, "new")), (2, "d", (2, None)), (99, "c", (99, "added"))]
    schema = "key long, op string, image struct<id: long, text: string>"
    save_in_buckets(spark.createDataFrame(events, schema), f"{scratch}/batch", "key", 4)
    batch = open_in_buckets(spark, f"{scratch}/batch", spark.createDataFrame([], schema).schema, "key", 4)
    merged = replaced_rows(target, batch, "id")
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    assert found(merged) == sorted([(i, f"row {i}") for i in range(50) if i not in (1, 2)] + [(1, "new"), (99, "added")], key=repr)


def test_a_merge_of_all_buckets_replaces_the_replica_as_a_whole(spark, scratch):
    path = f"{scratch}/replica"
    for text in ("old", "new"):
        rows = spark.createDataFrame([(i, "ab"[i % 2], text) for i in range(60)], "id long, part string, text string")
        mode = apply_change_set(spark, path, "id", rows.selectExpr("id as key"), rows, "part", 4, compare=False)
    assert mode == "rewrite" and not glob.glob(f"{path}/_partition_swap*")
    assert len(glob.glob(f"{path}/part=*/key_bucket=*")) == 8
    assert found(read_replica(spark, path)) == found(rows)


def test_recorded_merges_keep_rows_in_place_and_survive_a_stop(spark, scratch, monkeypatch):
    path, image = f"{scratch}/posts", "struct<id: long, text: string>"
    events = [
        (None, (1, "a"), "c", 1, 2026, 3, 2), (None, (2, "b"), "c", 1, 2026, 3, 2), (None, (2, "b"), "c", 1, 2026, 3, 2),
        (None, (1, "late"), "u", 0, 2026, 3, 3), ((2, None), None, "d", 5, 2026, 3, 3), (None, (3, "c"), "c", 3, 2026, 3, 3),
        (None, None, None, 9, 2026, 3, 4),
    ]
    log = spark.createDataFrame(events, f"before {image}, after {image}, op string, ts_ms long, year int, month int, day int")
    publish = replica._write_notes

    def stop(spark, at):
        if "notes" in open(f"{at}/{replica.SCHEMA_FILE}").read() and len(glob.glob(f"{scratch}/.posts.previous-*")) == 1:
            raise KeyboardInterrupt
        return publish(spark, at)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(replica, "_write_notes", stop)
        merge_new_landings(spark, path, log, buckets=4)
    assert merge_new_landings(spark, path, log, buckets=4) == 2
    assert merge_new_landings(spark, path, log, buckets=4) == 0
    record = found(merge_record(spark, path, log.select("year", "month", "day").schema))
    assert record == [(2026, 3, 2, 3, 2, 0, 0, 2), (2026, 3, 3, 3, 1, 0, 1, 2), (2026, 3, 4, 0, 0, 0, 0, 2)]
    assert file_buckets(spark, path) == ("key", 4)
