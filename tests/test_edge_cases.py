"""Hand-built change logs for the corner cases of replication.

Payload: ``id INT, part STRING, v STRING``, laid out by ``part``, deletes on
unless a case says otherwise.  Run 2 re-reads run 1's events plus its own.
"""

from __future__ import annotations

import os
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from changefold.operators.merge import SchemaMismatch
from changefold.plans.replicate import apply_change_set, live_rows, merge_newest_events, replicate_table
from changefold.plans.spec import TableSpec
from changefold.sources.replica import distinct_partitions, read_replica, recover, replica_exists, write_replica

PAYLOAD = StructType(
    [StructField("id", IntegerType()), StructField("part", StringType()), StructField("v", StringType())]
)


def envelope(payload: StructType) -> StructType:
    return StructType(
        [
            StructField("before", payload),
            StructField("after", payload),
            StructField("source", StructType([StructField("lsn", LongType())])),
            StructField("op", StringType()),
            StructField("ts_ms", LongType()),
        ]
    )


def ev(op, ts, part=None, v=None, key=1, lsn=None):
    image = (key, part, v)
    lsn = ts if lsn is None else lsn
    if op == "d":
        return (image, None, (lsn,), op, ts)
    return (None, image, (lsn,), op, ts)


def run_twice(spark, scratch, first, added, **settings):
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", partition_by="part",
                     process_delete=settings.pop("process_delete", True), **settings)
    schema = envelope(PAYLOAD)
    log1 = spark.createDataFrame(first, schema)
    replicate_table(spark, spec, log1)
    after1 = sorted(tuple(r) for r in read_replica(spark, spec.target_path).collect())
    log2 = spark.createDataFrame(first + added, schema)
    replicate_table(spark, spec, log2)
    after2 = sorted(tuple(r) for r in read_replica(spark, spec.target_path).collect())
    return after1, after2


CASES = {
    "update": ([ev("r", 1, "A", "a")], [ev("u", 2, "A", "b")], [(1, "A", "a")], [(1, "A", "b")]),
    "update to null": ([ev("c", 1, "A", "a")], [ev("u", 2, "A", None)], [(1, "A", "a")], [(1, "A", None)]),
    "delete of an unknown key": ([], [ev("d", 1, "A")], [], []),
    "re-create": ([ev("c", 1, "A", "a")], [ev("d", 2, "A"), ev("c", 3, "A", "b")], [(1, "A", "a")], [(1, "A", "b")]),
    "partition move": ([ev("c", 1, "A", "a")], [ev("u", 2, "B", "b")], [(1, "A", "a")], [(1, "B", "b")]),
    "null partition": ([ev("c", 1, None, "a")], [], [(1, None, "a")], [(1, None, "a")]),
    "first-load delete": ([ev("c", 1, "A", "a"), ev("d", 2, "A")], [], [], []),
    "tie broken by lsn": ([ev("u", 1, "A", "a", lsn=5), ev("u", 1, "A", "b", lsn=6)], [], [(1, "A", "b")], [(1, "A", "b")]),
    "late event loses while the newer one is in the log": (
        [ev("u", 5, "A", "a")], [ev("u", 2, "A", "b")], [(1, "A", "a")], [(1, "A", "a")]
    ),
    "unknown op": ([ev("c", 1, "A", "a")], [ev("t", 2, "A", "x")], [(1, "A", "a")], [(1, "A", "a")]),
    "null op": ([ev("c", 1, "A", "a")], [(None, None, None, None, None)], [(1, "A", "a")], [(1, "A", "a")]),
    "null key is ignored": ([ev("c", 1, "A", "a"), ev("c", 1, "A", "z", key=None)], [], [(1, "A", "a")], [(1, "A", "a")]),
    "whole partition deleted": (
        [ev("c", 1, "A", "a"), ev("c", 1, "B", "b", key=2)], [ev("d", 2, "A")], [(1, "A", "a"), (2, "B", "b")], [(2, "B", "b")]
    ),
    "leading zero partition stays text": ([ev("c", 1, "01", "a")], [], [(1, "01", "a")], [(1, "01", "a")]),
    "repeated rows": ([ev("c", 1, "A", "a"), ev("c", 1, "A", "a")], [ev("c", 1, "A", "a")], [(1, "A", "a")], [(1, "A", "a")]),
}


@pytest.mark.parametrize("name", list(CASES))
def test_default_replication(spark, scratch, name):
    first, added, want1, want2 = CASES[name]
    assert run_twice(spark, scratch, first, added) == (want1, want2)


def test_delete_always_loses_recreated_key(spark, scratch):
    first, added = [ev("c", 1, "A", "a")], [ev("d", 2, "A"), ev("c", 3, "A", "b")]
    assert run_twice(spark, scratch, first, added, delete_policy="always") == ([(1, "A", "a")], [])


def test_match_partition_duplicates_moved_key(spark, scratch):
    first, added = [ev("c", 1, "A", "a")], [ev("u", 2, "B", "b")]
    got = run_twice(spark, scratch, first, added, match_partition=True, process_delete=False)
    assert got == ([(1, "A", "a")], [(1, "A", "a"), (1, "B", "b")])


def test_match_partition_reinserts_null_partition(spark, scratch):
    first = [ev("c", 1, None, "a")]
    got = run_twice(spark, scratch, first, [], match_partition=True, process_delete=False)
    assert got == ([(1, None, "a")], [(1, None, "a"), (1, None, "a")])


def test_deletes_off_keeps_last_image(spark, scratch):
    first, added = [ev("c", 1, "A", "a")], [ev("d", 2, "A")]
    assert run_twice(spark, scratch, first, added, process_delete=False) == ([(1, "A", "a")], [(1, "A", "a")])


def test_layout_keeps_null_and_empty_text_apart(spark, scratch):
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", partition_by="part", process_delete=True)
    first = [ev("c", 1, "", "a"), ev("c", 1, None, "b", key=2), ev("c", 1, "_", "c", key=3)]
    replicate_table(spark, spec, spark.createDataFrame(first, envelope(PAYLOAD)))
    replicate_table(spark, spec, spark.createDataFrame([ev("u", 2, "", "d", key=3)], envelope(PAYLOAD)))
    got = sorted(tuple(r) for r in read_replica(spark, spec.target_path).collect())
    assert got == [(1, "", "a"), (2, None, "b"), (3, "", "d")]


def test_added_source_field_is_dropped_and_missing_one_fails(spark, scratch):
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", process_delete=True)
    replicate_table(spark, spec, spark.createDataFrame([ev("c", 1, "A", "a")], envelope(PAYLOAD)))
    wider = StructType(PAYLOAD.fields + [StructField("extra", StringType())])
    log = spark.createDataFrame([(None, (1, "A", "b", "x"), (2,), "u", 2)], envelope(wider))
    replicate_table(spark, spec, log)
    assert [tuple(r) for r in read_replica(spark, spec.target_path).collect()] == [(1, "A", "b")]
    narrower = StructType(PAYLOAD.fields[:2])
    with pytest.raises(SchemaMismatch):
        replicate_table(spark, spec, spark.createDataFrame([(None, (1, "A"), (3,), "u", 3)], envelope(narrower)))


def test_envelope_names_inside_payload_do_not_collide(spark, scratch):
    payload = StructType(
        [StructField("id", IntegerType()), StructField("op", StringType()), StructField("ts_ms", LongType()),
         StructField("year", IntegerType())]
    )
    rows = [(None, (1, "payload-op", 99, 1999), (1,), "c", 1), (None, (1, "later", 7, 2000), (2,), "u", 2)]
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", process_delete=True)
    replicate_table(spark, spec, spark.createDataFrame(rows, envelope(payload)))
    got = read_replica(spark, spec.target_path)
    assert got.columns == ["id", "op", "ts_ms", "year"]
    assert [tuple(r) for r in got.collect()] == [(1, "later", 7, 2000)]


def test_rich_payload_types_round_trip(spark, scratch):
    from decimal import Decimal

    payload = StructType(
        [
            StructField("id", LongType()),
            StructField("amount", DecimalType(12, 2)),
            StructField("blob", BinaryType()),
            StructField("tags", ArrayType(StringType())),
            StructField("attrs", MapType(StringType(), IntegerType())),
            StructField("inner", StructType([StructField("a", IntegerType()), StructField("b", StringType())])),
        ]
    )
    image = (7, Decimal("12.50"), bytearray(b"\x00\xff"), ["x", None], {"k": 1}, (1, "Łódź"))
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", process_delete=True)
    replicate_table(spark, spec, spark.createDataFrame([(None, image, (1,), "c", 1)], envelope(payload)))
    got = read_replica(spark, spec.target_path)
    assert got.schema == payload
    row = got.collect()[0]
    assert (row.id, row.amount, bytes(row.blob), row.tags, row.attrs, tuple(row.inner)) == (
        7, Decimal("12.50"), b"\x00\xff", ["x", None], {"k": 1}, (1, "Łódź"),
    )


def test_missing_source_is_skipped(spark, scratch):
    spec = TableSpec("t", "id", f"{scratch}/absent.parquet", f"{scratch}/replica")
    assert replicate_table(spark, spec).status == "skipped"


def test_recover_restores_set_aside_replica(spark, scratch):
    from changefold.sources.replica import run_id, set_aside

    path = f"{scratch}/replica"
    write_replica(spark.createDataFrame([(1, "A", "a")], PAYLOAD), path, "part")
    set_aside(spark, path, run_id())
    assert not replica_exists(spark, path)
    assert recover(spark, path)
    assert [tuple(r) for r in read_replica(spark, path).collect()] == [(1, "A", "a")]


def test_overwrite_replaces_schema(spark, scratch):
    path = f"{scratch}/replica"
    write_replica(spark.createDataFrame([(1, "A", "a")], PAYLOAD), path)
    write_replica(spark.createDataFrame([(2, "B", "b")], PAYLOAD).select("id", F.col("v").alias("w")), path)
    got = read_replica(spark, path)
    assert got.columns == ["id", "w"] and [tuple(r) for r in got.collect()] == [(2, "b")]


def _files(folder):
    import os

    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            full = os.path.join(root, f)
            out[os.path.relpath(full, folder)] = os.stat(full).st_mtime_ns
    return out


def test_merge_rewrites_only_touched_partitions(spark, scratch):
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", partition_by="part", process_delete=True)
    first = [ev("c", 1, "A", "a", key=1), ev("c", 1, "B", "b", key=2), ev("c", 1, "C", "c", key=3)]
    replicate_table(spark, spec, spark.createDataFrame(first, envelope(PAYLOAD)))
    untouched = {k: v for k, v in _files(spec.target_path).items() if k.startswith("part=C/")}
    assert untouched
    moves = [ev("u", 2, "B", "a2", key=1), ev("c", 2, "D", "d", key=4)]
    replicate_table(spark, spec, spark.createDataFrame(moves, envelope(PAYLOAD)))
    after = _files(spec.target_path)
    assert {k: v for k, v in after.items() if k.startswith("part=C/")} == untouched
    assert not any(k.startswith("part=A/") for k in after)
    got = sorted(tuple(r) for r in read_replica(spark, spec.target_path).collect())
    assert got == [(1, "B", "a2"), (2, "B", "b"), (3, "C", "c"), (4, "D", "d")]


def test_restart_completes_an_interrupted_partition_swap(spark, scratch, monkeypatch):
    from changefold.sources import replica

    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", partition_by="part", process_delete=True)
    first = [ev("c", 1, "A", "a", key=1), ev("c", 1, "B", "b", key=2), ev("c", 1, None, "n", key=3)]
    replicate_table(spark, spec, spark.createDataFrame(first, envelope(PAYLOAD)))
    changes = spark.createDataFrame(
        [ev("u", 2, "B", "a2", key=1), ev("d", 2, None, key=3), ev("c", 2, "A", "x", key=5)], envelope(PAYLOAD)
    )
    move, moves = replica._move, []

    def stop_after_one(spark, src, dst):
        if moves:
            raise KeyboardInterrupt
        moves.append(src)
        move(spark, src, dst)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(replica, "_move", stop_after_one)
        replicate_table(spark, spec, changes)
    assert recover(spark, spec.target_path)
    got = sorted(tuple(r) for r in read_replica(spark, spec.target_path).collect())
    assert got == [(1, "B", "a2"), (2, "B", "b"), (5, "A", "x")]
    replicate_table(spark, spec, changes)
    again = sorted(tuple(r) for r in read_replica(spark, spec.target_path).collect())
    assert again == got


def test_key_buckets_rewrite_only_touched_buckets(spark, scratch):
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", process_delete=True,
                     key_buckets=8)
    first = [ev("c", 1, "A", f"v{k}", key=k) for k in range(1, 41)]
    replicate_table(spark, spec, spark.createDataFrame(first, envelope(PAYLOAD)))
    before = _files(spec.target_path)
    folders = {k.split("/")[0] for k in before if k.startswith("key_bucket=")}
    assert len(folders) > 2
    changes = [ev("u", 2, "B", "new", key=7), ev("d", 2, key=8), ev("c", 2, "C", "n", key=99)]
    replicate_table(spark, spec, spark.createDataFrame(changes, envelope(PAYLOAD)))
    after = _files(spec.target_path)
    touched = {k.split("/")[0] for k, v in after.items() if k.startswith("key_bucket=") and before.get(k) != v}
    assert 0 < len(touched) <= 3
    kept = {k: v for k, v in before.items() if k.split("/")[0] not in touched and k.startswith("key_bucket=")}
    assert all(after.get(k) == v for k, v in kept.items())
    got = read_replica(spark, spec.target_path)
    assert got.columns == ["id", "part", "v"]
    want = {(k, "A", f"v{k}") for k in range(1, 41) if k not in (7, 8)} | {(7, "B", "new"), (99, "C", "n")}
    assert {tuple(r) for r in got.collect()} == want


LAYOUTS = {"partitions": {"partition_by": "part"}, "buckets": {"key_buckets": 4}, "both": {"partition_by": "part", "key_buckets": 4}}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_replaying_an_unchanged_log_leaves_every_file_in_place(spark, scratch, layout):
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", process_delete=True, **layout)
    events = [ev("c", 1, "A", "a", key=1), ev("c", 1, None, None, key=2), ev("c", 1, "B", "b", key=3), ev("d", 2, "B", key=3)]
    log = spark.createDataFrame(events, envelope(PAYLOAD))
    replicate_table(spark, spec, log)
    before = _files(spec.target_path)
    assert replicate_table(spark, spec, log).mode == "merge"
    assert _files(spec.target_path) == before


def test_bucketed_events_keep_the_newer_of_two_runs(spark, scratch):
    path = f"{scratch}/events"
    runs = [
        [ev("c", 5, "A", "new", key=1), ev("d", 5, key=2), ev("c", 1, "A", "c", key=3)],
        [ev("u", 3, "B", "late", key=1), ev("u", 4, "B", "late", key=2), ev("d", 2, key=3), ev("c", 1, "C", "d", key=4)],
    ]
    for events in runs:
        merge_newest_events(spark, path, spark.createDataFrame(events, envelope(PAYLOAD)), "id", 8)
    assert sorted(tuple(r) for r in live_rows(read_replica(spark, path)).collect()) == [(1, "A", "new"), (4, "C", "d")]


def test_two_level_layout_rewrites_only_the_buckets_of_changed_keys(spark, scratch):
    spec = TableSpec("t", "id", f"{scratch}/src", f"{scratch}/replica", partition_by="part", process_delete=True, key_buckets=8)
    first = [ev("c", 1, "AB"[k % 2], f"v{k}", key=k) for k in range(1, 81)] + [ev("c", 1, None, "n", key=100)]
    replicate_table(spark, spec, spark.createDataFrame(first, envelope(PAYLOAD)))
    before = _files(spec.target_path)
    changes = [ev("u", 2, "A", "moved", key=1), ev("d", 2, key=100), ev("c", 2, "a/b=c", "n", key=101)]
    replicate_table(spark, spec, spark.createDataFrame(changes, envelope(PAYLOAD)))
    after = _files(spec.target_path)
    gone = {k for k in before if k.startswith("part=") and after.get(k) != before[k]}
    assert 0 < len({k.rpartition("/")[0] for k in gone}) <= 3 < len({k.rpartition("/")[0] for k in before})
    want = {(k, "AB"[k % 2], f"v{k}") for k in range(2, 81)} | {(1, "A", "moved"), (101, "a/b=c", "n")}
    assert {tuple(r) for r in read_replica(spark, spec.target_path).collect()} == want


def test_folders_are_named_as_partitioned_writes_name_them(spark, scratch):
    texts = [None, "", "_", "a b", "é中", *map(chr, range(1, 127))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, part string")
    path = f"{scratch}/replica"
    write_replica(rows, path, "part")
    _, folders = distinct_partitions(rows, ["part"])
    assert {f for f in os.listdir(path) if f.startswith("part=")} == set(folders)


def test_files_are_sorted_by_key(spark, scratch):
    path = f"{scratch}/replica"
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"), F.when(F.col("id") % 3 > 0, "A").alias("part"))
    write_replica(rows, path, "part", key="id")
    for folder in ("part=A", "part=__HIVE_DEFAULT_PARTITION__"):
        for file in glob(f"{path}/{folder}/*.parquet"):
            ids = pq.ParquetFile(file).read()["id"].to_pylist()
            assert ids == sorted(ids)


def test_rewriting_whole_buckets_gives_the_same_rows_in_both_levels(spark, scratch):
    path = f"{scratch}/replica"
    state = {k: (k, "AB"[k % 2], "old") for k in range(20)}
    steps = [state, {1: (1, "A", "moved"), 2: None, 30: (30, None, "n")}, {30: None, 1: (1, None, "again")}]
    for step in steps:
        keys = spark.createDataFrame([(k,) for k in step], "key int")
        rows = spark.createDataFrame([r for r in step.values() if r], PAYLOAD)
        apply_change_set(spark, path, "id", keys, rows, "part", 4, compare=False)
        state = state | step
    assert {tuple(r) for r in read_replica(spark, path).collect()} == {r for r in state.values() if r}
