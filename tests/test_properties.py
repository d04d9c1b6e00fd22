"""Properties of compaction and replication checked against a plain replay.

Random change logs over a few keys are replayed event by event into a dict
(sorted by ts_ms, then lsn).  The Spark result must equal that replay,
whatever the input order or partitioning, and splitting the log into
micro-batches of a stream must give the same replica.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from changefold.operators.compact import current_state

PAYLOAD = StructType([StructField("id", IntegerType()), StructField("v", StringType())])
SCHEMA = StructType(
    [
        StructField("before", PAYLOAD),
        StructField("after", PAYLOAD),
        StructField("source", StructType([StructField("lsn", LongType())])),
        StructField("op", StringType()),
        StructField("ts_ms", LongType()),
    ]
)

event = st.tuples(
    st.integers(1, 4),
    st.sampled_from(["r", "c", "u", "d", "x"]),
    st.integers(0, 6),
    st.sampled_from(["a", "b", None]),
)


def build(events):
    rows = []
    for lsn, (key, op, ts, v) in enumerate(events):
        image = (key, v)
        rows.append((image, None, (lsn,), op, ts) if op == "d" else (None, image, (lsn,), op, ts))
    return rows


def replay(events, deletes=True):
    state = {}
    ordered = sorted(((ts, lsn, key, op, v) for lsn, (key, op, ts, v) in enumerate(events)))
    for ts, lsn, key, op, v in ordered:
        if op in ("r", "c", "u"):
            state[key] = (key, v)
        elif op == "d" and deletes:
            state.pop(key, None)
    return sorted(state.values(), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, max_size=25), st.integers(1, 5), st.booleans())
def test_current_state_equals_replay(spark, events, parts, deletes):
    df = spark.createDataFrame(build(events), SCHEMA).repartition(parts)
    got = sorted((tuple(r) for r in current_state(df, "id", process_delete=deletes).collect()), key=repr)
    assert got == replay(events, deletes)


def newest_replay(events):
    newest = {}
    for lsn, (key, op, ts, v) in enumerate(events):
        if op in ("r", "c", "u", "d") and (key not in newest or (ts, lsn) > newest[key][2:]):
            newest[key] = (key, op, ts, lsn)
    return sorted(newest.values())
