"""Current-state replicas stored as Parquet folders, replaced by staged swaps.

Overwriting a Parquet folder while a job still reads it destroys the data,
and a job can die at any point.  A replica is therefore never written in
place:

1. the new rows are written to a hidden sibling staging folder
   ``.<name>.staging-<run>``, together with a small schema file;
2. the live folder is renamed aside to ``.<name>.previous-<run>``;
3. the staging folder is renamed to the live name.

Before a run decides between a first load and a merge it calls
:func:`recover`: when the live folder is missing but a set-aside copy
exists (a run stopped between steps 2 and 3), the newest copy is renamed
back.  Set-aside copies are kept as rollback points and are never deleted by
this library; removing old ones is left to the owner of the storage.

Renames are metadata operations on HDFS-like file systems.  On object
stores they are copies, so this gives one-writer safety, not reader
isolation.

The schema file keeps the replica's exact column order and types, so a
layout column reads back as written: a text value ``"01"`` stays text, null
and empty text stay apart, and an empty replica still has its columns.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from changefold.sources.bucketed import open_in_buckets, save_in_buckets

SCHEMA_FILE = "_replica_schema.json"

# Layout column of a replica laid out by a hash bucket of its key.
BUCKET_COLUMN = "key_bucket"


def key_bucket(key: str, buckets: int) -> Column:
    """The bucket of a key: a non-negative 64-bit hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        data = spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def _siblings(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Hidden siblings ``.<name>.<marker>-<run>`` of ``path``, oldest run first."""
    fs, p = _fs(spark, path)
    parent = p.getParent()
    if parent is None or not fs.exists(parent):
        return []
    prefix = f".{p.getName()}.{marker}-"
    names = [s.getPath().getName() for s in fs.listStatus(parent)]
    return [str(parent.toString()) + "/" + n for n in sorted(n for n in names if n.startswith(prefix))]


def run_id() -> str:
    """A sortable, unique id for one run: UTC time then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _sibling(path: str, marker: str, run: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.{marker}-{run}"


# ------------------------------------------------------------------- reading


def replica_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a complete replica (its schema file is the last thing written)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")


def replica_schema(spark: SparkSession, path: str) -> tuple[StructType, list[str]]:
    """The stored schema and layout columns of a replica."""
    meta = json.loads(read_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}"))
    return StructType.fromJson(meta["schema"]), list(meta.get("partition_by", []))


def replica_buckets(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """``(key, buckets)`` of a replica laid out by key bucket, else None."""
    meta = json.loads(read_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}"))
    b = meta.get("buckets")
    return (b["key"], int(b["n"])) if b else None


def file_buckets(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """``(key, buckets)`` of a replica whose files are buckets of its key, else None."""
    b = json.loads(read_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")).get("file_buckets")
    return (b["key"], int(b["n"])) if b else None


def read_replica(spark: SparkSession, path: str, keep_layout: bool = False) -> DataFrame:
    """Open a replica by path with its stored column order and types.

    Partition discovery is given the stored schema, so layout values are not
    re-inferred (no text value turns into a number).  A key-bucket layout
    column is dropped unless ``keep_layout`` (it is not part of the rows).
    """
    schema, layout = replica_schema(spark, path)
    in_files = file_buckets(spark, path)
    if in_files:
        return open_in_buckets(spark, path, schema, *in_files)
    read_schema = schema
    if BUCKET_COLUMN in layout:
        read_schema = StructType(schema.fields + [StructField(BUCKET_COLUMN, IntegerType(), True)])
    df = spark.read.schema(read_schema).option("basePath", path).parquet(path)
    names = read_schema.names if keep_layout else schema.names
    texts = [c for c in layout if read_schema[c].dataType == StringType()]
    return df.select(*[_original_value(c) if c in texts else c for c in names])


def preview(spark: SparkSession, path: str, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest keys, in key order."""
    return read_replica(spark, path).orderBy(F.col(key).asc_nulls_last()).limit(n)


# ------------------------------------------------------------------- writing


def _folder_text(column: str, data_type: DataType) -> Column:
    """A layout value as its folder name holds it, before escaping.

    A folder without a value reads back as null, so empty text is stored as
    ``_``, and text made of underscores alone gets one more.
    """
    value = F.col(column)
    if data_type != StringType():
        return value.cast("string")
    return F.when(value.rlike(r"^_*\z"), F.concat(value, F.lit("_"))).otherwise(value)


def _folder_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the text of its layout columns as their folder names hold it."""
    for column in columns:
        if column not in rows.columns:
            raise ValueError(f"layout column {column!r} is not a column of the replica")
        if rows.schema[column].dataType == StringType():
            rows = rows.withColumn(column, _folder_text(column, StringType()))
    return rows


# What a folder name holds as %XX, and how it spells null: the format of partitioned Parquet tables.
_ESCAPED = frozenset("\"#%'*/:=?\\{[]^\x7f") | frozenset(map(chr, range(1, 32)))
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def folder_of(columns: Sequence[str], texts: Sequence[str | None]) -> str:
    """The folder, relative to the replica, of the rows with these layout values (given as folder text)."""
    names = []
    for column, text in zip(columns, texts):
        name = _NULL_FOLDER if text is None else "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in text)
        names.append(f"{column}={name}")
    return "/".join(names)


def distinct_partitions(rows: DataFrame, columns: Sequence[str]) -> tuple[list[tuple], list[str]]:
    """The layout values that occur in ``rows``, and their folders; one small job."""
    texts = [_folder_text(c, rows.schema[c].dataType).alias(f"__folder_{i}") for i, c in enumerate(columns)]
    found = [tuple(r) for r in rows.select(*columns, *texts).distinct().collect()]
    n = len(columns)
    return [r[:n] for r in found], [folder_of(columns, r[n:]) for r in found]


def in_partitions(columns: Sequence[str], values: Sequence[tuple]) -> Column:
    """True for the rows with one of these layout values; on a replica it prunes folders."""
    inner: dict[tuple, list] = {}
    for *outer, last in values:
        inner.setdefault(tuple(outer), []).append(last)
    found = F.lit(False)
    for outer, lasts in inner.items():
        present = [v for v in lasts if v is not None]
        here = F.col(columns[-1]).isin(*present) if present else F.lit(False)
        if len(present) < len(lasts):
            here = here | F.col(columns[-1]).isNull()
        for column, value in zip(columns, outer):
            here = here & (F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
        found = here if len(inner) == 1 else found | here
    return found


def _original_value(column: str) -> Column:
    """The text that :func:`_folder_text` made; a filter on it still prunes folders."""
    return F.regexp_replace(column, r"^_(_*)\z", "$1").alias(column)


def _written(rows: DataFrame, stage: str, columns: Sequence[str], key: str | None, files: int | None = None) -> None:
    """Write ``rows`` to a new folder, laid out by ``columns`` and in key order inside each file.

    A laid-out write is preceded by a ``rebalance`` on the layout columns: each
    value's rows meet in few tasks (so files per folder stay few), and
    adaptive execution splits a value that holds most rows over several
    tasks instead of one.  The key order lets a lookup of a few keys skip
    most row groups.  ``files`` asks for about that many files instead, each
    with a range of layout values and keys of its own.
    """
    if columns:
        rows = _folder_values(rows, columns)
        rows = rows.repartitionByRange(files, *columns, key) if files else rows.hint("rebalance", *columns)
    if key:
        rows = rows.sortWithinPartitions(*columns, key)
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(*columns) if columns else writer).parquet(stage)


def stage_replica(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    run: str | None = None,
    buckets: tuple[str, int] | None = None,
    key: str | None = None,
) -> str:
    """Write ``rows`` to a fresh staging sibling of ``path`` and return its location.

    ``partition_by`` lays the replica out by a column's values, and
    ``buckets=(key, n)`` by :func:`key_bucket`, inside those values if both are
    given, so later merges can rewrite only the buckets they touch.  Without
    either, rows keep their incoming partitioning.  ``key`` sorts each file.
    """
    spark = rows.sparkSession
    stage = _sibling(path, "staging", run or run_id())
    columns = [partition_by] if partition_by else []
    meta = {"schema": json.loads(rows.schema.json())}
    if buckets:
        key, n = buckets
        rows = rows.withColumn(BUCKET_COLUMN, key_bucket(key, n))
        columns.append(BUCKET_COLUMN)
        meta["buckets"] = {"key": key, "n": n}
    _written(rows, stage, columns, key)
    write_text(spark, f"{stage}/{SCHEMA_FILE}", json.dumps(meta | {"partition_by": columns}))
    return stage


def set_aside(spark: SparkSession, path: str, run: str) -> str | None:
    """Rename the live replica to its rollback name; returns that name, or None if absent."""
    if not path_exists(spark, path):
        return None
    aside = _sibling(path, "previous", run)
    _rename(spark, path, aside)
    return aside


def promote(spark: SparkSession, stage: str, path: str) -> None:
    """Rename a staged replica to the live name (the live name must be free)."""
    parent = path.rstrip("/").rpartition("/")[0]
    fs, p = _fs(spark, parent)
    if not fs.exists(p):
        fs.mkdirs(p)
    _rename(spark, stage, path)


def write_replica(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    buckets: tuple[str, int] | None = None,
    key: str | None = None,
) -> str:
    """Replace the replica at ``path`` with ``rows`` via stage, set aside, promote.

    Returns the run id.  Readers see either the old or the new replica at
    ``path``, except for the instant between the two renames, which
    :func:`recover` repairs after a crash.
    """
    spark = rows.sparkSession
    run = run_id()
    stage = stage_replica(rows, path, partition_by, run, buckets, key)
    set_aside(spark, path, run)
    promote(spark, stage, path)
    return run


def write_in_buckets(rows: DataFrame, path: str, key: str, buckets: int, notes: dict[str, str] | None = None) -> None:
    """Replace the replica at ``path`` with ``rows``, whose files become ``buckets`` buckets of ``key``.

    A join by key with such a replica does not move its rows.  ``notes`` are
    small files (path to text) that belong to the new rows; :func:`recover`
    writes those that a stopped run has left out.
    """
    spark = rows.sparkSession
    run = run_id()
    stage = _sibling(path, "staging", run)
    save_in_buckets(rows, stage, key, buckets)
    meta = {"schema": json.loads(rows.schema.json()), "partition_by": [], "file_buckets": {"key": key, "n": buckets}, "notes": notes or {}}
    write_text(spark, f"{stage}/{SCHEMA_FILE}", json.dumps(meta))
    set_aside(spark, path, run)
    promote(spark, stage, path)
    _write_notes(spark, path)


def _write_notes(spark: SparkSession, path: str) -> int:
    """Write the notes of a replica that are not there yet; returns how many."""
    schema_file = f"{path.rstrip('/')}/{SCHEMA_FILE}"
    notes = json.loads(read_text(spark, schema_file)).get("notes", {}) if path_exists(spark, schema_file) else {}
    left = {file: text for file, text in notes.items() if not path_exists(spark, file)}
    for file, text in left.items():
        write_text(spark, file, text)
    return len(left)


def recover(spark: SparkSession, path: str) -> bool:
    """Repair what a stopped run left: restore a set-aside replica, finish partition swaps.

    When the live folder is missing but set-aside copies exist, the newest is
    renamed back.  Pending partition-swap journals inside the replica are
    then completed.  Returns True when anything was repaired.  Staging
    folders of stopped whole-replica writes are left untouched: they were
    never published.
    """
    restored = False
    if not path_exists(spark, path):
        aside = [a for a in _siblings(spark, path, "previous") if path_exists(spark, f"{a}/{SCHEMA_FILE}")]
        if not aside:
            return False
        promote(spark, aside[-1], path)
        restored = True
    repaired = finish_pending_swaps(spark, path) + _write_notes(spark, path)
    return repaired > 0 or restored


# --------------------------------------------------- partition-level replace

SWAP_PREFIX = "_partition_swap-"


def partition_folders(spark: SparkSession, path: str, columns: Sequence[str]) -> list[str]:
    """The partition folders under ``path``, one level per layout column."""
    found = [""]
    for column in columns:
        inside = []
        for folder in found:
            fs, p = _fs(spark, f"{path}/{folder}")
            names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
            inside += [f"{folder}/{n}".lstrip("/") for n in names if n.startswith(f"{column}=")]
        found = inside
    return sorted(found)


def files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """How many files a folder holds, and their size."""
    fs, p = _fs(spark, folder)
    summary = fs.getContentSummary(p)
    return summary.getFileCount(), summary.getLength()


def _move(spark: SparkSession, src: str, dst: str) -> None:
    fs, parent = _fs(spark, dst.rpartition("/")[0])
    fs.mkdirs(parent)
    _rename(spark, src, dst)


def _roll_forward(spark: SparkSession, path: str, journal: dict) -> None:
    """Apply a partition swap; every step checks before it moves, so it can be repeated."""
    for folder in journal["replace"]:
        src, live = f"{journal['staging']}/{folder}", f"{path}/{folder}"
        if path_exists(spark, src):
            if path_exists(spark, live):
                _move(spark, live, f"{journal['aside']}/{folder}")
            _move(spark, src, live)
    for folder in journal["remove"]:
        live = f"{path}/{folder}"
        if path_exists(spark, live):
            _move(spark, live, f"{journal['aside']}/{folder}")
    for file, text in journal.get("notes", {}).items():
        write_text(spark, file, text)


def _finish_swap(spark: SparkSession, journal_path: str) -> None:
    _rename(spark, journal_path, journal_path[: -len(".json")] + ".done")


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame | None,
    path: str,
    columns: Sequence[str],
    touched: Sequence[str],
    key: str | None = None,
    notes: dict[str, str] | None = None,
    files: int | None = None,
) -> str:
    """Replace only the partition folders in ``touched`` with ``rows``.

    ``rows`` must hold the complete new content of those partitions (a folder
    with no rows is emptied; without ``rows`` all are).  Other partition folders are not read, written
    or moved.  The new partitions are staged first; a small journal file
    inside the replica then lists the folders to swap, and the swap moves
    each old folder aside and the staged one in.  :func:`recover` completes
    a journal left by a stopped run, so a restart never loses a partition.
    ``notes`` are small files (path to text) written as part of the swap.
    ``files`` and a ``key`` ask for about that many files in key order.
    """
    run = run_id()
    stage = _sibling(path, "staging", run)
    staged = []
    if rows is not None:
        _written(rows, stage, columns, key, files)
        staged = partition_folders(spark, stage, columns)
    journal = {
        "staging": stage,
        "aside": _sibling(path, "previous", run),
        "replace": staged,
        "remove": sorted(set(touched) - set(staged)),
        "notes": notes or {},
    }
    journal_path = f"{path.rstrip('/')}/{SWAP_PREFIX}{run}.json"
    write_text(spark, journal_path, json.dumps(journal))
    _roll_forward(spark, path, journal)
    _finish_swap(spark, journal_path)
    if rows is not None:
        fs, p = _fs(spark, stage)
        fs.delete(p, True)
    return run


def _pending_swaps(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(f"{path.rstrip('/')}/{n}" for n in names if n.startswith(SWAP_PREFIX) and n.endswith(".json"))


def finish_pending_swaps(spark: SparkSession, path: str) -> int:
    """Complete partition swaps a stopped run left half done; returns how many."""
    pending = _pending_swaps(spark, path)
    for journal_path in pending:
        _roll_forward(spark, path, json.loads(read_text(spark, journal_path)))
        _finish_swap(spark, journal_path)
    return len(pending)
