"""Keeps the files of a replica few.

Every merge, and above all every micro-batch of a stream, may leave several
small files in each partition it touches.  Readers then open many files for
few rows.  Merging them rewrites only the partitions that have far more files
than their size needs, through the same staged swap as any other change, so a
stopped run loses nothing.

The merged files of a partition hold disjoint ranges of the key: a lookup of
a few keys skips all other files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from changefold.sources.replica import (
    distinct_partitions,
    files_and_bytes,
    in_partitions,
    read_replica,
    recover,
    replace_partitions,
    replica_schema,
    write_replica,
)


def merge_small_files(spark: SparkSession, path: str, key: str, file_bytes: int = 256 << 20) -> list[str]:
    """Merge the small files of the replica at ``path``; returns the rewritten partition folders.

    A partition needs one file per ``file_bytes``.  It is rewritten when it
    has more than twice as many and one, so a second call finds nothing to do.
    A replica without a layout counts as one partition, named ``""``.
    """
    recover(spark, path)
    columns = replica_schema(spark, path)[1]
    rows = read_replica(spark, path, keep_layout=True)

    def needed(folder: str) -> int:
        files, size = files_and_bytes(spark, f"{path}/{folder}".rstrip("/"))
        need = max(1, -(-size // file_bytes))
        return need if files > 2 * need + 1 else 0

    if not columns:
        need = needed("")
        if need:
            write_replica(rows.repartitionByRange(need, key), path, key=key)
        return [""] if need else []
    values, folders = distinct_partitions(rows.select(*columns), columns)
    crowded = {folder: (value, need) for value, folder in zip(values, folders) if (need := needed(folder))}
    if crowded:
        inside = in_partitions(columns, [value for value, _ in crowded.values()])
        replace_partitions(spark, rows.where(inside), path, columns, list(crowded), key, files=sum(need for _, need in crowded.values()))
    return sorted(crowded)
