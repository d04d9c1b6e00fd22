"""Reading change logs.

A change log is one folder (or file) of change events per source table, in
any format that can hold nested rows: Parquet, ORC, JSON lines or XML.  CSV
cannot hold the ``before``/``after`` structs and is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Storage formats able to hold the nested change-event envelope.
CHANGELOG_FORMATS = ("parquet", "orc", "json", "xml")


def read_changelog(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    merge_schema: bool = True,
) -> DataFrame:
    """Scan every event under ``path``.

    With no ``schema`` the schema is read from the files.  For Parquet and ORC
    ``merge_schema`` unions the schemas of all files, so a field added to the
    source table part-way through the log is seen (older rows read it as
    null).  JSON and XML are always read with an explicit schema when one is
    given, so nulls stay nulls and types stay those of the original log.
    """
    if fmt not in CHANGELOG_FORMATS:
        raise ValueError(f"unsupported change-log format {fmt!r}; expected one of {CHANGELOG_FORMATS}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in ("parquet", "orc") and merge_schema and schema is None:
        reader = reader.option("mergeSchema", "true")
    if fmt == "xml":
        reader = reader.option("rowTag", "event")
    return reader.load(path)


def write_changelog(events: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Land change events at ``path`` in ``fmt`` (used to move logs between formats)."""
    if fmt not in CHANGELOG_FORMATS:
        raise ValueError(f"unsupported change-log format {fmt!r}; expected one of {CHANGELOG_FORMATS}")
    writer = events.write.format(fmt).mode(mode)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    if fmt == "xml":
        writer = writer.option("rowTag", "event")
    writer.save(path)
