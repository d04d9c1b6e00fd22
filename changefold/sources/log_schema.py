"""The joint schema of a change log whose landings were written with different payload schemas.

A source table may gain a field, or have one widened, while its log grows.
Spark unites files with added fields by itself but refuses a field with two
types.  Where it refuses, the files are halved until each part agrees; a log
whose type changed once takes about log2(files) such steps.

A long log has very many files.  :func:`stored_schema` remembers what it
found, so that later calls look only at files that have landed since.
"""

from __future__ import annotations

import json
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from changefold.sources.replica import path_exists, run_id

# Each type can hold every value of the types before it in its row.
_WIDER = ((ByteType(), ShortType(), IntegerType(), LongType()), (FloatType(), DoubleType()))


def wider_type(a: DataType, b: DataType, at: str = "") -> DataType:
    """The type that holds the values of both; structs get the fields of both, in the order of ``a`` first."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        theirs = {f.name: f for f in b.fields}
        mine = [
            StructField(f.name, wider_type(f.dataType, theirs[f.name].dataType, f"{at}{f.name}.") if f.name in theirs else f.dataType)
            for f in a.fields
        ]
        return StructType(mine + [StructField(f.name, f.dataType) for f in b.fields if f.name not in a.names])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(wider_type(a.elementType, b.elementType, at))
    for kinds in _WIDER:
        if a in kinds and b in kinds:
            return max(a, b, key=kinds.index)
    raise ValueError(f"field {at.rstrip('.')!r} has types without a common one: {a.simpleString()} and {b.simpleString()}")


def joint_schema(spark: SparkSession, path: str) -> StructType:
    """Every field that any Parquet file under ``path`` has, in its widest type."""
    return _schema_of(spark, path, _log_files(spark, path))


_NOTES = "noted_at string, schema string, files array<string>"


def stored_schema(spark: SparkSession, path: str, record: str) -> StructType:
    """As :func:`joint_schema`, without another look at files that an earlier call has seen.

    ``record`` is a folder of this log's own, where each call that meets new
    files notes their names and the schema so far.  Files of a log are taken
    to stay as they landed; fields of files removed since stay in the schema.
    """
    notes = sorted(spark.read.schema(_NOTES).parquet(record).collect()) if path_exists(spark, record) else []
    seen = {file for note in notes for file in note["files"]}
    new = [file for file in _log_files(spark, path) if file not in seen]
    schemas = [StructType.fromJson(json.loads(note["schema"])) for note in notes]
    if not new:
        return reduce(wider_type, schemas)
    schema = reduce(wider_type, [*schemas, _schema_of(spark, path, new)])
    spark.createDataFrame([(run_id(), schema.json(), new)], _NOTES).coalesce(1).write.mode("append").parquet(record)
    return schema


def _log_files(spark: SparkSession, path: str) -> list[str]:
    files = spark.read.schema("op string").option("recursiveFileLookup", "true").parquet(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"no change-log files under {path}")
    return sorted(files)


def _schema_of(spark: SparkSession, path: str, files: list[str]) -> StructType:
    def of(part: list[str]) -> StructType:
        try:
            return spark.read.option("mergeSchema", "true").option("basePath", path).parquet(*part).schema
        except (Py4JJavaError, PySparkException) as error:
            if len(part) == 1 or "CANNOT_MERGE" not in str(error):
                raise
        half = len(part) // 2
        return wider_type(of(part[:half]), of(part[half:]))

    return of(files)
