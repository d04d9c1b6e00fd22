"""Where jobs keep the files they make: the cluster's shared checkpoint folder.

Replicas that a job builds for its own use, stream checkpoints and lineage
cuts all go under the folder the session names in ``spark.checkpoint.dir``
(shared storage on a cluster).  When a session has none, the SQL warehouse
folder is used and registered as the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from changefold.sources.replica import run_id


def shared_folder(spark: SparkSession) -> str:
    """The session's shared work folder, setting one only when none is configured."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/changefold/{name}-{run_id()}"
