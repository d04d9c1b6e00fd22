"""changefold: change-data-capture logs folded into current-state tables on Apache Spark.

Subpackages: ``functions`` (envelope column expressions), ``operators``
(DataFrame-to-DataFrame operators), ``sources`` (change logs and replicas on
storage), ``plans`` (replication jobs and specs), ``streaming`` (message
streams and streaming replication) and ``jobs`` (ready-made jobs over a
folder of change tables).
"""

__version__ = "0.1.0"
