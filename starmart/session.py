"""Where jobs keep intermediate and stored data.

Jobs that cut lineage (``DataFrame.checkpoint``) or write warehouse tables
need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; this module reads that setting from the session and
only falls back to a private folder when Spark runs in local mode, where the
driver's disk is the only disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: How stored and intermediate tables are compressed.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it if needed.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local
    folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run got from ``new_folder`` and has finished reading."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
