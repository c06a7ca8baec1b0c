"""Where jobs keep checkpoints, stored tables and reports.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when a session names none (a local run) is a
folder under the session's warehouse directory set as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "fleetlens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this library's files; sets a checkpoint folder only when none is set.

    Executors on other machines must see these files, so a session on a cluster has to name the folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/") + "/" + _SUBDIR


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new shared folder and read back.

    This cuts lineage: a lost executor costs a reread, not a recomputation.  The folder goes when the
    session's JVM ends.
    """
    spark = df.sparkSession
    folder = f"{shared_root(spark)}/stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def job_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A stable folder for one job over one input: reruns over the same input reuse it."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return "/".join([shared_root(spark), job, tag, *parts])


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
