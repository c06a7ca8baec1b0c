"""Tables replaced as a whole: readers keep the old rows until all new ones are stored.

A table's folder holds up to two versions.  A rewrite fills the one that isn't current, and the success marker that
Spark writes after all other files makes it current.  A rewrite that fails leaves no marker, so nothing changes for
readers.  A table opened before a rewrite stays readable until the rewrite after that one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrameWriter, SparkSession

VERSIONS = ("version-a", "version-b")
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the version finished last, or None before the first one."""
    finished = []
    for name in VERSIONS:
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")
        files = marker.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(marker):
            finished.append((files.getFileStatus(marker).getModificationTime(), f"{path}/{name}"))
    return max(finished)[1] if finished else None


def replace_table(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    """Write a new version of the table at ``path`` and make it current; returns its folder.

    The rows may come from the current version.  One writer at a time may replace a table.
    """
    old, new = VERSIONS
    if current_version(spark, path) != f"{path}/{old}":
        new = old
    writer.mode("overwrite").option(_MARKER_OPTION, "true").save(f"{path}/{new}")
    return f"{path}/{new}"
