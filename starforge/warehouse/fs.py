"""Small control files through the cluster's Hadoop file system.

Paths may be local, HDFS or an object store.  Tables are never touched here:
Spark's own writers and table commands do that.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def state_of(spark: SparkSession, path: str) -> tuple:
    """Size and change time of a file, or of all files directly in a folder; empty if it is missing."""
    fs, p = _fs_and_path(spark, path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime())
                        for f in fs.listStatus(p))) if fs.exists(p) else ()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, or put a new one in its place, so that readers see all of the old or the new one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, target = _fs_and_path(spark, path)
    new = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_new-{target.getName()}")
    stream = fs.create(new, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(new, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is no such file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
