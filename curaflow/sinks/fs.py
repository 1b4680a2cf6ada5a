"""Small file-system checks through the Hadoop API of the running session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as an object of it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists on the cluster's file system."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def join_path(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def publish_folder(spark: SparkSession, staged: str, target: str) -> bool:
    """Move a finished folder to its place at once; False if that place is taken."""
    fs, source = hadoop_path(spark, staged)
    _, goal = hadoop_path(spark, target)
    if fs.exists(goal):
        return False
    fs.mkdirs(goal.getParent())
    if not fs.rename(source, goal):
        raise OSError(f"could not move {staged} to {target}")
    return True


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if there is no such path."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())
