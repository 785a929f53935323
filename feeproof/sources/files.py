"""Path utilities built on the Hadoop FileSystem API, so they work on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the direct children of `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy `source` to `target`, overwriting any existing file. Raise ValueError if `target` is a directory."""
    (source_fs, source_path), (target_fs, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    if target_fs.isDirectory(target_path):
        raise ValueError(
            f"{target} is a folder and cannot become a file; it was left as it is"
        )
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(source_fs, source_path, target_fs, target_path, False, target_fs.getConf())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and authority that Spark would use."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
