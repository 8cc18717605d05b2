"""File-system steps through Hadoop's FileSystem API, so that they work on any
cluster file system (HDFS, object stores, local) and not just local disks."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Atomic rename on file systems that support it; False when the target exists."""
    src, fs = _path(spark, source)
    dst, _ = _path(spark, target)
    if fs.exists(dst):
        return False
    return bool(fs.rename(src, dst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging output)."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str, data: bytes = b"") -> None:
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    if data:
        out.write(bytearray(data))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small file."""
    p, fs = _path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    p, fs = _path(spark, path)
    fs.setTimes(p, int(millis), -1)


def files_under(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly inside a folder (hidden and marker files excluded)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(s.getPath().toString())
    return sorted(out)
