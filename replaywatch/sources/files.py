"""Listing folders and writing small files on whatever filesystem the session writes to (local, HDFS,
object stores), through Hadoop's FileSystem API rather than the local OS."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def total_size(spark: SparkSession, uris: list[str], looked_up: int = 100) -> int:
    """Bytes in the files at ``uris``; for more than ``looked_up``, estimated from that many of them."""
    some = uris[::-(-len(uris) // looked_up)] if uris else []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)) for uri in some]
    size = sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)
    return size * len(uris) // max(len(some), 1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small new file; fails if it exists."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
