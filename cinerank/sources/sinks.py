"""Output sinks: Parquet tables, versioned tables with atomic publication, CSV and text.

A versioned table is a folder of ``version=NNNNNN`` sub-folders.  Spark's commit
protocol writes ``_SUCCESS`` only after every task's files are in place, so a
version becomes visible to :func:`read_latest` all at once; a failed or
half-finished write is never read.  Listing goes through the Hadoop FileSystem
of the path, so the same code serves local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
                compression: str | None = None) -> None:
    """Write ``df`` as Parquet, replacing earlier output by default."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed (``_SUCCESS`` present)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def publish_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; return its number.

    One writer at a time: of two at once, the later fails as its version exists.  Every
    version is a whole table, so it is compressed more than Spark does by default.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    write_table(df, version_path(root, nxt), mode="error", compression="zstd")
    return nxt


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, versions[-1]))
