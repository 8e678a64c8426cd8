"""Where jobs put files they create: a folder shared by the whole cluster.

Jobs never fall back to a machine-local temporary folder on a cluster; the
shared folder is the one the cluster names in ``spark.checkpoint.dir``.  Only
a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` (local, HDFS, S3 ...) and the path object."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern; empty when nothing matches."""
    fs, hadoop_path = _filesystem(spark, pattern)
    found = fs.globStatus(hadoop_path)
    return [str(status.getPath()) for status in found] if found else []


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest of the paths, lengths and modification times of all files under ``path``.

    Spark lists the files and adds them up; their content is not read.
    """
    if not path_exists(spark, path):
        return ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    halves = [
        F.bit_xor(F.xxhash64(F.lit(seed), "path", "length", F.unix_micros("modificationTime"))) for seed in (1, 2)
    ]
    return "-".join(str(value) for value in files.agg(F.count(F.lit(1)), *halves).first())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, with all that is in it."""
    fs, hadoop_path = _filesystem(spark, path)
    fs.delete(hadoop_path, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a single file."""
    fs, hadoop_path = _filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (or, for a glob, anything matching it) exists."""
    return bool(glob_paths(spark, path))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` (UTF-8) to a single file at ``path`` on any Hadoop file system."""
    fs, hadoop_path = _filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_if_exists(
    spark: SparkSession, path: str, schema=None, fmt: str = "parquet"
) -> DataFrame | None:
    """The data at ``path`` (Parquet or JSON), or None when the path does not exist."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(fmt).load(path)

